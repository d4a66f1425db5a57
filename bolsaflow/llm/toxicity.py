"""Toxicity scores by a small recurrent network that reads every part of a text.

A word enters the network as a learned vector of its own, if the training texts hold it
often enough, and by its characters, so that forms the training texts lack still resemble
known words: the mean vector of its character triples, and how much more often toxic texts
hold the most telling one of its longer character runs. A bidirectional gated recurrent network
reads windows of words; attention pools its states into one score per window. Windows
overlap and cover the whole text, and a text scores as its highest window does.

Labels are known for whole texts only. Training therefore takes the window of each toxic
text that scores highest, at first by word counts and then by the network itself, and the
highest and a random window of the other texts. It is plain numpy on a bounded sample of
labelled texts (``SAMPLE`` texts of each kind, those whose hashed ids come first).

A NULL or empty text has no windows and gets the score of an empty one, as does every text
if the sample lacks a kind. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that training reads at most: of those not toxic, and of the toxic ones; and
#: the most characters that one of them may have.
SAMPLE = (3_000, 1_500)
SAMPLE_CHARS = 100_000

WINDOW, STRIDE = 64, 48
STATES, WORD_SIZE, CHAR_SIZE = 8, 8, 6
VOCABULARY, GRAM_BITS = 20_000, 16

#: Texts of the sample that must hold a word for it to get a vector of its own, and the
#: pull of word and character vectors towards zero, which keeps rare ones from deciding.
KNOWN_FROM = 4
DECAY = 1e-4

#: Characters of the runs whose log ratios are counted, with the marked edges of a word, and
#: what is added to both counts so that rare runs say little.
STEM = 6
DOUBT = 3
EDGES = ".,;:!?\"'()[]{}<>#*$%&|-_=+~`/\\"

#: Share of the other texts whose highest window a toxic text's must exceed to be learned
#: from; below it nothing in the text tells why it was labelled.
ORDINARY = 0.95

#: Training steps of a turn at least; small samples are passed over several times.
STEPS = 50

#: Windows, or words, that one numpy step handles at most.
STEP_WINDOWS = 8_192
STEP_WORDS = 400_000


def windows_of(count: int) -> np.ndarray:
    """First words of the windows that cover ``count`` words."""
    return np.arange(0, max(count - (WINDOW - STRIDE), 1), STRIDE) if count else np.array([], np.int64)


def grams_of(words: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of ``size`` characters of all words, edges marked, and where each word's begin."""
    marked = [f"^{word}$".ljust(size) for word in words]
    counts = np.fromiter(map(len, marked), np.int64, len(marked)) - size + 1
    points = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashed = np.zeros(max(len(points) - size + 1, 0), np.uint64)
    for at in range(size):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + points[at:at + len(hashed)]
    starts = np.cumsum(counts) - counts
    places = np.arange(int(counts.sum())) + np.repeat(np.arange(len(marked)) * (size - 1), counts)
    return (hashed[places] >> np.uint64(64 - GRAM_BITS)).astype(np.int64), starts


class Network:
    """Parameters, the forward pass for scoring, and one training step."""

    def __init__(self, weights: dict[str, float], clues: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.clues = clues
        self.index = {word: i + 1 for i, word in enumerate(weights)}
        scaled = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.p = {"words": scaled(len(weights) + 1, WORD_SIZE) * np.float32(0.2),
                  "chars": scaled(1 << GRAM_BITS, CHAR_SIZE), "attend": scaled(2 * STATES),
                  "out": scaled(2 * STATES), "bias": np.full(1, -2, np.float32)}
        self.p["words"][0] = 0
        self.p["words"][1:, 0] = np.clip([*weights.values()], -3, 3) if weights else 0
        for way in "fb":
            self.p["in_" + way] = scaled(WORD_SIZE + CHAR_SIZE + 1, 3 * STATES)
            self.p["start_" + way] = np.zeros(3 * STATES, np.float32)
            self.p["state_" + way] = scaled(STATES, 3 * STATES)
        self.moments = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in self.p.items()}
        self.steps = 0

    def __getstate__(self):
        return {"index": self.index, "p": self.p, "clues": self.clues}

    def vectors(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of distinct words, with what their gradients need."""
        plain = [word.strip(EDGES) for word in words]
        known = np.fromiter((self.index.get(word, 0) for word in plain), np.int64, len(plain))
        triples, starts = grams_of(plain, 3)
        sizes = np.diff(np.r_[starts, len(triples)]).astype(np.float32)[:, None]
        chars = np.add.reduceat(self.p["chars"][triples], starts, axis=0) / sizes
        long, long_starts = grams_of(plain, STEM)
        clues = np.maximum.reduceat(self.clues[long], long_starts)[:, None]
        return np.hstack([self.p["words"][known], chars, clues]), known, triples, starts

    def inputs(self, vectors: np.ndarray, way: str) -> np.ndarray:
        """What words add to the gates; the last row is padding, which keeps the state."""
        keep = np.r_[np.full(STATES, 40), np.zeros(2 * STATES)].astype(np.float32)
        return np.vstack([vectors @ self.p["in_" + way] + self.p["start_" + way], keep])

    def read(self, inputs: np.ndarray, codes: np.ndarray, way: str, keep: bool = False):
        """Attention and output parts of each state; with ``keep``, all that training needs."""
        half = slice(STATES) if way == "f" else slice(STATES, None)
        heads = np.stack([self.p["attend"][half], self.p["out"][half]], axis=1)
        state, rows, trace = np.zeros((codes.shape[1], STATES), np.float32), len(codes), []
        parts = np.empty((rows, codes.shape[1], 2), np.float32)
        for t in (range(rows) if way == "f" else range(rows - 1, -1, -1)):
            x, s = inputs[codes[t]], state @ self.p["state_" + way]
            gates = np.tanh((x[:, :2 * STATES] + s[:, :2 * STATES]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            keep_gate, reset = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(x[:, 2 * STATES:] + reset * s[:, 2 * STATES:])
            if keep:
                trace.append((t, state, keep_gate, reset, new, s[:, 2 * STATES:]))
            state = new + keep_gate * (state - new)
            parts[t] = state @ heads
            if keep:
                trace[-1] += (state,)
        return parts, trace

    def logits(self, vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The score of each window; ``codes`` is words by windows, -1 where a window has ended."""
        parts = sum(self.read(self.inputs(vectors, way), codes, way)[0] for way in "fb")
        weights = np.exp(np.clip(parts[..., 0], -30, 30)) * (codes >= 0)
        return (weights * parts[..., 1]).sum(0) / np.maximum(weights.sum(0), 1e-9) + self.p["bias"]

    def train(self, words: Sequence[str], codes: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One Adam step on the log loss of the windows."""
        vectors, known, triples, starts = self.vectors(words)
        runs = {way: self.read(self.inputs(vectors, way), codes, way, keep=True) for way in "fb"}
        parts = runs["f"][0] + runs["b"][0]
        weights = np.exp(np.clip(parts[..., 0], -30, 30)) * (codes >= 0)
        weights /= np.maximum(weights.sum(0), 1e-9)
        pooled = (weights * parts[..., 1]).sum(0)
        wrong = (1 / (1 + np.exp(-(pooled + self.p["bias"]))) - target) / len(target)
        d_out = weights * wrong
        d_attend = d_out * (parts[..., 1] - pooled)
        grads = {name: np.zeros_like(x) for name, x in self.p.items()}
        grads["bias"][0] = wrong.sum()
        d_vectors = np.zeros_like(vectors)
        for way, half in (("f", slice(STATES)), ("b", slice(STATES, None))):
            matrix, d_state = self.p["state_" + way], 0
            d_inputs = np.zeros((len(vectors) + 1, 3 * STATES), np.float32)
            for t, before, gate, reset, new, candidate, after in reversed(runs[way][1]):
                grads["attend"][half] += d_attend[t] @ after
                grads["out"][half] += d_out[t] @ after
                d = d_state + d_attend[t][:, None] * self.p["attend"][half] + d_out[t][:, None] * self.p["out"][half]
                d_new = d * (1 - gate) * (1 - new * new)
                d_gate = d * (before - new) * gate * (1 - gate)
                d_reset = d_new * candidate * reset * (1 - reset)
                d_mixed = np.hstack([d_gate, d_reset, d_new * reset])
                grads["state_" + way] += before.T @ d_mixed
                np.add.at(d_inputs, codes[t], np.hstack([d_gate, d_reset, d_new]))
                d_state = d * gate + d_mixed @ matrix.T
            d_inputs = d_inputs[:-1]
            grads["in_" + way] += vectors.T @ d_inputs
            grads["start_" + way] += d_inputs.sum(0)
            d_vectors += d_inputs @ self.p["in_" + way].T
        np.add.at(grads["words"], known, d_vectors[:, :WORD_SIZE])
        grads["words"][0] = 0
        sizes = np.diff(np.r_[starts, len(triples)])
        np.add.at(grads["chars"], triples, np.repeat(d_vectors[:, WORD_SIZE:-1] / sizes[:, None], sizes, axis=0))
        for name in ("words", "chars"):
            grads[name] += np.float32(DECAY) * self.p[name]
        self.steps += 1
        for name, g in grads.items():
            mean, square = self.moments[name]
            mean += (g - mean) * np.float32(0.1)
            square += (g * g - square) * np.float32(0.01)
            self.p[name] -= (rate * (mean / (1 - 0.9 ** self.steps))
                             / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-7)).astype(np.float32)


def window_codes(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts as words by windows, -1 past the end, and each window's text."""
    firsts = [windows_of(len(text)) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(f) for f in firsts])
    begins = np.cumsum([0, *(len(text) for text in texts)])
    flat = np.concatenate([np.array([], np.int64), *texts])
    start = np.concatenate([np.array([], np.int64), *firsts]) + begins[owner]
    places = start + np.arange(WINDOW)[:, None]
    inside = places < begins[owner + 1]
    return np.where(inside, flat[np.minimum(places, max(len(flat) - 1, 0))] if len(flat) else -1, -1), owner


class Scorer:
    """Scores batches of texts with a trained network."""

    def __init__(self, network: Network):
        self.network = network

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        out = [np.array([], np.float32)]
        codes: dict[str, int] = {}
        held: list[np.ndarray] = []
        words = 0
        for text in texts:
            found = text.lower().split()
            for word in dict.fromkeys(found):
                codes.setdefault(word, len(codes))
            held.append(np.fromiter(map(codes.__getitem__, found), np.int64, len(found)))
            words += len(found)
            if words > STEP_WORDS:
                out.append(self._highest(list(codes), held))
                codes, held, words = {}, [], 0
        if held:
            out.append(self._highest(list(codes), held))
        return np.concatenate(out)

    def _highest(self, words: list[str], texts: list[np.ndarray]) -> np.ndarray:
        best = np.full(len(texts), self.network.p["bias"][0], np.float32)
        if words:
            vectors = self.network.vectors(words)[0]
            codes, owner = window_codes(texts)
            found = np.concatenate([self.network.logits(vectors, codes[:, at:at + STEP_WINDOWS])
                                    for at in range(0, codes.shape[1], STEP_WINDOWS)])
            edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best[owner[edges]] = np.maximum.reduceat(found, edges)
        return best


def word_weights(texts: Sequence[str], toxic: np.ndarray) -> dict[str, float]:
    """How much more often toxic texts hold a word than others do, as a log ratio."""
    counts = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic.tolist()):
        counts[bool(label)].update({word.strip(EDGES) for word in text.lower().split()})
    total = counts[True] + counts[False]
    sizes = {True: toxic.sum() + 1, False: (1 - toxic).sum() + 1}
    share = lambda word, side: (counts[side][word] + 0.5) / sizes[side]
    return {word: float(np.log(share(word, True) / share(word, False)))
            for word, n in total.most_common(VOCABULARY) if n >= KNOWN_FROM and word}


def stem_clues(texts: Sequence[str], toxic: np.ndarray) -> np.ndarray:
    """For each hashed character run, how much more often toxic texts hold it, as a log ratio."""
    counts = np.full((2, 1 << GRAM_BITS), DOUBT, float)
    for text, label in zip(texts, toxic.tolist()):
        words = {word.strip(EDGES) for word in text.lower().split()}
        if words:
            counts[label, np.unique(grams_of(list(words), STEM)[0])] += 1
    sizes = np.array([(1 - toxic).sum(), toxic.sum()]) + 2 * DOUBT
    ratio = np.log(counts[1] / sizes[1]) - np.log(counts[0] / sizes[0])
    return np.where(counts.sum(0) > 2 * DOUBT, ratio, 0).astype(np.float32)


def fit(texts: Sequence[str], toxic: np.ndarray, turns: int = 8, batch: int = 200) -> Network:
    """Train on whole labelled texts; each turn picks their windows anew."""
    weights = word_weights(texts, toxic)
    network, rng = Network(weights, stem_clues(texts, toxic)), np.random.default_rng(5)
    if not 0 < toxic.sum() < len(toxic):
        network.p["out"][:] = 0
        return network
    codes: dict[str, int] = {}
    coded_texts = [np.array([codes.setdefault(word, len(codes)) for word in text.lower().split()], np.int64)
                   for text in texts]
    words = np.array(list(codes), object)
    windows, owner = window_codes(coded_texts)
    evidence = np.append(np.maximum(network.vectors(words)[0][:, -1], 0) ** 2, 0)
    scores = evidence[windows].sum(0)
    for turn in range(turns):
        if turn:
            vectors = network.vectors(words)[0]
            scores = np.concatenate([network.logits(vectors, windows[:, at:at + STEP_WINDOWS])
                                     for at in range(0, windows.shape[1], STEP_WINDOWS)])
        order = np.lexsort((scores, owner))
        highest = order[np.flatnonzero(np.r_[owner[order][1:] != owner[order][:-1], True])]
        order = np.lexsort((rng.random(len(owner)), owner))
        drawn = order[np.flatnonzero(np.r_[owner[order][1:] != owner[order][:-1], True])]
        toxic_best, other_best = highest[toxic[owner[highest]] == 1], highest[toxic[owner[highest]] == 0]
        stand_out = scores[toxic_best] > np.quantile(scores[other_best], ORDINARY)
        chosen = np.r_[toxic_best[stand_out], other_best, drawn[toxic[owner[drawn]] == 0]]
        passes = -(-STEPS * batch // max(len(chosen), 1))
        chosen = np.concatenate([rng.permutation(chosen) for _ in range(passes)])
        for at in range(0, len(chosen), batch):
            part = windows[:, chosen[at:at + batch]]
            used, inverse = np.unique(part, return_inverse=True)
            inverse = inverse.reshape(part.shape)
            if used[0] == -1:
                used, inverse = used[1:], inverse - 1
            network.train(words[used], inverse, toxic[owner[chosen[at:at + batch]]].astype(np.float32),
                          0.02 if turn < turns // 2 else 0.005)
    return network


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str,
                    sizes: Sequence[int] = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Different texts of each kind from ``docs`` (``text``), as marked by ``labels`` (``toxic``).

    Ids are drawn from the labels alone, and only their texts are read. A text longer than
    ``SAMPLE_CHARS`` is not learned from, which bounds what reaches the driver.
    """
    drawn = [labels.where(F.col("toxic") == kind).select(id_col, F.lit(kind).alias("kind"))
             .orderBy(F.xxhash64(id_col), id_col).limit(size) for kind, size in enumerate(sizes)]
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select(id_col, text.alias("text")).where(F.length(text) <= SAMPLE_CHARS)
            .join(F.broadcast(drawn[0].unionByName(drawn[1])), id_col).select("text", "kind").distinct().collect())
    rows.sort(key=lambda row: (row.kind, row.text))
    return [row.text for row in rows], np.array([row.kind for row in rows], np.int64)


def toxicity(text: Column, network: Network) -> Column:
    """The probability that a whole text is toxic."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(network)
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-scorer.logits(texts.fillna("").tolist()).astype(float))))
    return scored(text)
