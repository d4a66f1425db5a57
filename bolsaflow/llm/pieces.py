"""Byte-level tokenizers asked once per distinct piece of text.

A byte-level tokenizer with the usual split pattern always starts a new token at a space
that a visible character follows. Cutting a text there gives pieces that encode alone as
they do in place, and most pieces of a corpus repeat. Each distinct piece is therefore encoded
once, and whole texts are put together by array lookups. Where the ids of a vocabulary follow
its merges, its ranks give the same tokens faster, and only pieces with rarer scripts, first
pieces and those with special tokens go to the tokenizer library itself.

Counting needs no ids: a text is cut into its pre-tokens, the parts that the split pattern
gives, and the token counts of its distinct ones are added up by how often they occur.
"""

from __future__ import annotations

import functools
import itertools
import json
import operator
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

#: A space that no visible character follows; such texts are cut by the slower pattern.
LOOSE_SPACE = re.compile(r" (?!\S)")
CUT = re.compile(r" (?=\S)")

#: Distinct pieces that are remembered, and characters that are looked up in one step.
REMEMBERED = 400_000
STEP_CHARS = 4_000_000


#: The usual split pattern of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Below this character, letters and numbers are the same in all versions of Unicode in use.
SETTLED = "\u0500"
UNSETTLED = re.compile(f"[{SETTLED}-\U0010ffff]")


def settled(kind: str) -> str:
    """The settled characters of a Unicode category, for use in a character class."""
    return "".join(f"\\u{code:04x}" for code in range(ord(SETTLED)) if unicodedata.category(chr(code))[0] == kind)


def split_settled() -> re.Pattern:
    """The split pattern for texts of settled characters."""
    letters, numbers, spaces = settled("L"), settled("N"), r"\t-\r \x85\xa0"
    return re.compile(rf" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: visible Latin-1 characters
    for themselves, and the characters from 256 on for the other bytes, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def rank_encoding(spec: dict):
    """The same vocabulary for the faster ``tiktoken``, or None if ids don't follow the merges."""
    import tiktoken

    letters, vocabulary = byte_letters(), spec["model"]["vocab"]
    pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in spec["model"]["merges"])
    merged = [vocabulary["".join(pair)] for pair in pairs]
    special = {token["content"] for token in spec["added_tokens"]}
    if merged != sorted(set(merged)):
        return None
    ranks = {bytes(letters[letter] for letter in token): rank for token, rank in vocabulary.items()
             if token not in special}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), ranks


class _Codes(dict):
    """Numbers new keys in the order in which they come."""

    def __missing__(self, key):
        self[key] = code = len(self)
        return code


class PieceEncoder:
    """Token ids of whole texts for a ``tokenizers`` file with byte-level splitting."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [token["content"] for token in spec["added_tokens"]]
        self._ranks = rank_encoding(spec)
        if self._ranks:
            self._sizes = np.zeros(max(self._ranks[1].values()) + 1, np.int64)
            for token, rank in self._ranks[1].items():
                self._sizes[rank] = len(token)
        self._split = split_settled()
        self._counted: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._ids = np.array([], np.uint32)
        self._starts = np.array([0], np.int64)

    def _pieces(self, text: str) -> list:
        """A text's pieces; the first has no space before it and is marked by a tuple."""
        if any(token in text for token in self._special):
            return [(text,)]
        parts = CUT.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def _learn(self) -> None:
        """Encode the pieces that were met for the first time."""
        known = len(self._starts) - 1
        new = list(self._codes)[known:]
        if not new:
            return
        quick = [self._ranks is not None and isinstance(piece, str) and max(piece) < SETTLED for piece in new]
        sizes = np.zeros(len(new), np.int64)
        slow = [i for i, is_quick in enumerate(quick) if not is_quick]
        ids = [encoding.ids for encoding in self._tokenizer.encode_batch_fast(
            [new[i][0] if isinstance(new[i], tuple) else " " + new[i] for i in slow], add_special_tokens=False)]
        sizes[slow] = [len(row) for row in ids]
        together = np.array([], np.uint32)
        if len(slow) < len(new):
            chosen = np.array(quick)
            texts = [" " + piece for piece in itertools.compress(new, quick)]
            together = np.array(self._ranks[0].encode_ordinary("".join(texts)), np.uint32)
            # Tokens never reach over a piece, so the bytes of both tell whose tokens they are.
            ends = np.cumsum([len(text.encode("utf-8")) for text in texts])
            stops = np.searchsorted(np.cumsum(self._sizes[together]), ends) + 1
            sizes[chosen] = np.diff(stops, prepend=0)
        flat = np.empty(int(sizes.sum()), np.uint32)
        is_together = np.repeat(np.array(quick), sizes)
        flat[is_together] = together
        flat[~is_together] = np.fromiter(itertools.chain.from_iterable(ids), np.uint32)
        self._ids = np.concatenate([self._ids, flat])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])

    def _steps(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Codes of all pieces, and pieces per text, for runs of texts of bounded size."""
        at = 0
        while at < len(texts):
            if len(self._codes) > REMEMBERED:
                self._forget()
            codes: list[int] = []
            counts: list[int] = []
            chars = 0
            while at < len(texts) and (not counts or chars + len(texts[at]) <= STEP_CHARS):
                parts = self._pieces(texts[at])
                codes.extend(map(self._codes.__getitem__, parts))
                counts.append(len(parts))
                chars += len(texts[at])
                at += 1
            self._learn()
            yield np.array(codes, np.int64), np.array(counts, np.int64)

    def _pretokens(self, text: str) -> list[str]:
        """A text's pre-tokens; one with special tokens stays whole."""
        if any(token in text for token in self._special):
            return [text]
        if text.isascii() or not UNSETTLED.search(text):
            return self._split.findall(text)
        return [text[start:end] for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def counts(self, texts: Sequence[str]) -> np.ndarray:
        """Tokens per text: the sizes of its distinct pre-tokens times their frequencies."""
        out: list[int] = []
        while len(out) < len(texts):
            if len(self._counted) > REMEMBERED:
                self._counted = {}
            step: list[Counter] = []
            chars = 0
            for text in itertools.islice(texts, len(out), None):
                if step and chars + len(text) > STEP_CHARS:
                    break
                step.append(Counter(self._pretokens(text)))
                chars += len(text)
            new = list(set().union(*step).difference(self._counted))
            self._counted.update(zip(new, map(len, self._tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            out.extend(sum(map(operator.mul, map(self._counted.__getitem__, found), found.values()))
                       for found in step)
        return np.array(out, np.int64)

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for codes, counts in self._steps(texts):
            sizes = np.diff(self._starts)[codes]
            ends = np.cumsum(sizes)
            places = np.repeat(self._starts[codes] - (ends - sizes), sizes)
            places += np.arange(len(places))
            ids = self._ids[places]
            texts_end = ends[np.cumsum(counts) - 1]
            yield from np.split(ids, texts_end[:-1])


@functools.cache
def encoder_of(path: str) -> PieceEncoder:
    """One encoder per Python worker, so that its pieces serve all tasks of the worker."""
    return PieceEncoder(path)
