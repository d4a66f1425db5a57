"""Phrases whose words keep company more often than their parts do alone.

Words are counted first, then phrases of two, three and four words. A phrase can only be
frequent if the phrases inside it are, so each level looks at text positions whose shorter
phrases are frequent already. Those known phrases form a double-array trie that is broadcast;
numpy advances the states of all text positions through it at once, one level at a time, and
counts the word that follows each accepting state. The counts of all tasks are summed.

Candidates of the next length are taken from the texts, because joining all known phrases with
each other would give far more of them than any text holds.

The trie passes through the driver, so it is used only while words and phrases together are at
most ``MAX_STATES``. From the level that exceeds this, phrases are counted as texts. A bitmap of
fixed size then tells which shorter phrases may be frequent; those that it lets through by chance
are counted like others and dropped, so both ways give the same rows.

A NULL text is empty and a NULL language is ``und``. Repeated rows count again, NULL ids are
ordinary rows, an empty table gives no phrases, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bolsaflow.llm.exact_copies import UPPER
from bolsaflow.llm.tables import stored

LONGEST = 4

#: Characters that end a piece; no phrase reaches over them. Words end at spaces and tabs too.
ENDS = ".,;:!?\n\x0b\x0c\r"

#: Most words and phrases that a broadcast trie may hold. The driver holds their texts and states.
MAX_STATES = 50_000

#: Places in the bitmap of frequent phrases (16 MB), and the numbers that spread phrases over it.
PLACES, FACTOR, MODULUS = 1 << 27, 1_000_003, (1 << 31) - 1

#: Texts that are cut into words together, and about the most bytes of them at once.
TEXTS, TEXT_BYTES = 500, 1_000_000

#: Positions that one numpy step counts.
STEP = 1_000_000


def _lowered(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _language(lang: Column) -> Column:
    return F.coalesce(lang, F.lit("und"))


class Trie:
    """A double-array trie over numbered words: state ``s`` goes to ``base[s] + word`` if that
    place names ``s`` as its parent. State 0 is dead and 1 is the root; ``ids`` numbers phrases.
    """

    def __init__(self, words: int):
        self.base = np.zeros(words + 2, np.int32)
        self.parent = np.full(words + 2, -1, np.int32)
        self.ids = np.zeros(words + 2, np.int32)
        self.base[1] = 1
        self.parent[2:] = 1
        self.ids[2:] = np.arange(1, words + 1)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The next state of every position, 0 where the trie has none."""
        to = self.base[states] + words
        inside = (to > 1) & (to < len(self.parent)) & (words > 0)
        to = np.where(inside, to, 0)
        return np.where(self.parent[to] == states, to, 0)

    def _grow(self, size: int) -> None:
        more = size - len(self.parent)
        if more > 0:
            more += size // 4
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.parent = np.append(self.parent, np.full(more, -1, np.int32))
            self.ids = np.append(self.ids, np.zeros(more, np.int32))

    def add(self, parents: np.ndarray, words: np.ndarray, ids: np.ndarray) -> None:
        """Add the phrases that follow ``parents``, states without children so far, by ``words``."""
        order = np.lexsort((words, parents))
        parents, words, ids = parents[order], words[order], ids[order]
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]) if len(parents) else np.array([], int)
        sizes = np.diff(np.r_[first, len(parents)])
        start = 2
        for row in np.argsort(-sizes, kind="stable"):
            if sizes[row] == 1:
                break
            at = slice(first[row], first[row] + sizes[row])
            start = self._place(int(parents[first[row]]), words[at], ids[at], start)
        single = first[sizes == 1]
        self._grow(len(self.parent) + len(single))
        free = np.flatnonzero(self.parent[2:] < 0)[:len(single)] + 2
        self.base[parents[single]] = free - words[single]
        self.parent[free], self.ids[free] = parents[single], ids[single]

    def _place(self, state: int, words: np.ndarray, ids: np.ndarray, start: int) -> int:
        """Put one state's children at the first fitting free places; where to look next time."""
        reach = int(words[-1] - words[0])
        while True:
            self._grow(start + 1024 + reach + 1)
            free = np.flatnonzero(self.parent[start:start + 1024] < 0) + start
            if len(free) < 64:
                start += 1024
                continue
            fits = (self.parent[free[:, None] + (words - words[0])] < 0).all(1)
            if fits.any():
                base = int(free[fits.argmax()]) - int(words[0])
                self.base[state] = base
                self.parent[base + words], self.ids[base + words] = state, ids
                return start
            start += 1024


def _coded(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Texts as the numbers of their frequent words, 0 for other words and where a piece ends."""
    known: dict[str, dict[bytes, int]] = {}
    for row in words.select("lang", "phrase", "id").toLocalIterator():
        known.setdefault(row.lang, {})[row.phrase.encode()] = row.id
    known = docs.sparkSession.sparkContext.broadcast(known)
    table = bytes(10 if chr(c) in ENDS else 32 if c == 9 else c for c in range(256))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                code = known.value.get(lang, {}).get
                parts = text.as_py().encode().translate(table).replace(b"\n", b" \n ").split(b" ")
                rows.append(np.array([code(part, 0) for part in parts if part] + [0], np.int32))
            starts = np.cumsum([0, *map(len, rows)])
            values = np.concatenate([np.array([], np.int32), *rows])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)], ["codes"])

    texts = docs.select(_language(F.col("lang")).alias("lang"), _lowered(F.col("text")).alias("text"))
    return stored(texts.mapInArrow(coded, "codes array<int>"), "coded-texts")


def _counted(codes: np.ndarray, trie: Trie, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``size`` words as pairs of a known phrase and the word after it, with counts."""
    states = np.ones(len(codes), np.int32)
    for level in range(size - 1):
        states = trie.step(states, np.append(codes[level:], np.zeros(level, np.int32)))
    last = np.append(codes[size - 1:], np.zeros(size - 1, np.int32))
    safe = (states > 0) & (np.append(states[1:], 0) > 0)
    return np.unique(trie.ids[states[safe]].astype(np.int64) << 32 | last[safe], return_counts=True)


def _extended(coded: DataFrame, trie: Trie, size: int) -> DataFrame:
    """``prefix, word, n`` for every phrase of ``size`` words whose inner phrases are known."""
    shared = coded.sparkSession.sparkContext.broadcast(trie)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes").flatten().to_numpy()
            for start in range(0, len(codes), STEP):
                # The words after the last position belong to phrases that begin before it.
                keys, counts = _counted(codes[start:start + STEP + size - 1], shared.value, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(counts.astype(np.int64))],
                    ["prefix", "word", "n"])

    rows = coded.mapInArrow(counted, "prefix long, word long, n long")
    return rows.groupBy("prefix", "word").agg(F.sum("n").alias("n"))


def _numbered(rows: DataFrame, start: int) -> DataFrame:
    """Ids after ``start``, frequent rows first; the rows are few enough for a broadcast."""
    order = Window.orderBy(F.desc("n"), *[name for name in rows.columns if name != "n"])
    return rows.withColumn("id", (F.row_number().over(order) + start).cast("long"))


def counted_by_trie(docs: DataFrame, words: DataFrame, least: int, max_states: int) -> list[DataFrame]:
    """Frequent phrases of two words, three words and so on, each as ``lang, phrase, n``. The list
    ends early, with the level that the trie has no room for."""
    known, found = words.count(), []
    if known > max_states:
        return found
    level = words = stored(_numbered(words, 0), "frequent-words")
    coded, trie = _coded(docs, words), Trie(known)
    states = np.arange(known) + 2
    for size in range(2, LONGEST + 1):
        new = stored(_extended(coded, trie, size).where(F.col("n") >= least), f"phrases-{size}")
        count, before = new.count(), known - len(states)
        last = size == LONGEST or known + count > max_states
        if not last:
            new = stored(_numbered(new, known), f"numbered-phrases-{size}")
        texts = new.join(level.select(F.col("id").alias("prefix"), "lang", F.col("phrase").alias("start")), "prefix").join(
            words.select(F.col("id").alias("word"), F.col("phrase").alias("last")), "word")
        level = stored(texts.select("lang", F.concat_ws(" ", "start", "last").alias("phrase"), "n",
                                    *([] if last else ["id"])), f"phrase-texts-{size}")
        found.append(level.select("lang", "phrase", "n"))
        if last:
            break
        rows = new.select("prefix", "word", "id").toPandas().sort_values("id")
        parents, ends = states[rows["prefix"].to_numpy() - before - 1], rows["word"].to_numpy()
        trie.add(parents, ends, rows["id"].to_numpy())
        states, known = trie.step(parents, ends), known + count
    return found


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for the place of every phrase, 64 in a number."""
    place = F.aggregate(F.split("phrase", " "), F.crc32("lang"),
                        lambda so_far, word: (so_far * FACTOR + F.crc32(word)) % MODULUS) % PLACES
    bits = phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toArrow()
    found = np.zeros(PLACES // 64, np.int64)
    found[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return found


def _phrases(text: bytes, lang: int, size: int, shorter: np.ndarray | None) -> pa.Table:
    """Phrases of ``size`` words with their counts, but none that holds a phrase missing in ``shorter``."""
    words = pc.split_pattern(pa.array([text], pa.binary()), b" ").values
    words = words.filter(pc.not_equal(words, b"")).dictionary_encode()
    known, codes = words.dictionary, words.indices.to_numpy()
    wanted = np.array([word != b"\n" for word in known.to_pylist()], bool)[codes]
    if shorter is not None:
        hashes = np.array([crc32(word) for word in known.to_pylist()], np.int64)[codes]
        inside, place = wanted, np.full(len(codes), lang, np.int64)
        for offset in range(size - 1):
            place = (place * FACTOR + np.append(hashes[offset:], np.zeros(offset, np.int64))) % MODULUS
            wanted = wanted & np.append(inside[offset:], np.zeros(offset, bool))
        place %= PLACES
        wanted &= shorter[place >> 6] >> (place & 63) & 1 == 1
        wanted &= np.append(wanted[1:], False)
    at = np.flatnonzero(wanted)
    parts = [known.take(pa.array(codes[at + offset])) for offset in range(size)]
    found = pc.binary_join_element_wise(*parts, b" ") if size > 1 else parts[0]
    return pa.table({"phrase": found.cast(pa.string())}).group_by("phrase", use_threads=False).aggregate([([], "count_all")])


def counted_by_text(docs: DataFrame, size: int, shorter: DataFrame | None = None) -> DataFrame:
    """``lang, phrase, n`` for the phrases of ``size`` words. From two words on, ``shorter`` is needed: the frequent phrases
    of one word less, by which most phrases that can't be frequent are left out."""
    bitmap = None if shorter is None else docs.sparkSession.sparkContext.broadcast(_bitmap(shorter))
    table = bytes(10 if chr(c) in ENDS else 32 if c == 9 else c for c in range(256)).lower()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(row, TEXTS) for whole in batches for row in range(0, whole.num_rows, TEXTS)):
            for lang in batch.column("lang").unique():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).to_pylist()
                text, start = "\n".join(texts).encode().translate(table), 0
                while start < len(text):
                    stop = text.find(b"\n", start + TEXT_BYTES) % (len(text) + 1)
                    found = _phrases(text[start:stop].replace(b"\n", b" \n "), crc32(lang.as_py().encode()), size,
                                     bitmap and bitmap.value)
                    yield from pa.table({"lang": pa.repeat(lang, len(found)), "phrase": found["phrase"],
                                         "n": found["count_all"]}).to_batches()
                    start = stop

    texts = docs.select(_language(F.col("lang")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the cut that binds it least: ``l`` and ``r`` count its two parts."""
    cuts = phrases.withColumn("words", F.split("phrase", " ")).select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    parts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"),
                        _part(F.col("cut") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    return parts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def _covered(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases that mostly occur inside one longer phrase."""
    words, size = F.split("phrase", " "), F.size("words")
    inner = phrases.withColumn("words", words).where(size > 2).select(
        "lang", "n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "n", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at")).select(
        "lang", "n", _part(F.col("at"), F.col("length")).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    return phrases.join(longest, ["lang", "phrase"]).where(
        F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(n AS DECIMAL(20, 0)) * {share}")).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000,
                 max_states: int = MAX_STATES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` and ``text``. ``a`` counts a phrase that occurs ``least`` times or more,
    ``l`` and ``r`` the two parts of the cut with the lowest score, and ``n`` all words of the
    language. A phrase is left out if a longer one has at least ``share`` percent of its count.
    """
    all_words = stored(counted_by_text(docs, 1), "word-counts")
    words = all_words.where(F.col("n") >= least)
    levels = [words, *counted_by_trie(docs, words, least, max_states)]
    for size in range(len(levels) + 1, LONGEST + 1):
        levels.append(stored(counted_by_text(docs, size, levels[-1]).where(F.col("n") >= least), f"phrase-counts-{size}"))
    phrases = reduce(DataFrame.unionByName, levels[1:])
    scored = _scored(phrases, words.unionByName(phrases)).join(_covered(phrases, share), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
