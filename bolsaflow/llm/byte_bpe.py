"""Byte-level BPE encoding and decoding from a file of token ranks.

Texts are split without a regular expression. Every code point gets a class, and every
class is a function on the states of a small automaton that follows the split pattern's
tokens. Functions compose, and composing is associative, so the states before all
characters come from a blocked scan over whole arrays of text. A token starts where the
state and the class say so. Each distinct piece of text is merged once by rank; the ids of
whole texts are then looked up, together with the byte at which each token ends.

The automaton matches the common split pattern: contractions such as ``'re``, runs of
letters, of numbers or of other visible characters, each with one space before it, and
runs of white space, of which the last character is left to what follows.

A NULL text counts as empty and has no ids. Repeated rows and NULL ids are ordinary rows.
"""

from __future__ import annotations

import base64
import functools
import itertools
import sys
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

#: Classes of characters. CONTRACTION_2 and _3 are apostrophes that begin 's or 're, by length.
LETTER, NUMBER, OTHER, SPACE, BLANK, CONTRACTION_2, CONTRACTION_3, END = range(8)

#: States: the run that the last character belongs to, or letters of a contraction still to come.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(7)
STATES = 7

#: The white space characters of Unicode.
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
         0x205F, 0x3000]

#: Letters and numbers that Unicode 16.0 added, for interpreters with older tables.
ADDED_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
                 (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B),
                 (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1),
                 (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D),
                 (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
ADDED_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139),
                 (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]

REMEMBERED = 400_000
STEP_CHARS = 1_000_000


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(sys.maxunicode + 1)], np.uint8)
    table[kinds == ord("L")] = LETTER
    table[kinds == ord("N")] = NUMBER
    for kind, ranges in ((LETTER, ADDED_LETTERS), (NUMBER, ADDED_NUMBERS)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[WHITE] = BLANK
    table[ord(" ")] = SPACE
    return table


def step(state: int, kind: int) -> int:
    """The state after one character."""
    if kind == LETTER:
        return {TWO_MORE: ONE_MORE, ONE_MORE: START}.get(state, IN_LETTERS)
    if kind == NUMBER:
        return IN_NUMBERS
    if kind in (CONTRACTION_2, CONTRACTION_3) and state not in (IN_OTHERS, AFTER_SPACE):
        return ONE_MORE if kind == CONTRACTION_2 else TWO_MORE
    if kind in (OTHER, CONTRACTION_2, CONTRACTION_3):
        return IN_OTHERS
    return AFTER_SPACE if kind == SPACE else START


def begins(state: int, kind: int) -> bool:
    """Whether a visible character begins a token, white space before it left aside."""
    if state in (ONE_MORE, TWO_MORE, AFTER_SPACE):
        return False
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(kind, IN_OTHERS)
    return state != run


@functools.cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbered state functions: those of the classes, their products, their values, and where
    tokens begin."""
    single = [tuple(step(s, kind) for s in range(STATES)) for kind in range(END + 1)]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(STATES)), *single]))}
    order = list(known)
    for f in order:
        for g in single:
            both = tuple(g[f[s]] for s in range(STATES))
            if both not in known:
                known[both] = len(order)
                order.append(both)
    product = np.array([[known[tuple(g[f[s]] for s in range(STATES))] for g in order] for f in order],
                       np.int32)
    return (np.array([known[f] for f in single], np.int32), product, np.array(order, np.uint8),
            np.array([[begins(s, kind) for kind in range(END + 1)] for s in range(STATES)]))


def scan(functions: np.ndarray, product: np.ndarray, block: int = 64) -> np.ndarray:
    """For each place the product of all functions before it.

    Blocks are scanned side by side, one place of all blocks at a time; the products of whole
    blocks are scanned in the same way and put before each block.
    """
    count = len(functions)
    if count <= block:
        out, so_far = np.empty(count, np.int32), 0
        for i, f in enumerate(functions.tolist()):
            out[i] = so_far
            so_far = int(product[so_far, f])
        return out
    rows = np.zeros(-(-count // block) * block, np.int32)
    rows[:count] = functions
    rows = np.ascontiguousarray(rows.reshape(-1, block).T)
    before = np.empty_like(rows)
    so_far = np.zeros(rows.shape[1], np.int32)
    for i in range(block):
        before[i] = so_far
        so_far = product[so_far, rows[i]]
    return product[scan(so_far, product, block)[None, :], before].T.ravel()[:count]


def boundaries(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where tokens begin in code points of joined texts; ``ends`` are places between texts."""
    kinds = classes()[points]
    kinds[ends] = END
    quotes = np.flatnonzero(points == ord("'"))
    after = np.r_[points, 0, 0]
    one, two = after[quotes + 1], after[quotes + 2]
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = CONTRACTION_2
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[quotes[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = CONTRACTION_3
    single, product, values, starts = automaton()
    state = values[scan(single[kinds], product), START]
    blank = (kinds == SPACE) | (kinds == BLANK)
    visible = ~blank & (kinds != END)
    blank_before = np.r_[False, blank[:-1]]
    visible_next = np.r_[visible[1:], False]
    return np.where(blank, ~blank_before | visible_next, starts[state, kinds]) | (kinds == END)


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank is joined until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i:i + 1] for i in range(len(piece))]
    if len(parts) > 200:
        return _merged_long(parts, ranks)
    pairs = [ranks.get(a + b, sys.maxsize) for a, b in itertools.pairwise(parts)]
    while pairs and (best := min(pairs)) < sys.maxsize:
        at = pairs.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        for i in (at - 1, at):
            if 0 <= i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], sys.maxsize)
    return [ranks[part] for part in parts]


def _merged_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The same merges for a long piece, with its pairs in a heap and its parts in a chain."""
    import heapq

    after = [*range(1, len(parts)), -1]
    before = [-1, *range(len(parts) - 1)]
    heap = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, joined = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j < 0 or parts[i] + parts[j] != joined:
            continue
        parts[i], parts[j] = joined, b""
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right >= 0 and parts[left] + parts[right] in ranks:
                pair = parts[left] + parts[right]
                heapq.heappush(heap, (ranks[pair], left, pair))
    return [ranks[part] for part in parts if part]


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def steps(texts: Sequence[str]) -> Iterator[slice]:
    """Runs of texts that are encoded at once: a bounded number of characters, or one text."""
    first, chars = 0, 0
    for at, text in enumerate(texts):
        if at > first and chars + len(text) > STEP_CHARS:
            yield slice(first, at)
            first, chars = at, 0
        chars += len(text)
    if len(texts):
        yield slice(first, len(texts))


class Encoder:
    """Encodes batches of texts; remembers a bounded number of pieces."""

    def __init__(self, path: str):
        self._ranks = read_ranks(path)
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        for token, rank in self._ranks.items():
            self._sizes[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[str, int] = {}
        self._ids = np.array([], np.int32)
        self._starts = np.array([0], np.int64)

    def _codes_of(self, pieces: list[str]) -> np.ndarray:
        if len(self._codes) > REMEMBERED:
            self._forget()
        codes = self._codes
        found = [merged(piece.encode("utf-8"), self._ranks) for piece in dict.fromkeys(pieces)
                 if piece not in codes and codes.setdefault(piece, len(codes)) >= 0]
        if found:
            self._ids = np.concatenate([self._ids, np.array([*itertools.chain(*found)], np.int32)])
            self._starts = np.concatenate(
                [self._starts, self._starts[-1] + np.cumsum([len(ids) for ids in found])])
        return np.fromiter(map(codes.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its token ids and the byte at which each token ends."""
        for part in steps(texts):
            yield from self._encode_step(texts[part])

    def _encode_step(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        joined = "\n".join([*texts, ""])
        between = np.cumsum([len(text) + 1 for text in texts]) - 1
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        cuts = np.flatnonzero(boundaries(points, between))
        text_ends = np.searchsorted(cuts, between)
        places = cuts.tolist()
        pieces = [joined[a:b] for a, b in itertools.pairwise(places)]
        keep = np.ones(len(cuts), bool)
        keep[text_ends] = False
        codes = self._codes_of(list(itertools.compress(pieces, keep.tolist())))
        sizes = np.diff(self._starts)[codes]
        ends = np.cumsum(sizes)
        spots = np.repeat(self._starts[codes] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))
        ids = self._ids[spots]
        stops = np.r_[0, ends][text_ends - np.arange(len(text_ends))]
        for a, b in itertools.pairwise([0, *stops.tolist()]):
            yield ids[a:b], np.cumsum(self._sizes[ids[a:b]], dtype=np.int64).astype(np.int32)


@functools.cache
def encoder_of(path: str) -> Encoder:
    """One encoder per Python worker, so that its pieces serve all tasks of the worker."""
    return Encoder(path)


@functools.cache
def read_tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def decoded_bytes(ids: np.ndarray, ends: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    """The bytes of the tokens; fails if they do not end where the encoder said they do."""
    text = b"".join(map(tokens.__getitem__, ids.tolist()))
    if len(text) != (ends[-1] if len(ends) else 0):
        raise ValueError("token ids and token ends belong to different texts")
    return text


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with the array columns ``token_ids`` and ``token_ends`` in place of the text.

    With ``decoded``, the tokens are turned back to bytes in the same step, and the column
    ``decoded`` takes the place of ``token_ends``.
    """
    others = [name for name in docs.columns if name != text_col]
    source = docs.select(F.struct(*others).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    last = ("decoded", BinaryType()) if decoded else ("token_ends", ArrayType(IntegerType()))
    schema = StructType().add(source.schema["row"]).add("token_ids", ArrayType(IntegerType())).add(*last)

    def listed(found: Sequence[np.ndarray]) -> pa.ListArray:
        starts = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.ListArray.from_arrays(starts, np.concatenate([np.array([], np.int32), *found]))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in steps(texts):
                ids, ends = zip(*encoder.encode(texts[part]))
                more = (pa.array([decoded_bytes(*pair, read_tokens(ranks_path)) for pair in zip(ids, ends)], pa.binary())
                        if decoded else listed(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(part.start, len(ids)), listed(ids), more], names=schema.names)

    return source.mapInArrow(encoded, schema).select("row.*", "token_ids", last[0])


def decode(ids: Column, ends: Column, ranks_path: str) -> Column:
    """The bytes of encoded texts."""
    @F.pandas_udf("binary")
    def decoded(ids: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([decoded_bytes(*pair, read_tokens(ranks_path)) for pair in zip(ids, ends)], dtype=object)
    return decoded(ids, ends)
