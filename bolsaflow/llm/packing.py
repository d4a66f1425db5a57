"""Documents packed into training sequences of equal token capacity and similar cost.

Attention costs a part that grows with a piece's length and one that grows with its
square, so sequences of equal length can take very different time. Within each group of
documents, pieces are taken in descending length and each goes to the sequence that costs
least so far among those with room for it. When none has room for a whole piece, it is cut
to fill the emptiest ones. Sequences end up full: whatever does not fill one of the common
capacity goes into sequences whose capacities are powers of two, which need no padding.

A task packs the documents it reads, in groups of a bounded number of tokens, so nothing
is shuffled. A NULL text counts as empty and holds the end token alone. Repeated rows are
packed as often as they occur, and an empty table gives no pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bolsaflow.llm.pieces import encoder_of

#: Tokens packed together; a longer document is a group of its own.
GROUP_TOKENS = 4_000_000

#: Sequence numbers are a task's number times this, plus the sequence's number in the task.
TASK_SPAN = 1 << 36

#: Cost of a piece of n tokens: n + n * n / ATTENTION.
ATTENTION = 2048

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def capacities(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then the rest as powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in range(rest.bit_length())[::-1] if rest >> bit & 1]


def cost(length: int) -> float:
    return length + length * length / ATTENTION


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece of a group.

    Pieces never get longer, so a sequence with room for one has room for all later ones until
    it is filled further. Those with room are in a heap with the cheapest first; the others
    wait in a heap with the emptiest first until the pieces are short enough.
    """
    out: list[tuple[int, int, int, int, int]] = []
    free = capacities(int(lengths.sum()), capacity)
    full = len([room for room in free if room == capacity])
    taken = 0
    rest: list[tuple[int, int, int]] = []
    for doc, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            out.append((doc, start, capacity, taken, 0))
            start, taken = start + capacity, taken + 1
        if length > start:
            rest.append((length - start, doc, start))
    assert taken <= full
    used = [0] * len(free)
    spent = [0.0] * len(free)
    fitting: list[tuple[float, int]] = []
    waiting: list[tuple[int, float, int]] = []

    def wait(sequence: int) -> None:
        room = free[sequence] - used[sequence]
        if room:
            heapq.heappush(waiting, (-room, spent[sequence], sequence))

    def place(doc: int, start: int, length: int, sequence: int) -> None:
        out.append((doc, start, length, sequence, used[sequence]))
        used[sequence] += length
        spent[sequence] += cost(length)
        wait(sequence)

    for sequence in range(taken, len(free)):
        wait(sequence)
    for length, doc, start in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        while waiting and -waiting[0][0] >= length:
            heapq.heappush(fitting, heapq.heappop(waiting)[1:])
        if fitting:
            place(doc, start, length, heapq.heappop(fitting)[1])
            continue
        while length:
            sequence = heapq.heappop(waiting)[2]
            part = min(length, free[sequence] - used[sequence])
            place(doc, start, part, sequence)
            start, length = start + part, length - part
    return out


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id`` and the columns of ``PIECES``.

    A document is its token ids followed by ``end_id``; ``start`` counts its tokens before
    the piece, ``offset`` those before it in the sequence.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([StructField("id", source.schema["id"].dataType),
                         *StructType.fromDDL(PIECES)])
    names = schema.names

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_path)
        first = TaskContext.get().partitionId() * TASK_SPAN
        ids: list[pa.Array] = []
        tokens: list[np.ndarray] = []
        held = 0

        def group() -> pa.RecordBatch:
            nonlocal first, ids, tokens, held
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            table = np.array(assign(lengths, capacity), np.int64)
            doc, start, length, sequence, offset = table.T
            sums = [crc32(tokens[d][s:s + n].tobytes()) for d, s, n in
                    zip(doc.tolist(), start.tolist(), length.tolist())]
            rows = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids).take(pa.array(doc)), *map(pa.array, (
                    start, length, np.array(sums, np.int64), lengths[doc], first + sequence, offset))],
                names=names)
            first += int(sequence.max()) + 1
            ids, tokens, held = [], [], 0
            return rows

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for at, found in enumerate(encoder.encode(texts)):
                tokens.append(np.append(found, np.uint32(end_id)).astype("<u4"))
                ids.append(batch.column("id").slice(at, 1))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    yield group()
        if tokens:
            yield group()

    return source.mapInArrow(packed, schema)
