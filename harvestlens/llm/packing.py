"""Packing documents into token sequences of equal length.

Documents are dealt into random groups.  In each group the pieces are placed
by first-fit decreasing: longest first, each into the first sequence with room
for it, found in a tournament tree over the sequences' free space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.tokens import encoder

# Pieces placed together.  With thousands of pieces of mixed length, first-fit
# decreasing leaves well under one percent of the space free.
GROUP_PIECES = 4096

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place sizes into bins; returns each one's bin and offset, in input order.

    A size must not exceed ``capacity``.  Each inner node of the tree holds the
    largest free space below it, so the first bin with room is found from the
    root by going left whenever the left side has room.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [capacity] * (2 * leaves)
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        placed[item] = (node - leaves, capacity - free[node])
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return placed


def _pack(definition: str, end_id: int, capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    waiting.append((doc_id, start, ids[start : start + capacity], len(ids)))
                if len(waiting) >= GROUP_PIECES:
                    yield _placed(waiting, capacity, next_id)
                    next_id += len(waiting)
                    waiting = []
        if waiting:
            yield _placed(waiting, capacity, next_id)

    return pack


def _placed(pieces: list[tuple], capacity: int, first_id: int) -> pa.RecordBatch:
    places = first_fit_decreasing([len(ids) for _, _, ids, _ in pieces], capacity)
    rows = [
        (doc, start, len(ids), ids.tobytes(), total, first_id + place, offset)
        for (doc, start, ids, total), (place, offset) in zip(pieces, places)
    ]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = 2048, seed: int = 7) -> DataFrame:
    """Encode documents and pack them into sequences of at most ``capacity`` tokens.

    Each document's ids end with ``end_id``.  A document longer than a
    sequence is cut into full sequences and a rest.  Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (all ids of the
    document), ``sequence_id`` and ``offset`` (the piece's place there).  The
    pieces of a sequence follow one another without gaps from 0.

    A null or empty text is packed as its end id alone, rows without ``doc_id``
    are packed like any other, and repeated rows are packed as often as they
    occur.  Only ``doc_id`` and ``text`` are read.
    """
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartition(F.rand(seed))
    # Sorted, so that a repeated task packs the same sequences again.
    return dealt.sortWithinPartitions("doc_id").mapInArrow(_pack(definition, end_id, capacity), PIECES)
