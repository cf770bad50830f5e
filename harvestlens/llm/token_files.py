"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending order and their ids follow one another
through the files.  Each file is cut into sequences of equal length, stored as
fixed-size lists of ids beside a mask that is false where the last sequence is
padded.  All batches of a file but its last hold the same number of sequences,
so any id can be found by arithmetic and read from a memory map without a copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.tables import file_system, offsets_before, stored
from harvestlens.llm.tokens import encoder

SEQUENCE, BATCH_SEQUENCES = 2048, 256
BATCH = SEQUENCE * BATCH_SEQUENCES

INDEX = "doc_id long, shard int, file string, begin long, n_tokens long"


def sequences(ids: np.ndarray) -> pa.RecordBatch:
    """Ids as equal-length sequences, the last one padded with zeros, and their mask."""
    rows = -(-len(ids) // SEQUENCE)
    padded = np.zeros(rows * SEQUENCE, ids.dtype)
    padded[: len(ids)] = ids
    mask = pa.array(np.arange(len(padded)) < len(ids))
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(padded), SEQUENCE), pa.FixedSizeListArray.from_arrays(mask, SEQUENCE)],
        ["ids", "mask"],
    )


def _write(definition: str, end_id: int, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard = encoder(definition), TaskContext.get().partitionId()
        store, root = file_system(folder)
        # A repeated task writes another file; the index names the one that counts.
        name = f"tokens-{shard:05d}-{uuid.uuid4().hex[:12]}.arrow"
        schema = sequences(np.zeros(1, tokens.dtype)).schema
        begin, waiting, count = 0, [], 0
        with store.open_output_stream(f"{root}/{name}") as out, pa.ipc.new_file(out, schema) as file:
            for batch in batches:
                sizes = []
                for text in batch["text"]:
                    ids = np.append(tokens.encode(text.as_py()), tokens.dtype.type(end_id))
                    sizes.append(len(ids))
                    waiting.append(ids)
                    count += len(ids)
                    if count >= BATCH:
                        joined = np.concatenate(waiting)
                        for at in range(0, count - BATCH + 1, BATCH):
                            file.write_batch(sequences(joined[at : at + BATCH]))
                        waiting = [joined[count - count % BATCH :]]
                        count %= BATCH
                ends = begin + np.cumsum(sizes, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array(np.full(len(sizes), shard, np.int32)),
                        pa.array([name] * len(sizes), pa.string()),
                        pa.array(ends - sizes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                    ],
                    ["doc_id", "shard", "file", "begin", "n_tokens"],
                )
                begin = int(ends[-1]) if len(ends) else begin
            if count:
                file.write_batch(sequences(np.concatenate(waiting)))

    return write


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> DataFrame:
    """Encode documents into token files below ``folder``; returns their index.

    Each document's ids end with ``end_id``.  The index has one row per row of
    ``docs``: ``doc_id``, ``shard``, ``file``, ``begin`` (ids before it in its
    file), ``n_tokens`` and ``start`` (ids of all documents before it).  Files
    are ordered by ``shard`` and documents by ``doc_id``, those without one
    first; a null or empty text is its end id alone.  Only ``doc_id`` and
    ``text`` are read.
    """
    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = stored(ordered.mapInArrow(_write(definition, end_id, folder), INDEX), "token-index")
    before = offsets_before(index, "shard", "n_tokens")
    return index.join(F.broadcast(before), "shard").select("*", (F.col("before") + F.col("begin")).alias("start")).drop("before")


class TokenFile:
    """Random access to the ids of one token file."""

    def __init__(self, folder: str, name: str):
        store, root = file_system(folder)
        path = f"{root}/{name}"
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.file, self.number, self.batch = pa.ipc.open_file(source), -1, None

    def _ids(self, number: int) -> np.ndarray:
        if number != self.number:
            self.number, self.batch = number, self.file.get_batch(number)["ids"].flatten().to_numpy()
        return self.batch

    def read(self, begin: int, count: int) -> np.ndarray:
        """``count`` ids from position ``begin``."""
        parts = []
        while count > 0:
            ids = self._ids(begin // BATCH)[begin % BATCH :][:count]
            parts.append(ids)
            begin, count = begin + len(ids), count - len(ids)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Adds to the rows of an index their ``ids``, little-endian unsigned 32-bit, from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            found = []
            for row in zip(*(batch[c].to_pylist() for c in ("file", "begin", "n_tokens"))):
                if row[0] != name:
                    name, file = row[0], TokenFile(folder, row[0])
                found.append(file.read(*row[1:]).astype("<u4").tobytes())
            yield batch.append_column("ids", pa.array(found, pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids binary")
