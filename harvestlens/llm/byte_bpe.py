"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# The split pattern that the published rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in parts of at least this many characters, each
# ending before a space that another character follows: no match of the
# pattern crosses such a place.
PART_CHARS = 50_000
PART = re.compile(r".{%d}.*?(?= \S)|.+" % PART_CHARS, re.S)

# White space as the tokenizer's pattern language has it.  It cannot match a run of
# a million; such runs are single tokens' text as a whole, but for a last character
# that something follows.
WHITE_RUN = re.compile(r"[^\S\x1c-\x1f]{%d,}" % PART_CHARS)


def read_ranks(path: str) -> bytes:
    """A rank file's content: base64 token and rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file, one per worker, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def encode_text(ranks: bytes, text: str | None) -> list[int]:
    """Ids of a whole text; none for null."""
    encode = encoding(ranks).encode_ordinary
    if not text or len(text) <= PART_CHARS:
        return encode(text or "")
    ids, at = [], 0
    for run in WHITE_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [token for part in PART.findall(text[at : run.start()]) for token in encode(part)]
        ids += encoding(ranks)._encode_single_piece(text[run.start() : end])
        at = end
    return ids + [token for part in PART.findall(text[at:]) for token in encode(part)]


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, special tokens' names being plain text.

    A null or empty text has no ids.  Every row gives a row, repeated ones and
    those without ``doc_id`` included.  Only ``doc_id`` and ``text`` are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [encode_text(ranks, text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for.

    The result is bytes, as ids may cut a character in two.  Null ids decode to
    null.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_bytes = encoding(ranks).decode_bytes
        for batch in batches:
            texts = [None if ids is None else decode_bytes(ids) for ids in batch["ids"].to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")
