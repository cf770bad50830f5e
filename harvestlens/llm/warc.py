"""Web archives (WARC) with an index, and reads of selected records.

Each record is a gzip member of its own, so a record can be read from its
offset and length alone.  Pages with equal bodies are archived once; the others
are revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.tables import file_system, stored

# Ranges of one file that lie at most this far apart are read together, up to
# the given size.
GAP, RANGE = 64 << 10, 8 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELD = re.compile(rb"([^:\r\n]+): ([^\r\n]*)\r\n")

INDEX = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "file string, offset long, length long"
)
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label a record's payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record of a page, a revisit if it refers to another page."""
    name = uuid.uuid4() if page_id is None else page_id
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Payload-Length": len(payload),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    block = HTTP + (payload if refers_to is None else b"")
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The page, its payload and labels from one uncompressed record.

    Raises ``ValueError`` if a response's payload does not match its digest.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.decode(): v.decode() for k, v in FIELD.findall(head.partition(b"\r\n")[2] + b"\r\n")}
    page = lambda name: (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) and int(found[1])
    digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if payload_digest(payload) != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_digest": digest,
        "payload_bytes": int(fields["Payload-Length"]), "payload": payload,
    }


def _as_batch(rows: list[dict], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [part.split(" ") for part in ddl.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds[k]) for n, k in fields], [n for n, _ in fields])


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        # A repeated task writes another file; the index names the one that counts.
        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    payload = (row["html"] or "").encode()
                    data = gzip.compress(record(row["page_id"], row["url"], payload, row["refers_to"], date), 3, mtime=0)
                    out.write(data)
                    kind = "response" if row["refers_to"] is None else "revisit"
                    rows.append(
                        row | {"record_type": kind, "payload_digest": payload_digest(payload), "file": name, "offset": offset, "length": len(data)}
                    )
                    offset += len(data)
                yield _as_batch(rows, INDEX)

    return write


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages(page_id, url, html)`` below ``folder``; returns the index.

    Of pages with equal bodies of at least ``min_bytes`` bytes of UTF-8, the
    one with the least ``page_id`` is stored in full and the others refer to
    it; where that id has several bodies, ``payload_digest`` tells which one is
    meant.  A null body is empty.  A page without ``page_id`` is stored in full;
    rows that repeat a ``page_id`` are archived as often as they occur.  The
    index holds ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``file``, ``offset`` and ``length``.
    """
    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    body = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("digest", F.sha1(body))
    digests = pages.where((F.octet_length(body) >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to != last")
    copies = digests.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    return stored(pages.join(copies, ["page_id", "digest"], "left").drop("digest").mapInArrow(_write(folder, date), INDEX), "archive-index")


def ranges(records: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Join sorted ``(offset, length)`` records into reads: start, end and record count."""
    joined: list[list[int]] = []
    for offset, length in records:
        if joined and offset <= joined[-1][1] + GAP and offset + length - joined[-1][0] <= RANGE:
            joined[-1][1] = max(joined[-1][1], offset + length)
            joined[-1][2] += 1
        else:
            joined.append([offset, offset + length, 1])
    return [tuple(x) for x in joined]


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """Read the archive records that rows of an index point to.

    The rows are sorted by place, and neighbouring records are fetched with one
    read.  Returns per record ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``, which
    is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        name, source = None, None
        for batch in batches:
            files: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                files.setdefault(file, []).append((offset, length))
            for file, places in files.items():
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                wanted = iter(places)
                for start, end, count in ranges(places):
                    source.seek(start)
                    data = memoryview(source.read(end - start))
                    parts = [next(wanted) for _ in range(count)]
                    yield _as_batch([parse_record(gzip.decompress(data[o - start : o - start + n])) for o, n in parts], RECORDS)

    places = selected.select("file", "offset", "length").repartitionByRange("file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)
