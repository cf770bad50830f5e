"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drawn_by(key: str, share: float) -> Column:
    """True for about ``share`` of all keys, always the same ones.

    The hash has 62 bits, so that a small sample of any table can be drawn.
    """
    return F.pmod(F.xxhash64(key), F.lit(1 << 62)) < int(min(share, 1.0) * (1 << 62))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents.

    Documents are drawn by a hash of their ids, so the same ones are drawn each
    time.  Labels other than 0 and 1, null ids and null texts are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = known.where(drawn_by("doc_id", rows / max(known.count(), 1)))
    # The sample has a fixed size, so the documents are not shuffled to find it.
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "label")
