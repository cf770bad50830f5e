"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
tables that ``docs`` came from, and works on all documents that the stage
before it kept.  Between stages the documents are stored, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from harvestlens.llm.near_duplicates import drop_near_duplicates
from harvestlens.llm.packing import pack_documents
from harvestlens.llm.quality import drop_low_quality, train_quality_model
from harvestlens.llm.tables import ready, stored
from harvestlens.llm.tokens import read_definition
from harvestlens.llm.toxicity import drop_toxic, train_toxicity_model
from harvestlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or the learned verdict."""
    model = train_quality_model(docs, read_table(ready(spark), root, "labels"))
    return drop_low_quality(docs, model)


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents scored as toxic."""
    model = train_toxicity_model(docs, read_table(ready(spark), root, "labels"))
    return drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ready(spark)
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    ready(spark)
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(docs, definition, end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; returns the packed pieces."""
    docs = read_table(ready(spark), root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
