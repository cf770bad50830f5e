"""The operators applied to whole tables with production parameters.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet
dataset per table, and returns one row per document, page or query result with
digests of the operator's real output, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.llm import byte_bpe, licences, main_text, near_duplicates, nearest, packing, quality, resampling, sharding, token_files, toxicity, warc, whitening
from harvestlens.llm.tables import ready
from harvestlens.llm.tokens import read_definition
from harvestlens.session import run_folder
from harvestlens.sources.tables import read_table


def near_duplicate_run(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 % or more."""
    docs = read_table(ready(spark), root, "documents")
    return near_duplicates.near_duplicate_groups(docs, width=4, similarity=80)


def _tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_run(spark: SparkSession, root: str) -> DataFrame:
    """Every text encoded to byte-level BPE ids and decoded back."""
    docs = read_table(ready(spark), root, "documents")
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_run(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = read_table(ready(spark), root, "documents")
    pieces = packing.pack_documents(docs, read_definition(_tokenizer_file("byte_bpe_50k.json")), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_run(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to token files in order of their ids, and read back."""
    docs = read_table(ready(spark), root, "documents")
    folder = run_folder(spark, "token-files")
    index = token_files.write_token_files(docs, read_definition(_tokenizer_file("word_bpe_49k.json")), 1, folder)
    found = token_files.read_token_files(index, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sharding_run(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, in order of their ids."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(ready(spark), root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.contiguous_shards(docs, "doc_id", "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_run(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back."""
    folder = run_folder(ready(spark), "archives")
    index = warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_run(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every document, learned from the quality labels."""
    docs = read_table(ready(spark), root, "documents")
    model = quality.train_quality_model(docs, read_table(spark, root, "labels"))
    return quality.quality_verdicts(docs, model)


def toxicity_run(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    Documents whose id has a CRC-32 of remainder 1 by 3 are held out, so the
    scores can be held against their labels.
    """
    docs = read_table(ready(spark), root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.train_toxicity_model(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"), "spans"
    )


def main_text_run(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(ready(spark), root, "pages")
    found = main_text.extract_main_text(pages, main_text.learn_weights(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_run(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(ready(spark), root, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


# Phrases whose places the licence scan reports, with the licences they name.
LICENCE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def licence_run(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    docs = read_table(ready(spark), root, "documents")
    return licences.scan_licences(docs, LICENCE_PHRASES).select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def resampling_run(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark texts."""
    docs = read_table(ready(spark), root, "documents")
    return resampling.resample(docs, read_table(spark, root, "benchmark"), percent=10, seed=2024)


def whitening_run(spark: SparkSession, root: str) -> DataFrame:
    """All vectors on their eight directions of greatest spread, each with variance 1.

    A ``deviation`` beyond 63 bits is null here.
    """
    vectors = read_table(ready(spark), root, "embeddings")
    return whitening.whiten(vectors, components=8).withColumn("deviation", F.col("deviation").try_cast("long"))
