"""Near-duplicate documents by MinHash.

A document is its set of distinct word shingles.  Two documents are linked
when the sets' intersection holds at least ``similarity`` percent of their
union, and linked documents form groups.

1. Each set gets many universal hash minima, cut into bands.  Equal sets
   collapse to their least document, so copies cost nothing further.
2. Documents that share a band are candidates.  Linking each to the least
   document of its band, rather than to all of them, and taking connected
   components gives candidate groups that hold every candidate pair.
3. Only texts in candidate groups are read again.  A group is split into
   blocks of bounded size, and the texts of a block are compared in one task,
   first by signature and then on the full sets.  A few texts of a group that
   has several blocks take part in all of them, so a large family of near
   copies is joined across its blocks while each text is sent about once.
4. What may still be linked shares a band but no group so far.  Such texts are
   compared across blocks, except those of the largest family with each other.
5. Connected components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlens.llm.components import connected_components
from harvestlens.llm.tables import stored
from harvestlens.llm.words import LOWER, WordHashes, shingle_set

# Bands of r out of n minima miss a pair of similarity s with probability
# (1 - s^r)^(n / r).  For 0.8, 40 bands of 6 miss about 5 in a million.  They also
# join 15 % of the pairs at 0.4 and 47 % at 0.5, which the comparison of the full
# sets tells apart.  Lower similarities need shorter bands.
MINIMA, ROWS, MISSED = 240, (6, 5, 4, 3, 2, 1), 1e-5
# A block of documents that is compared in memory has at most about this size.
BLOCK_ROWS, BLOCK_BYTES = 1024, 16 << 20
# One in this many blocks' worth of texts takes part in every block of its group.
SHARED = 16

_random = np.random.default_rng(20_011)
SLOPES = _random.integers(0, 2**32, MINIMA, np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, MINIMA, np.uint32)
HASHES = WordHashes()

SETS = "doc_id long, text_hash long, n_bytes long, n_shingles long, set_id binary, bands array<long>"


def _set_of(text: str | None, width: int) -> np.ndarray:
    return shingle_set(HASHES.of((text or "").encode().translate(LOWER).split()), width)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a non-empty set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(SLOPES), 2**32 - 1, np.uint32)
    for part in np.array_split(low, len(low) // 2048 + 1):
        out = np.minimum(out, (part[None, :] * SLOPES[:, None] + SHIFTS[:, None]).min(1))
    return out


def band_rows(similarity: int) -> int:
    """The most minima a band may have to find nearly all pairs of ``similarity`` percent."""
    for rows in ROWS:
        if (1 - (similarity / 100) ** rows) ** (MINIMA // rows) <= MISSED:
            return rows
    raise ValueError(f"pairs of {similarity} % similarity are too unlike to be found by their minima")


def _band_keys(minima: np.ndarray, rows: int) -> list[int]:
    return [xxhash.xxh64_intdigest(row.tobytes(), seed=band) - 2**63 for band, row in enumerate(minima.reshape(-1, rows))]


def _describe(width: int, rows: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = _set_of(text.as_py(), width)
                sizes.append(len(found))
                links = len(found) > 0 and doc_id is not None
                sets.append(xxhash.xxh128_digest(found.tobytes()) if links else None)
                bands.append(_band_keys(signature(found), rows) if links else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "text_hash", "n_bytes")), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_bytes", "n_shingles", "set_id", "bands"],
            )

    return describe


def confirmed_links(
    ids: list[int], sets: list[np.ndarray], similarity: int, families: np.ndarray | None = None, sides: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links between similar sets, leaving out those between sets already joined.

    Sets of equal ``families`` count as joined from the start.  Where ``sides``
    are given, only sets of different sides are compared.
    """
    flat, places = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    members = np.split(places, np.cumsum(sizes)[:-1])
    minima = np.stack([signature(s) for s in sets])
    # Pairs whose share of equal minima is over five standard deviations too low are not compared.
    share = min(similarity, 80) / 100
    slack = 5 * (share * (1 - share) / MINIMA) ** 0.5
    group = np.arange(len(sets)) if families is None else np.unique(families, return_inverse=True)[1]
    marked, links = np.zeros(len(flat), bool), []
    for k in range(len(sets) - 1):
        rest = k + 1 + np.flatnonzero(group[k + 1 :] != group[k])
        if sides is not None:
            rest = rest[sides[rest] != sides[k]]
        alike = rest[(minima[rest] == minima[k]).mean(1) >= similarity / 100 - slack]
        if not len(alike):
            continue
        marked[members[k]] = True
        common = np.array([np.count_nonzero(marked[members[j]]) for j in alike])
        marked[members[k]] = False
        for j in alike[100 * common >= similarity * (sizes[k] + sizes[alike] - common)]:
            if group[j] != group[k]:
                group[group == group[j]] = group[k]
                links.append((ids[k], ids[j]))
    return links


def _compare(width: int, similarity: int):
    def compare(rows: pa.Table) -> pa.Table:
        ids, kind = rows["node"].to_pylist(), rows["node"].type
        sides = rows["block"].to_numpy() if rows["low"][0] != rows["high"][0] else None
        sets = [_set_of(t.as_py(), width) for t in rows["text"]]
        links = confirmed_links(ids, sets, similarity, rows["family"].to_numpy(), sides)
        return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})

    return compare


def _links(pairs: DataFrame, width: int, similarity: int) -> DataFrame:
    """Confirmed links among ``pairs``: texts by group and pair of blocks, ``low`` and ``high``."""
    kind = pairs.schema["node"].dataType
    return pairs.groupBy("group", "low", "high").applyInArrow(_compare(width, similarity), StructType().add("a", kind).add("b", kind))


def _candidate_groups(firsts: DataFrame) -> DataFrame:
    """Connected documents that share a band, as ``node`` and ``group``."""
    bands = firsts.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a != last")
    found = connected_components(bands.join(shared, "band").select("a", F.col("node").alias("b")))
    return found.union(found.select("component", "component").distinct()).toDF("node", "group")


def _blocks(rows: Column, n_bytes: Column) -> Column:
    return F.ceil(F.greatest(rows / BLOCK_ROWS, n_bytes / BLOCK_BYTES)).cast("int")


def _members(firsts: DataFrame) -> DataFrame:
    """Documents of candidate groups, with the number of blocks that their group fills."""
    nodes = _candidate_groups(firsts).join(firsts.select("node", "n_bytes").dropDuplicates(["node"]), "node")
    nodes = stored(nodes, "candidates")
    # Sums are stored before they are joined: Spark splits a hot key only between plain tables.
    sizes = stored(nodes.groupBy("group").agg(_blocks(F.count("*"), F.sum("n_bytes")).alias("blocks")), "group-sizes")
    return nodes.join(sizes, "group")


def _in_blocks(texts: DataFrame) -> DataFrame:
    """Each text in its block, and a few texts in all blocks of their group."""
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit("shared")), SHARED * F.col("blocks")) == 0)
    return (
        texts.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("low", F.explode(F.when(shared, F.expr("sequence(0, blocks - 1)")).otherwise(F.array("block"))))
        .select("node", "text", "group", F.xxhash64("node").alias("family"), "block", "low", F.col("low").alias("high"))
    )


def _still_apart(firsts: DataFrame, members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of groups with several blocks that share a band with another family.

    A family is what the links ``found`` so far connect.
    """
    large = members.where("blocks > 1").join(found, "node", "left").select("node", "group", "n_bytes", F.coalesce("component", "node").alias("family"))
    bands = firsts.join(large, "node").select("node", "family", F.explode("bands").alias("band"))
    mixed = stored(bands.groupBy("band").agg(F.min("family").alias("a"), F.max("family").alias("b")).where("a != b").select("band"), "mixed-bands")
    return stored(large.join(bands.join(mixed, "band").select("node").distinct(), "node", "left_semi"), "still-apart")


def _across_blocks(apart: DataFrame) -> DataFrame:
    """The pairs of blocks in which each text meets those of all other families.

    The largest family of a group has blocks of its own, which come first and
    are not compared with each other.
    """
    families = apart.groupBy("group", "family").agg(F.count("*").alias("rows"), F.sum("n_bytes").alias("n_bytes"))
    groups = families.groupBy("group").agg(
        F.max(F.struct("rows", "n_bytes", "family")).alias("main"), F.sum("rows").alias("rows"), F.sum("n_bytes").alias("n_bytes")
    )
    main_rows, main_bytes = F.col("main.rows"), F.col("main.n_bytes")
    sizes = groups.select(
        "group",
        F.col("main.family").alias("main"),
        _blocks(main_rows, main_bytes).alias("first"),
        _blocks(F.col("rows") - main_rows, F.col("n_bytes") - main_bytes).alias("others"),
    )
    block = F.expr("int(if(family = main, pmod(xxhash64(node), first), first + pmod(xxhash64(node), others)))")
    return (
        apart.join(stored(sizes, "family-sizes"), "group")
        .withColumn("block", block)
        .withColumn("meets", F.expr("filter(sequence(0, first + others - 1), x -> x >= first or block >= first)"))
        .select("node", "group", F.xxhash64("family").alias("family"), "block", "meets")
    )


def _joined(firsts: DataFrame, texts: Callable[[DataFrame], DataFrame], width: int, similarity: int) -> DataFrame:
    """Connected components of all links between ``firsts``; ``texts`` adds the texts of nodes."""
    members = stored(_members(firsts), "members")
    # The members grow with the documents, so they are never broadcast.
    found = connected_components(_links(_in_blocks(texts(members.hint("merge"))), width, similarity))
    if members.where("blocks > 1").isEmpty():
        return found
    apart = _still_apart(firsts, members, found)
    if apart.isEmpty():
        return found
    pairs = texts(_across_blocks(apart)).withColumn("other", F.explode("meets"))
    pairs = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("meets", "other")
    return connected_components(found.toDF("a", "b").union(_links(pairs, width, similarity)))


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``similarity`` percent or more.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Returns, for every row of ``docs``: ``doc_id``,
    ``n_shingles`` (distinct shingles), ``component_id`` (the least document
    it is connected with, itself included), ``kept``, true for that least
    document, and ``text_hash``, which tells rows that share an id apart.

    A text with fewer words than ``width`` has one shingle, all its words.  A
    null, empty or blank text has none and is connected with nothing.  A row
    without ``doc_id`` is connected with nothing, has no component and is kept.
    Rows that repeat a ``doc_id`` are each judged by their own text, so an id
    with several texts may name several groups.  Other columns of ``docs`` are
    not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    read = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    described = stored(read.mapInArrow(_describe(width, band_rows(similarity)), SETS), "shingle-sets")
    # An id tells documents apart, unless it has several texts somewhere; then id and text do.
    ids = described.where("doc_id is not null").groupBy("doc_id")
    ids = ids.agg((F.min("text_hash") != F.max("text_hash")).alias("several"), (F.count("*") > 1).alias("repeated"))
    several, repeated = ids.agg(F.max("several"), F.max("repeated")).first()
    node = F.struct("doc_id", "text_hash") if several else F.col("doc_id")
    described, texts = described.withColumn("node", node), texts.withColumn("node", node).select("node", "text")
    least = stored(described.where("set_id is not null").groupBy("set_id").agg(F.min("node").alias("first")), "set-leaders")
    # Rows that stand for their set; the others are copies of one of them.
    firsts = described.join(least.select(F.col("first").alias("node")), "node", "left_semi").where("bands is not null")

    def texts_of(nodes: DataFrame) -> DataFrame:
        found = texts.join(nodes, "node")
        return found.dropDuplicates(["node"]) if repeated else found

    found = _joined(firsts, texts_of, width, similarity).withColumnRenamed("node", "first")
    sets = described.drop("bands").join(least, "set_id", "left").join(found, "first", "left")
    component = F.coalesce("component", "first", "node")
    component_id = component["doc_id"] if several else component
    return sets.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"), "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one document of each group that :func:`near_duplicate_groups` finds.

    Of rows that repeat both id and text one stays.  Rows without ``doc_id``
    all stay.  All columns of ``docs`` are kept.
    """
    gone = near_duplicate_groups(docs, width, similarity).where("not kept").select("doc_id", "text_hash")
    # The row itself travels as one column, whose fields may have any name.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    left = rows.join(gone.distinct(), ["doc_id", "text_hash"], "left_anti")
    lone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return left.withColumn("lone", lone).dropDuplicates(["doc_id", "text_hash", "lone"]).select("row.*")
