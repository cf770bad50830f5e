"""Contiguous shards of nearly equal size.

Rows are sorted across the cluster, each partition's total size gives the
place where it begins in the whole, and the whole is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlens.llm.tables import offsets_before, stored


def contiguous_shards(rows: DataFrame, order: str, size: str, shards: int) -> DataFrame:
    """Cut ``rows``, in ascending ``order``, into ``shards`` runs of nearly equal total ``size``.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from
    0).  A row belongs where its middle falls, so a shard misses the target by
    at most one row's size.  Rows without an order value come first, ties keep
    the order in which they are read, a null size counts as 0, and an empty
    table stays empty.  Pass narrow rows: all columns are sorted and stored.
    """
    read = rows.withColumn("_read", F.monotonically_increasing_id())
    placed = read.repartitionByRange(order, "_read").withColumn("_part", F.spark_partition_id())
    placed = stored(placed.withColumns({"_size": F.coalesce(F.col(size), F.lit(0)).cast("long"), "_one": F.lit(1)}), "shard-order")

    before = offsets_before(placed, "_part", "_size").withColumnRenamed("before", "_bytes")
    rank = offsets_before(placed, "_part", "_one").withColumnRenamed("before", "_rows")
    parts = before.join(rank, "_part")
    total = placed.agg(F.sum("_size")).first()[0] or 0

    so_far = Window.partitionBy("_part").orderBy(F.asc_nulls_first(order), "_read")
    middle = 2 * (F.col("_bytes") + F.sum("_size").over(so_far)) - F.col("_size")
    # The parts are as many as the sort's partitions, and the shards are few.
    cut = (
        placed.join(F.broadcast(parts), "_part")
        .withColumn("_middle", middle)
        .withColumn("_row", F.col("_rows") + F.row_number().over(so_far) - 1)
        .withColumn("shard", F.least(F.expr(f"int(_middle * {shards} div {max(2 * total, 1)})"), F.lit(shards - 1)))
    )
    first = cut.groupBy("shard").agg(F.min("_row").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
