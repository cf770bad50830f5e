"""Registered ids for misspelt product and market names.

Two names that differ by one inserted, deleted or replaced character become equal
once at most one character is deleted from each.  So every name is stored under
itself and all its forms with one character missing, and an equality join on
these forms finds all candidates, without comparing each name with each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlens.operators.conforming import compared_name
from harvestlens.sources.warehouse import ensure_checkpoint_dir


def _forms(name: Column) -> Column:
    """The name, and the name without each of its characters."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), shorter))


def nearest_names(wanted: DataFrame, register: DataFrame) -> DataFrame:
    """The registered id of each wanted name that differs from it by one character at most.

    ``wanted`` has ``place`` and ``name``, ``register`` has ``id``, ``place`` and
    ``name``; only names of one place are compared, without white space and
    with A to Z in lower case.  Returns ``place``, ``name`` as compared, ``id``
    and ``distance``, without names whose nearest ones have several ids.
    """
    names = register.select("id", "place", compared_name(F.col("name")).alias("known")).where("id is not null and known is not null").distinct()
    asked = wanted.select("place", compared_name(F.col("name")).alias("name")).where("name is not null").distinct()
    # A longer name cannot be near any registered one, so its forms are not needed.
    longest = names.agg(F.max(F.length("known"))).first()[0] or 0
    asked = asked.where(F.length("name") <= longest + 1)
    left = asked.withColumn("form", F.explode(_forms(F.col("name"))))
    right = names.withColumn("form", F.explode(_forms(F.col("known"))))
    pairs = left.join(right, ["place", "form"]).select("place", "name", "id", F.levenshtein("name", "known").alias("distance"))
    by_distance = pairs.where("distance <= 1").groupBy("place", "name", "distance").agg(F.min("id").alias("id"), F.max("id").alias("other"))
    nearest = by_distance.groupBy("place", "name").agg(F.min(F.struct("distance", "id", "other")).alias("found")).select("place", "name", "found.*")
    return nearest.where("id = other").drop("other")


def match_misspelt_names(quotes: DataFrame, products: DataFrame, markets: DataFrame, regions: DataFrame) -> DataFrame:
    """Quotes with the ids that their product and market names stand for.

    A market is looked for among those in regions of exactly the quote's
    ``region`` name.  ``product_id`` and ``market_id`` are replaced; they are
    null where no name or several are nearest.  Every quote gives one row with
    its other columns.  The matched names are stored first, so that Spark can
    split the rows of a frequent name between tasks.
    """
    ensure_checkpoint_dir(quotes.sparkSession)
    places = F.broadcast(regions.select("region_id", F.col("region_name").alias("place")).distinct())
    registers = {
        "product": (F.lit(""), products.select(F.col("product_id").alias("id"), F.lit("").alias("place"), F.col("product_name").alias("name"))),
        "market": (F.col("region"), markets.join(places, "region_id").select(F.col("market_id").alias("id"), "place", F.col("market_name").alias("name"))),
    }
    matched = quotes.drop("product_id", "market_id")
    for kind, (place, register) in registers.items():
        name = F.col(f"{kind}_name")
        found = nearest_names(quotes.select(place.alias("place"), name.alias("name")), register)
        found = found.select(F.col("place").alias("_place"), F.col("name").alias("_name"), F.col("id").alias(f"{kind}_id")).checkpoint(eager=True)
        matched = matched.join(found, (place == F.col("_place")) & (compared_name(name) == F.col("_name")), "left").drop("_place", "_name")
    return matched


def match_quality(matched: DataFrame, found: str, true: str) -> DataFrame:
    """Precision and recall of the ids in column ``found`` against those in ``true``."""
    right = F.count_if(F.col(found) == F.col(true))
    return matched.agg((right / F.count(found)).alias("precision"), (right / F.count(true)).alias("recall"))
