"""harvestlens: Spark-native analytics for agricultural commodity prices.

The library turns scraped price quotes, stored web pages and JSON dumps into a
layered price warehouse, and computes daily and monthly summaries, moving-average
trend signals, graded deviation alerts and per-series forecasts.  Every operator
is a plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so Catalyst can prune, push down and plan the work on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
