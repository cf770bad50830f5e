"""Column-expression helpers shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from harvestlens.functions.numbers import (
    PCT,
    PRICE,
    VOLUME,
    COORD,
    half_up,
    parse_number,
    safe_ratio_pct,
)
from harvestlens.functions.text import strip_ws, blank_to_empty, sha256_hex, url_host
from harvestlens.functions.dates import parse_ymd, parse_dump_date

__all__ = [
    "PCT",
    "PRICE",
    "VOLUME",
    "COORD",
    "half_up",
    "parse_number",
    "safe_ratio_pct",
    "strip_ws",
    "blank_to_empty",
    "sha256_hex",
    "url_host",
    "parse_ymd",
    "parse_dump_date",
]
