"""Run one standard query and write its result.

    python -m harvestlens QUERY TABLES_DIR OUTPUT_DIR [--format parquet|orc|json|csv] [--master URL]

QUERY is a name such as ``detect_alerts`` or ``daily_summary_job`` (see
``harvestlens.plans.standard``); TABLES_DIR holds ``<table>.parquet``.
"""

from __future__ import annotations

import argparse
import sys

from harvestlens.plans import standard
from harvestlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m harvestlens", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    run = getattr(standard, f"{args.query}_run", None)
    if run is None:
        names = sorted(n[: -len("_run")] for n in dir(standard) if n.endswith("_run"))
        parser.error(f"unknown query {args.query!r}; known: {', '.join(names)}")
    spark = build_session(f"harvestlens-{args.query}", args.master)
    writer = run(spark, args.tables_dir).write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
