"""Standard runs: each query over a warehouse folder with its usual parameters.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet
dataset per table, and returns a DataFrame without running it.  Date ranges
default to the whole table, and the clock is the fixed :data:`RUN_CLOCK`, so
a report can be rerun and compared.  The SQL files in ``plans/sql`` state the
same results for DuckDB over the same tables and serve as independent checks.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from harvestlens.operators import (
    alerts,
    cleaning,
    conforming,
    dumps,
    forecast_scoring,
    level_shifts,
    monitoring,
    reports,
    selectors,
    serving,
    summaries,
    trends,
)
from harvestlens.operators import detail as detail_ops
from harvestlens.operators import extraction, forecast, sparse_forecast
from harvestlens.plans import ingest, jobs
from harvestlens.session import run_folder, ship_package
from harvestlens.sources import broker, exports
from harvestlens.sources.warehouse import Warehouse, ensure_checkpoint_dir
from harvestlens.sources.tables import read_table, scan_prices

# The clock of a standard run (zoneless wall-clock time).
RUN_CLOCK = dt.datetime(2026, 3, 1, 9, 0, 0)


# Statements that others build on, those that build on others first.
PARTS = ("monthly_summary", "trend_signals", "daily_summary", "detect_alerts", "validate_quotes", "ingest_quote_items")


def standard_sql(name: str) -> str:
    """DuckDB SQL stating the standard run of ``name``, with its parameters filled in."""
    text = _sql_body(name)
    for part in PARTS:
        text = text.replace("{" + part + "}", _sql_body(part))
    return text.replace("{now}", RUN_CLOCK.strftime("%Y-%m-%d %H:%M:%S"))


def _sql_body(name: str) -> str:
    text = resources.files("harvestlens.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines)


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_detail")


def scan_prices_run(spark: SparkSession, root: str) -> DataFrame:
    """Every detail row of the table's whole date range, with year and month."""
    return scan_prices(_detail(spark, root), None, None)


def daily_summary_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of every series and date."""
    return summaries.daily_summary(_detail(spark, root))


def normal_range_run(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day normal range of every series and quoted date."""
    return alerts.normal_range(_detail(spark, root))


def detect_alerts_run(spark: SparkSession, root: str) -> DataFrame:
    """Deviation alerts over all dates, without forecasts."""
    return alerts.detect_alerts(_detail(spark, root), now=RUN_CLOCK)


def moving_averages_run(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages of every quote."""
    return trends.moving_averages(_detail(spark, root))


# Parameters of the standard runs.  Trade dates of the tables span 2024-2025;
# windows ending on the last day and reaching back over both years cover them.
LAST_DAY = dt.date(2025, 12, 31)
WHOLE_SPAN_DAYS = 731
HOT_PRODUCT, HOT_REGION = "P_C01_001", "R00101"
COMPARE_DAY = dt.date(2025, 6, 30)
MOVERS_YEAR, MOVERS_MONTH = 2025, 12
BATCH_CUTOFF = dt.datetime(2025, 11, 15, 0, 0, 0)
DATA_VERSION = "1.0"


def _forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_history")


def alerts_with_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Alerts over all dates with the newest stored forecast."""
    return alerts.alerts_with_forecast(_detail(spark, root), _forecasts(spark, root), now=RUN_CLOCK)


def price_deviation_run(spark: SparkSession, root: str) -> DataFrame:
    """Every quote with its normal range, deviation and forecast error."""
    return alerts.price_deviation(_detail(spark, root), forecasts=_forecasts(spark, root))


def alert_counts_run(spark: SparkSession, root: str) -> DataFrame:
    """Alert counts over the whole two-year window."""
    return alerts.alert_counts(_detail(spark, root), LAST_DAY, WHOLE_SPAN_DAYS, now=RUN_CLOCK)


def monthly_summary_run(spark: SparkSession, root: str) -> DataFrame:
    """Monthly summary of every series and month."""
    return summaries.monthly_summary(summaries.daily_summary(_detail(spark, root)))


def monthly_change_run(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-to-last change of every series."""
    return summaries.monthly_change(summaries.daily_summary(_detail(spark, root)))


def price_changes_run(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day changes of every series."""
    return summaries.price_changes(summaries.daily_summary(_detail(spark, root)))


def forecastable_series_run(spark: SparkSession, root: str) -> DataFrame:
    """Series with at least 30 rows."""
    return summaries.forecastable_series(_detail(spark, root))


def trend_signals_run(spark: SparkSession, root: str) -> DataFrame:
    """Trend labels of every quote."""
    return trends.trend_signals(trends.moving_average_frames(_detail(spark, root)))


def price_trend_run(spark: SparkSession, root: str) -> DataFrame:
    """The busiest series' daily summary over the whole table."""
    return serving.price_trend(_detail(spark, root), HOT_PRODUCT, HOT_REGION, None, None)


def current_prices_run(spark: SparkSession, root: str) -> DataFrame:
    """Latest daily summary of every series at the end of the table."""
    return serving.current_prices(_detail(spark, root), LAST_DAY)


def compare_prices_run(spark: SparkSession, root: str) -> DataFrame:
    """The busiest product across every registered region on one day."""
    regions = read_table(spark, root, "region_dim")
    return serving.compare_prices(
        _detail(spark, root), regions, HOT_PRODUCT, regions.select("region_id"), COMPARE_DAY
    )


def latest_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored week of forecasts for the busiest series."""
    return serving.latest_forecast(_forecasts(spark, root), HOT_PRODUCT, HOT_REGION, 7)


def _handled_alerts(spark: SparkSession, root: str) -> DataFrame:
    found = alerts.detect_alerts(_detail(spark, root), now=RUN_CLOCK)
    return serving.apply_alert_actions(found, read_table(spark, root, "alert_actions"))


def apply_alert_actions_run(spark: SparkSession, root: str) -> DataFrame:
    """All alerts with the state of their latest handling action."""
    return _handled_alerts(spark, root)


def list_alerts_run(spark: SparkSession, root: str) -> DataFrame:
    """The second page of 25 alerts, newest first."""
    return serving.list_alerts(_handled_alerts(spark, root), page=2, size=25)


def market_heatmap_run(spark: SparkSession, root: str) -> DataFrame:
    """Per-market mean price and volume over the whole table."""
    return serving.market_heatmap(_detail(spark, root), read_table(spark, root, "market_dim"))


def price_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period report per product and region, also written as a CSV file."""
    report = serving.price_report(
        _detail(spark, root),
        read_table(spark, root, "product_dim"),
        read_table(spark, root, "region_dim"),
    )
    serving.write_price_report(report, f"{run_folder(spark, 'price_report')}/csv")
    return report


def top_price_movers_run(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 risers per region in the table's last month."""
    first = dt.date(MOVERS_YEAR, MOVERS_MONTH, 1)
    daily = summaries.daily_summary(_detail(spark, root), *jobs.month_span(first, first))
    monthly = summaries.monthly_summary(daily, MOVERS_YEAR, MOVERS_MONTH)
    return reports.top_price_movers(monthly, MOVERS_YEAR, MOVERS_MONTH, 10)


def regional_price_spread_run(spark: SparkSession, root: str) -> DataFrame:
    """Regional spread per product and date."""
    return reports.regional_price_spread(summaries.daily_summary(_detail(spark, root)))


def approx_price_percentiles_run(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price percentiles per product and month."""
    return reports.approx_price_percentiles(_detail(spark, root))


def approx_distinct_markets_run(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct quoting markets per region and day."""
    return reports.approx_distinct_markets(_detail(spark, root))


def region_hierarchy_rollup_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily product means for every region of the tree."""
    return reports.region_hierarchy_rollup(
        spark, _detail(spark, root), read_table(spark, root, "region_dim")
    )


def wholesale_retail_margin_run(spark: SparkSession, root: str) -> DataFrame:
    """Retail-wholesale margins per product and month."""
    return reports.wholesale_retail_margin(_detail(spark, root))


def duplicate_quotes_run(spark: SparkSession, root: str) -> DataFrame:
    """Price ids stored more than once."""
    return monitoring.duplicate_quotes(_detail(spark, root))


def late_quotes_run(spark: SparkSession, root: str) -> DataFrame:
    """Crawl lag per source and month."""
    return monitoring.late_quotes(_detail(spark, root))


def source_freshness_run(spark: SparkSession, root: str) -> DataFrame:
    """Source freshness at the end of the table."""
    return monitoring.source_freshness(_detail(spark, root), LAST_DAY)


def market_coverage_run(spark: SparkSession, root: str) -> DataFrame:
    """Market coverage per region over the whole table."""
    return monitoring.market_coverage(
        read_table(spark, root, "market_dim"),
        _detail(spark, root),
        read_table(spark, root, "region_dim"),
    )


def stale_series_run(spark: SparkSession, root: str) -> DataFrame:
    """Series silent for more than a week at the end of the table."""
    return monitoring.stale_series(_detail(spark, root), LAST_DAY, 7)


def page_fetch_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Fetch health per host and status."""
    return monitoring.page_fetch_report(read_table(spark, root, "price_pages"))


def page_latest_fetch_run(spark: SparkSession, root: str) -> DataFrame:
    """Newest successful fetch per URL."""
    return monitoring.page_latest_fetch(read_table(spark, root, "price_pages"))


def restate_touched_months_run(spark: SparkSession, root: str) -> DataFrame:
    """Months that rows crawled after the batch cutoff invalidate."""
    return detail_ops.restate_touched_months(_detail(spark, root), BATCH_CUTOFF)


def merge_detail_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """The detail rows crawled up to the batch cutoff stored in a fresh
    warehouse, then the later rows upserted into it by price id (rewriting
    only the months they touch); returns the stored table."""
    from harvestlens.plans.daily import seed_detail

    existing, batch = detail_ops.split_at(_detail(spark, root), BATCH_CUTOFF)
    wh = _warehouse(spark, "merge_detail_batch")
    seed_detail(wh, detail_ops.latest_per_price_id(existing))
    return ingest.upsert_detail(spark, wh, batch)


def forecast_accuracy_run(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts scored against later daily means."""
    return forecast_scoring.forecast_accuracy(_forecasts(spark, root), _detail(spark, root))


def forecast_known_before_run(spark: SparkSession, root: str) -> DataFrame:
    """Every quote with the newest forecast made before its trade date."""
    return forecast_scoring.forecast_known_before(_detail(spark, root), _forecasts(spark, root))


def price_level_shifts_run(spark: SparkSession, root: str) -> DataFrame:
    """Lasting changes of every series' price."""
    ship_package(spark)
    return level_shifts.price_level_shifts(_detail(spark, root))


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_items")


def _dumps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_records")


def type_quotes_run(spark: SparkSession, root: str) -> DataFrame:
    """Every scraped quote typed."""
    return cleaning.type_quotes(_quotes(spark, root))


def validate_quotes_run(spark: SparkSession, root: str) -> DataFrame:
    """Every typed quote with its reject reason."""
    return cleaning.validate_quotes(cleaning.type_quotes(_quotes(spark, root)))


def normalize_units_run(spark: SparkSession, root: str) -> DataFrame:
    """Valid quotes in per-kilogram prices."""
    validated = validate_quotes_run(spark, root)
    return cleaning.normalize_units(cleaning.valid_quotes(validated))


def impute_prices_run(spark: SparkSession, root: str) -> DataFrame:
    """Valid quotes with missing prices filled."""
    return cleaning.impute_prices(normalize_units_run(spark, root))


def assign_ids_run(spark: SparkSession, root: str) -> DataFrame:
    """Valid quotes with ids and crawl times filled."""
    return cleaning.assign_ids(impute_prices_run(spark, root), RUN_CLOCK)


def wrap_raw_run(spark: SparkSession, root: str) -> DataFrame:
    """Every typed quote in its raw-layer envelope."""
    return cleaning.wrap_raw(validate_quotes_run(spark, root), DATA_VERSION)


def build_price_detail_run(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows built from the cleaned scraped quotes."""
    return cleaning.build_price_detail(
        assign_ids_run(spark, root),
        read_table(spark, root, "product_dim"),
        read_table(spark, root, "region_dim"),
    )


def reject_reason_counts_run(spark: SparkSession, root: str) -> DataFrame:
    """Quotes per source and validation outcome."""
    return monitoring.reject_reason_counts(validate_quotes_run(spark, root))


def clean_flat_records_run(spark: SparkSession, root: str) -> DataFrame:
    """Every dump record cleaned."""
    return dumps.clean_flat_records(_dumps(spark, root), RUN_CLOCK)


# ---- Forecasts -------------------------------------------------------------


def forecast_prices_run(spark: SparkSession, root: str) -> DataFrame:
    """A week of forecasts for every series with enough history."""
    ship_package(spark)
    return forecast.forecast_prices(_detail(spark, root))


def forecast_records_run(spark: SparkSession, root: str) -> DataFrame:
    """That week of forecasts labelled for storage."""
    return forecast.forecast_records(forecast_prices_run(spark, root), RUN_CLOCK)


def forecast_backtest_run(spark: SparkSession, root: str) -> DataFrame:
    """Rolling four-weekly refits of every forecastable series, scored a week ahead."""
    ship_package(spark)
    return forecast.forecast_backtest(_detail(spark, root))


# ---- Scheduled jobs, each into a fresh warehouse folder --------------------

FIRST_DAY = dt.date(2024, 1, 1)


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    ensure_checkpoint_dir(spark)
    return Warehouse(spark, run_folder(spark, name))


def daily_summary_job_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily job over every month of the table."""
    wh = _warehouse(spark, "daily_summary_job")
    return jobs.daily_summary_job(spark, _detail(spark, root), wh, FIRST_DAY, LAST_DAY).rows


def monthly_summary_job_run(spark: SparkSession, root: str) -> DataFrame:
    """The monthly job over every month of the table."""
    wh = _warehouse(spark, "monthly_summary_job")
    return jobs.monthly_summary_job(spark, _detail(spark, root), wh).rows


def trend_analysis_job_run(spark: SparkSession, root: str) -> DataFrame:
    """The trend job over every date of the table."""
    wh = _warehouse(spark, "trend_analysis_job")
    return jobs.trend_analysis_job(spark, _detail(spark, root), wh, FIRST_DAY, LAST_DAY).rows


def alert_detection_job_run(spark: SparkSession, root: str) -> DataFrame:
    """The alert job over every date of the table, with stored forecasts."""
    wh = _warehouse(spark, "alert_detection_job")
    return jobs.alert_detection_job(
        spark, _detail(spark, root), _forecasts(spark, root), wh, FIRST_DAY, LAST_DAY, now=RUN_CLOCK
    ).rows


def alert_backfill_job_run(spark: SparkSession, root: str) -> DataFrame:
    """The backfill job over the whole two-year window."""
    wh = _warehouse(spark, "alert_backfill_job")
    return jobs.alert_backfill_job(
        spark,
        _detail(spark, root),
        _forecasts(spark, root),
        wh,
        LAST_DAY,
        WHOLE_SPAN_DAYS,
        now=RUN_CLOCK,
    ).rows


def forecast_job_run(spark: SparkSession, root: str) -> DataFrame:
    """The batch forecast job, appended to a fresh forecast table."""
    ship_package(spark)
    wh = _warehouse(spark, "forecast_job")
    return jobs.forecast_job(spark, _detail(spark, root), wh, now=RUN_CLOCK).rows


def restate_touched_months_job_run(spark: SparkSession, root: str) -> DataFrame:
    """The restatement job: months invalidated by rows crawled after the cutoff."""
    wh = _warehouse(spark, "restate_touched_months")
    return jobs.restate_job(spark, _detail(spark, root), wh, BATCH_CUTOFF).rows


# ---- Ingest ----------------------------------------------------------------

DUMP_SOURCES = ["agriculture", "market", "ecommerce", "government"]


def ingest_quote_items_run(spark: SparkSession, root: str) -> DataFrame:
    """Scraped quotes cleaned and landed; the landed rows read back."""
    folder = run_folder(spark, "ingest_quote_items")
    return ingest.ingest_quote_items(
        spark, _quotes(spark, root), f"{folder}/landing", f"{folder}/quarantine", RUN_CLOCK
    )


def publish_quotes_run(spark: SparkSession, root: str) -> DataFrame:
    """Broker messages for every landed quote."""
    return broker.quote_messages(ingest_quote_items_run(spark, root))


def process_json_dumps_run(spark: SparkSession, root: str) -> DataFrame:
    """Every source's dump cleaned and exported to CSV (a listed source without a dump is skipped)."""
    folder = run_folder(spark, "process_json_dumps")
    return ingest.process_json_dumps(
        spark, _dumps(spark, root), DUMP_SOURCES, f"{folder}/csv", RUN_CLOCK
    )


def export_flat_csv_run(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned dump records written as CSV per source and read back as text."""
    folder = run_folder(spark, "export_flat_csv")
    flat = dumps.clean_flat_records(_dumps(spark, root), RUN_CLOCK)
    exports.write_csv(flat, f"{folder}/csv")
    return exports.read_csv(spark, f"{folder}/csv")


def load_price_detail_run(spark: SparkSession, root: str) -> DataFrame:
    """Landed quotes loaded into a fresh warehouse's envelope and detail tables."""
    landed = ingest_quote_items_run(spark, root)
    wh = _warehouse(spark, "load_price_detail")
    return ingest.load_price_detail(
        spark,
        landed,
        wh,
        read_table(spark, root, "product_dim"),
        read_table(spark, root, "region_dim"),
        DATA_VERSION,
    )


# ---- Extraction from stored pages ------------------------------------------

SHOP_AS_OF = dt.date(2025, 12, 31)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_pages")


def extract_price_lists_run(spark: SparkSession, root: str) -> DataFrame:
    """Raw quotes of every bulletin and market page."""
    ship_package(spark)
    return extraction.extract_price_lists(_pages(spark, root))


def extract_shop_prices_run(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of every shop product page."""
    ship_package(spark)
    return extraction.extract_shop_prices(_pages(spark, root), SHOP_AS_OF)


def extract_crawl_links_run(spark: SparkSession, root: str) -> DataFrame:
    """New links found on stored listing pages."""
    ship_package(spark)
    return extraction.extract_crawl_links(_pages(spark, root), read_table(spark, root, "source_sites"))


def extract_by_config_run(spark: SparkSession, root: str) -> DataFrame:
    """Configured extraction for every enabled site."""
    ship_package(spark)
    return extraction.extract_by_config(_pages(spark, root), read_table(spark, root, "source_sites"))


def propose_record_selectors_run(spark: SparkSession, root: str) -> DataFrame:
    """Record selectors for sites whose configured one finds nothing."""
    ship_package(spark)
    return selectors.propose_record_selectors(_pages(spark, root), read_table(spark, root, "source_sites"))


def ingest_price_pages_run(spark: SparkSession, root: str) -> DataFrame:
    """Quotes extracted from every stored page, cleaned and landed; read back."""
    ship_package(spark)
    folder = run_folder(spark, "ingest_price_pages")
    return ingest.ingest_price_pages(
        spark,
        _pages(spark, root),
        read_table(spark, root, "source_sites"),
        SHOP_AS_OF,
        RUN_CLOCK,
        f"{folder}/landing",
        f"{folder}/quarantine",
        f"{folder}/links",
    )


# ---- Warehouse and the daily chain -----------------------------------------


def register_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Declare the warehouse over a folder holding the stored detail table and
    a month-partitioned daily summary, and report the partitions found."""
    from harvestlens.plans.daily import seed_detail
    from harvestlens.sources.warehouse import register_warehouse

    wh = _warehouse(spark, "register_warehouse")
    seed_detail(wh, _detail(spark, root))
    jobs.daily_summary_job(spark, _detail(spark, root), wh, FIRST_DAY, LAST_DAY)
    database = "wh_" + wh.root.rsplit("-", 1)[-1]
    return register_warehouse(spark, wh.root, database)


def daily_schedule_run_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily chain for the table's last day over a warehouse seeded with
    the stored detail table; returns the step report."""
    from harvestlens.plans.daily import daily_schedule_run, seed_detail

    ship_package(spark)
    wh = _warehouse(spark, "daily_schedule_run")
    seed_detail(wh, _detail(spark, root))
    names = [
        "quote_items", "price_pages", "source_sites", "dump_records",
        "product_dim", "region_dim", "forecast_history",
    ]
    inputs = {n: read_table(spark, root, n) for n in names}
    return daily_schedule_run(
        spark, inputs, wh, run_folder(spark, "daily_landing"), LAST_DAY, RUN_CLOCK, DUMP_SOURCES
    )


def forecast_holdout_run(spark: SparkSession, root: str) -> DataFrame:
    """Forecast errors on each forecastable series' last 7 dates, beside the
    previous-28-day mean's errors: the forecaster's quality check."""
    ship_package(spark)
    return forecast.holdout_errors(_detail(spark, root))


def price_changes_job_run(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day changes of every month stored in a fresh change table."""
    wh = _warehouse(spark, "price_changes_job")
    jobs.daily_summary_job(spark, _detail(spark, root), wh, FIRST_DAY, LAST_DAY)
    return jobs.price_changes_job(spark, wh, FIRST_DAY, LAST_DAY).rows


def market_price_dispersion_run(spark: SparkSession, root: str) -> DataFrame:
    """Cross-market price dispersion of every product, region and day."""
    return reports.market_price_dispersion(_detail(spark, root))


def alert_action_history_run(spark: SparkSession, root: str) -> DataFrame:
    """Every stored handling action in order, against the alerts of all dates."""
    found = alerts.detect_alerts(_detail(spark, root), now=RUN_CLOCK)
    return serving.alert_action_history(read_table(spark, root, "alert_actions"), found)


def weekly_price_index_run(spark: SparkSession, root: str) -> DataFrame:
    """Chained weekly price index of every region over the whole table."""
    return reports.weekly_price_index(summaries.daily_summary(_detail(spark, root)))


def crawl_log_job_run(spark: SparkSession, root: str) -> DataFrame:
    """Every stored page fetch recorded in a fresh crawl log."""
    wh = _warehouse(spark, "crawl_log_job")
    return jobs.crawl_log_job(spark, _pages(spark, root), read_table(spark, root, "source_sites"), wh).rows


def audit_quote_load_run(spark: SparkSession, root: str) -> DataFrame:
    """Every scraped quote accounted for, per source and crawl day."""
    return monitoring.audit_quote_load(validate_quotes_run(spark, root), RUN_CLOCK)


def forecast_warnings_run(spark: SparkSession, root: str) -> DataFrame:
    """Warnings from the forecasts of every run date."""
    return alerts.forecast_warnings(_forecasts(spark, root), _detail(spark, root))


def crawl_frontier_run(spark: SparkSession, root: str) -> DataFrame:
    """New links and pages to retry after all stored fetches."""
    ship_package(spark)
    return extraction.crawl_frontier(_pages(spark, root), read_table(spark, root, "source_sites"))


def conform_quotes_run(spark: SparkSession, root: str) -> DataFrame:
    """Quotes landed from scraped items and from pages, with registered ids."""
    landed = ingest_quote_items_run(spark, root).unionByName(ingest_price_pages_run(spark, root))
    dims = [read_table(spark, root, name) for name in ("product_dim", "market_dim", "region_dim")]
    return conforming.conform_quotes(landed, *dims)


def history_backfill_job_run(spark: SparkSession, root: str) -> DataFrame:
    """Every date of the table loaded into a fresh warehouse."""
    wh = _warehouse(spark, "history_backfill_job")
    return jobs.history_backfill_job(spark, _detail(spark, root), _forecasts(spark, root), wh, now=RUN_CLOCK).rows


def forecast_sparse_series_run(spark: SparkSession, root: str) -> DataFrame:
    """A week of forecasts for every series too short for a model of its own."""
    return sparse_forecast.forecast_sparse_series(_detail(spark, root))
