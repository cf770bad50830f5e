"""The layered price warehouse: partitioned ORC tables under one folder.

Tables are written with Spark's dynamic partition overwrite, so a job replaces
exactly the partitions it names or writes rows to and leaves every other one as
it was.  Append-style tables (alerts, forecasts) skip rows whose ids are
already stored, so rerunning a job adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.sources.files import path_exists

# Table layouts: partition columns, and row identity for idempotent appends.
TABLES = {
    "ods_agri_price_raw": {"partition": ["dt"], "ids": None},
    "ods_crawler_log": {"partition": ["dt"], "ids": ["log_id"]},
    "dwd_agri_price_detail": {"partition": ["year", "month"], "ids": ["price_id"]},
    "dwd_price_change_detail": {"partition": ["year", "month"], "ids": ["change_id"]},
    "dws_price_daily_summary": {"partition": ["year", "month"], "ids": None},
    "dws_price_monthly_summary": {"partition": ["year"], "ids": None},
    "ads_price_trend_analysis": {"partition": ["analysis_date"], "ids": None},
    "ads_price_alert": {"partition": ["alert_month"], "ids": ["alert_id", "alert_date"]},
    "ads_price_prediction": {"partition": ["year", "month"], "ids": ["prediction_id", "predict_date"]},
    # Kept by streaming jobs: exact daily statistics, arrived detail rows by
    # micro-batch, and continuously revised alerts.
    "dws_price_daily_stats": {"partition": ["year", "month"], "ids": None},
    "stream_price_detail": {"partition": ["trade_month", "batch_id"], "ids": None},
    "ads_price_alert_live": {"partition": ["alert_month"], "ids": None},
    # Quoted dates with their alerts, and spells of alerts.
    "dws_price_alert_day": {"partition": ["trade_month"], "ids": None},
    "ads_price_alert_episode": {"partition": ["start_year"], "ids": None},
    # When each source was active, by micro-batch, and the alarms for silent ones.
    "stream_source_activity": {"partition": ["batch_id"], "ids": None},
    "ads_source_silence_alarm": {"partition": ["month"], "ids": ["source", "silent_since"]},
}
FORMAT = "orc"
WRITE_OPTIONS = {"compression": "snappy", "partitionOverwriteMode": "dynamic"}


def partition_folder(values: dict) -> str:
    """The folder that Spark stores a partition of dates or numbers in."""
    return "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for name, value in values.items())


class Warehouse:
    """Partitioned ORC tables stored below ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """The stored table, partition columns included; a declared table that was
        never written is empty."""
        columns, reader = TABLE_COLUMNS.get(table), self.spark.read.format(FORMAT)
        if columns:
            if not self.exists(table):
                return self.spark.createDataFrame([], columns)
            reader = reader.schema(columns)
        return reader.load(self.path(table))

    def _writer(self, df: DataFrame, table: str, mode: str):
        """A writer for ``table``.  Rows are rebalanced on the partition columns
        so each partition gets few files, while adaptive execution still splits
        an oversized partition across tasks."""
        parts = TABLES[table]["partition"]
        if parts:
            df = df.hint("rebalance", *parts)
        w = df.write.mode(mode).format(FORMAT).options(**WRITE_OPTIONS)
        return w.partitionBy(*parts) if parts else w

    def replace_partitions(self, df: DataFrame, table: str, touched: DataFrame | None = None) -> None:
        """Replace the partitions that ``touched`` names or ``df`` has rows for.

        A touched partition without new rows ends up empty; others stay as
        stored.  As Spark's dynamic overwrite passes over partitions without
        rows, those that still hold their old files afterwards are overwritten
        one by one with no rows.
        """
        old: set[str] = set()
        if touched is not None and self.exists(table):
            named = {partition_folder(row.asDict()) for row in touched.select(*TABLES[table]["partition"]).distinct().collect()}
            old = {file for file in self._files(table) if self._folder(table, file) in named}
        self._writer(df, table, "overwrite").save(self.path(table))
        if old:
            nothing = self.spark.createDataFrame([], df.drop(*TABLES[table]["partition"]).schema)
            for folder in sorted({self._folder(table, file) for file in old & self._files(table)}):
                nothing.write.mode("overwrite").format(FORMAT).save(f"{self.path(table)}/{folder}")

    def _files(self, table: str) -> set[str]:
        return set(self.spark.read.format(FORMAT).load(self.path(table), schema="stored string").inputFiles())

    def _folder(self, table: str, file: str) -> str:
        """The partition folder of a stored file, such as ``year=2025/month=3``."""
        return "/".join(file.split("/")[-1 - len(TABLES[table]["partition"]) : -1])

    def append_new(self, df: DataFrame, table: str) -> DataFrame:
        """Append the rows of ``df`` whose ids are not stored yet; return them.

        The new rows are written to the shared checkpoint folder first, so the
        anti-join against the stored table is evaluated once, before the
        append changes that table.
        """
        ids = TABLES[table]["ids"]
        parts = TABLES[table]["partition"]
        new = df
        if self.exists(table):
            # An id's partition is fixed by the id itself, so only the
            # partitions the new rows fall in need checking.
            touched = df.select(*parts).distinct()
            stored = self.read(table).join(touched, parts, "left_semi").select(*ids).distinct()
            new = df.join(stored, ids, "left_anti")
        new = new.checkpoint(eager=True)
        self._writer(new, table, "append").save(self.path(table))
        return new

    def replace_rows(self, df: DataFrame, table: str, keys: list[str], touched: DataFrame) -> None:
        """Upsert: in the partitions ``touched`` names, rows whose ``keys`` appear
        in ``touched`` are replaced by ``df``; other rows stay.

        The merged partitions are checkpointed before they overwrite the stored
        ones, as a table cannot be read and overwritten in one plan.
        """
        parts = TABLES[table]["partition"]
        merged = df
        if self.exists(table):
            current = self.read(table).join(
                touched.select(*parts).distinct(), parts, "left_semi"
            )
            kept = current.join(touched.select(*keys).distinct(), keys, "left_anti")
            merged = kept.select(*df.columns).unionByName(df)
        self.replace_partitions(merged.checkpoint(eager=True), table, touched)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's checkpoints at the shared folder named by the session."""
    from harvestlens.session import shared_dir

    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "harvestlens", "checkpoints"))


# Column declarations of the stored tables (partition columns last).
TABLE_COLUMNS = {
    "ods_agri_price_raw": "raw_data string, crawl_time timestamp_ntz, source string, "
    "data_version string, status string, dt date",
    "ods_crawler_log": "log_id string, crawler_name string, url string, status string, "
    "error_msg string, duration bigint, log_time timestamp_ntz, dt date",
    "dwd_agri_price_detail": "price_id string, product_id string, product_name string, "
    "category_id string, market_id string, market_name string, region_id string, "
    "region_name string, avg_price decimal(10,2), wholesale_price decimal(10,2), "
    "retail_price decimal(10,2), highest_price decimal(10,2), lowest_price decimal(10,2), "
    "trade_volume decimal(15,2), trade_date date, crawl_time timestamp_ntz, source string, "
    "data_quality_score decimal(3,2), year int, month int",
    "dwd_price_change_detail": "change_id string, product_id string, region_id string, "
    "trade_date date, prev_price decimal(10,2), curr_price decimal(10,2), "
    "price_change decimal(10,2), price_change_rate decimal(15,2), change_type string, "
    "year int, month int",
    "dws_price_daily_summary": "summary_date date, product_id string, region_id string, "
    "avg_price decimal(10,2), max_price decimal(10,2), min_price decimal(10,2), "
    "price_std decimal(10,2), total_volume decimal(15,2), market_count int, "
    "price_trend string, year int, month int",
    "dws_price_monthly_summary": "summary_year int, summary_month int, product_id string, "
    "region_id string, month_avg_price decimal(10,2), month_max_price decimal(10,2), "
    "month_min_price decimal(10,2), month_start_price decimal(10,2), "
    "month_end_price decimal(10,2), month_change_rate decimal(15,2), "
    "total_volume decimal(15,2), year int",
    "ads_price_trend_analysis": "product_id string, region_id string, ma_7day decimal(10,2), "
    "ma_30day decimal(10,2), current_price decimal(10,2), price_position string, "
    "trend_direction string, trend_strength decimal(15,2), analysis_date date",
    "ads_price_alert": "alert_id string, product_id string, product_name string, "
    "region_id string, region_name string, alert_time timestamp_ntz, alert_level string, "
    "alert_type string, current_price decimal(10,2), normal_range_min decimal(10,2), "
    "normal_range_max decimal(10,2), deviation_rate decimal(15,2), "
    "predicted_price decimal(10,2), prediction_error decimal(15,2), is_handled tinyint, "
    "handle_time timestamp_ntz, handle_result string, alert_date date, alert_month int",
    "ads_price_prediction": "prediction_id string, product_id string, region_id string, "
    "model_name string, model_version string, train_end_date date, predict_date date, "
    "predicted_price decimal(10,2), confidence_lower decimal(10,2), "
    "confidence_upper decimal(10,2), confidence_level decimal(3,2), "
    "prediction_time timestamp_ntz, year int, month int",
    "dws_price_alert_day": "product_id string, region_id string, trade_date date, alerts bigint, "
    "peak_rate decimal(15,2), severity int, trade_month int",
    "ads_price_alert_episode": "product_id string, region_id string, start_date date, end_date date, "
    "alerts bigint, peak_rate decimal(15,2), peak_date date, peak_level string, start_year int",
    "stream_source_activity": "source string, first timestamp_ntz, last timestamp_ntz, batch_id bigint",
    "ads_source_silence_alarm": "source string, silent_since timestamp_ntz, month int",
}


def register_warehouse(spark: SparkSession, root: str, database: str = "price_warehouse") -> DataFrame:
    """Declare every warehouse table over its folder below ``root`` and pick up
    the partitions already stored there.

    Tables are ORC, Snappy-compressed and partitioned as in :data:`TABLES`.
    Returns one row per table: name, location, partition columns and the
    number of partitions found.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/{database}.db'")
    wh = Warehouse(spark, root)
    rows = []
    for table, columns in TABLE_COLUMNS.items():
        parts = TABLES[table]["partition"]
        location = f"{root.rstrip('/')}/{table}"
        name = f"{database}.{table}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {FORMAT} "
            f"OPTIONS (compression 'snappy') PARTITIONED BY ({', '.join(parts)}) "
            f"LOCATION '{location}'"
        )
        found = 0
        if wh.exists(table):
            spark.catalog.recoverPartitions(name)
            found = spark.sql(f"SHOW PARTITIONS {name}").count()
        rows.append((table, location, ",".join(parts), found))
    return spark.createDataFrame(
        rows, "table_name string, location string, partition_columns string, partitions bigint"
    )
