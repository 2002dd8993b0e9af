"""Readers for the stored tables the jobs start from.

Each table is one Parquet dataset under a data folder given by the caller.
Only the columns a job uses are read: Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METER_READINGS = "meter_readings"
SHEET_ROWS = "sheet_rows"
PRICE_ROWS = "price_rows"
PRICE_SHEET_ROWS = "price_sheet_rows"
PRICE_PAYLOADS = "price_payloads"
TARIFF_PLANS = "tariff_plans"
PLAN_CHANGES = "plan_changes"
READING_CORRECTIONS = "reading_corrections"
SUBSCRIBER_REMOVALS = "subscriber_removals"

# Column layout of the loaded meter rows, as stored.
METER_READINGS_SCHEMA = (
    "reading_id bigint, batch string, source string, row_no bigint, "
    "subscriber_id string, subscriber_name string, date_text string, "
    "hour_text string, kwh_text string, reactive_text string, "
    "capacitive_text string, export_text string, loaded_at timestamp_ntz"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a location is a folder, in whichever file system it lies."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(location) and store.getFileStatus(location).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one stored table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, METER_READINGS)


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHEET_ROWS)


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_ROWS)


def price_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_SHEET_ROWS)


def price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICE_PAYLOADS)


def tariff_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TARIFF_PLANS)


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAN_CHANGES)


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READING_CORRECTIONS)


def subscriber_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIBER_REMOVALS)
