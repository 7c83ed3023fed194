"""Readers for the landed tables, each with its explicit schema.

A table named ``name`` lives at ``{tables_dir}/{name}.parquet`` (a file or a
folder of files). Only the columns a query uses are read: Spark prunes the
scan to them, nested payload fields included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrecon import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_events")


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages")


def property_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "property_state")


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


def fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts")


def register_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_owners")


def register_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_persons")


def feed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_requests")
