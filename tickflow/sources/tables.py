"""Readers for the archived feed tables (Parquet, one folder per table set)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECORD_COLUMNS = ("msg_partition", "msg_offset", "msg_ts", "msg_key", "value")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the trade topic: msg_partition, msg_offset, msg_ts, msg_key, value."""
    return read_table(spark, folder, "trade_messages")


def ranking_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies posted to the ranking dashboard: post_id, received_at, content_type, body."""
    return read_table(spark, folder, "ranking_posts")


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only store of per-day, per-market totals, versioned by corrections."""
    return read_table(spark, folder, "daily_totals")
