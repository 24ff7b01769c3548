"""Readers for the news, article, bar and market-map tables.

Each reader applies the declared schema; Catalyst then prunes columns and
pushes filters (including the ``ingest_date`` partition bound) into the scan.
A table may be a single Parquet file or a folder partitioned by
``ingest_date`` -- the reader does not care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newspulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_events", schemas.NEWS_EVENTS)


def event_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later copies of events, with the columns of :func:`news_events`."""
    return read_table(spark, data_dir, "event_updates", schemas.NEWS_EVENTS)


def article_knowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_knowledge", schemas.ARTICLE_KNOWLEDGE)


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars", schemas.PRICE_BARS)


def market_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_map", schemas.MARKET_MAP)
