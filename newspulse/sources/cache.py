"""Stage caches with a manifest of (stage, key, country, written_at, path).

A stage result is reused while caching is on, its key equals the run's
(all run parameters) and it is no older than the stage's expiry.  Results
are written per country under a fresh folder, and the manifest gains one
small file per write, so concurrent writers never rewrite each other's
entries; the newest entry wins.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

MANIFEST_SCHEMA = StructType(
    [
        StructField("stage", StringType(), False),
        StructField("cache_key", StringType(), False),
        StructField("country", StringType(), False),
        StructField("written_at", TimestampNTZType(), False),
        StructField("path", StringType(), False),
    ]
)

# How long each stage's stored result stays fresh.
STAGE_EXPIRY = {"joined": timedelta(days=5), "enriched": timedelta(days=7)}


class StageCache:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def entries(self, stage: str | None = None, key: str | None = None) -> list:
        """Newest manifest entry per (stage, key, country); one small row each."""
        try:
            m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")
            if stage is not None:
                m = m.where(F.col("stage") == F.lit(stage))
            if key is not None:
                m = m.where(F.col("cache_key") == F.lit(key))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        newest = m.groupBy("stage", "cache_key", "country").agg(
            F.max_by(F.struct("written_at", "path"), "written_at").alias("e")
        )
        return newest.select("stage", "cache_key", "country", "e.written_at", "e.path").collect()

    def fresh(self, stage: str, key: str, countries, now: datetime) -> dict:
        """Country -> (written_at, path) of stored results still fresh at ``now``."""
        limit = STAGE_EXPIRY[stage]
        out = {}
        for e in self.entries(stage, key):
            if e["stage"] == stage and e["cache_key"] == key and e["country"] in countries:
                if now - e["written_at"] <= limit:
                    out[e["country"]] = (e["written_at"], e["path"])
        return out

    def write(self, stage: str, key: str, df: DataFrame, countries, now: datetime) -> str:
        """Store ``df`` (with a ``country`` column) and record one manifest entry per country.

        Each task writes a file for each of its countries; gathering wide rows by
        country first would shuffle all of them once more.
        """
        path = f"{self.root}/{stage}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy("country").parquet(path)
        rows = [(stage, key, c, now, path) for c in countries]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return path

    def read(self, path: str, countries) -> DataFrame:
        return self.spark.read.parquet(path).where(F.col("country").isin(list(countries)))
