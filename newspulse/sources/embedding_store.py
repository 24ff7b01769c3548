"""Append-only embedding store keyed by (text_hash, model).

Each append writes its new rows to a staging folder and then renames the
folder into the store in one step, so readers see a whole commit or none.
Reads keep the earliest-written vector of each key, so a key appears once
and a stored vector never changes, even if two appends raced or a retried
job wrote a batch twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType, StructField, StructType, TimestampNTZType

from newspulse.functions.timecodes import ntz_literal
from newspulse.operators.embeddings import SPARSE, unpacked
from newspulse.operators.joins import bounded_broadcast

STORE_SCHEMA = StructType(
    [
        StructField("text_hash", StringType(), False),
        StructField("model", StringType(), False),
        StructField("embedding", ArrayType(FloatType()), True),
        StructField("written_at", TimestampNTZType(), False),
    ]
)
# Files may hold vectors packed; those without the column ``sparse`` hold all of them whole.
FILE_SCHEMA = StructType([*STORE_SCHEMA, SPARSE])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class EmbeddingStore:
    """Vectors keyed by text hash and model, under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> int:
        fs, p, _ = _fs(self.spark, self.path)
        return sum(st.getPath().getName().startswith("commit=") for st in fs.listStatus(p)) if fs.exists(p) else 0

    def _rows(self, model: str | None = None) -> DataFrame:
        """The rows of all commits, with the name of their commit."""
        schema = StructType([*FILE_SCHEMA, StructField("commit", StringType())])
        if not self._commits():
            return self.spark.createDataFrame([], schema)
        raw = self.spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/commit=*")
        return raw if model is None else raw.where(F.col("model") == F.lit(model))

    def read(self, model: str | None = None) -> DataFrame:
        """One row per key: the earliest-written vector."""
        return unpacked(self.read_packed(model)).select(*STORE_SCHEMA.fieldNames())

    def read_packed(self, model: str | None = None) -> DataFrame:
        """:meth:`read` with vectors as they are stored, for joins.

        No commit has a key twice, and two commits share one only if their appends
        raced.  The keys alone tell whether that has happened, so vectors are not
        shuffled to find out.
        """
        rows = self._rows(model)
        if self._commits() > 1:
            first = F.min(F.struct("written_at", "commit"))
            keys = rows.groupBy("text_hash", "model").agg(F.count(F.lit(1)).alias("_n"), first.alias("_first")).where("_n > 1").drop("_n")
            if keys.take(1):
                rows = rows.join(bounded_broadcast(keys), ["text_hash", "model"], "left")
                rows = rows.where(F.col("_first").isNull() | (F.col("_first") == F.struct("written_at", "commit")))
        return rows.select(*FILE_SCHEMA.fieldNames())

    def keys(self, model: str | None = None) -> DataFrame:
        return self._rows(model).select("text_hash", "model").distinct()

    def append(self, batch: DataFrame, written_at: datetime) -> int:
        """Add the batch's keys not yet stored; returns the number of rows committed.

        ``batch`` holds (text_hash, model, embedding), perhaps packed; only successful vectors
        belong here.  Keys already stored keep their vector and time.  The batch
        is written as it comes and only its keys are compared; it is written
        again without the surplus rows if it has any.
        """
        key = ["text_hash", "model"]
        commit = uuid.uuid4().hex
        staging = f"{self.path}/_staging/{commit}"
        vector = [c for c in ("embedding", "sparse") if c in batch.columns]
        new = batch.select(*key, *vector).where(reduce(or_, (F.col(c).isNotNull() for c in vector)))
        new = new.withColumn("written_at", ntz_literal(written_at))
        new.write.mode("errorifexists").parquet(staging)
        staged = self.spark.read.schema(FILE_SCHEMA).parquet(staging)
        fresh = staged.select(*key).distinct().join(self._rows().select(*key), key, "left_anti")
        count = fresh.count()
        if count == 0:
            return 0
        if count < staged.count():
            staging += "-new"
            # Rows sharing a key embed the same text, so any one of them will do.
            staged.join(fresh, key, "left_semi").dropDuplicates(key).write.mode("errorifexists").parquet(staging)
        fs, src, jvm = _fs(self.spark, staging)
        dst = jvm.org.apache.hadoop.fs.Path(f"{self.path}/commit={commit}")
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not commit embedding batch {staging}")
        return count
