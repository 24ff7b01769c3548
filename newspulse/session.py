"""Session helpers: shared storage for written tables and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder the cluster names for checkpoints and intermediate tables.

    Jobs that write tables (stores, caches, ingested tables) put them under
    the session's checkpoint directory, which a cluster points at shared
    storage.  It must be set by whoever owns the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint directory is set on this session; call "
            "spark.sparkContext.setCheckpointDir(<shared folder>) first"
        )
    return path.rstrip("/")


def stable_dir(spark: SparkSession) -> str:
    """Folder for stores and caches that later sessions read again.

    Spark makes a new sub-folder for each session under the checkpoint folder
    that the cluster names; this one lies beside them.
    """
    return f"{shared_dir(spark).rpartition('/')[0]}/newspulse"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared directory."""
    return f"{shared_dir(spark)}/newspulse/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage and cut its lineage.

    Used before iterative work (model fitting loops) so that a lost executor
    recomputes from the checkpoint, not from the raw tables.
    """
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a folder of its own and read back, so that later steps read only the columns they use."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balanced(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Lay out ``df`` for a write partitioned by ``partition_cols``.

    The rebalance hint lets adaptive execution cluster rows of one partition
    value into few tasks while splitting large values over several, so each
    partition folder gets a few well-sized files instead of one file per
    task.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df.hint("rebalance")
