"""Session helpers: where shared output goes and how lineage is cut."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without that setting the warehouse folder is used, which a cluster shares
    as well; a machine-local temporary folder never is.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/courtline-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used before iterative work (many k-means fits over one feature table) so
    that a lost executor re-reads the checkpoint instead of recomputing the
    whole cleaning plan, and each fit does not replay it either.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh run folder and read it back.

    Later uses read only the columns they need, see the table's real size,
    and never recompute the plan behind it, even after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
