"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans are written against: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion), UTC session time and
# no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "velostat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the plans expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, or else one in the SQL warehouse.

    Jobs that must materialise intermediate tables write below it, never to a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # The warehouse is shared as well; a folder of its own keeps these tables apart.
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/velostat-work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one job's tables."""
    return f"{shared_root(spark)}/velostat/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, *by: str) -> DataFrame:
    """``df`` written to the shared folder, in files of their own per value of the columns ``by``, and read back.

    This cuts the lineage, gives adaptive execution real sizes, and survives
    the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.option("compression", "zstd").partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
