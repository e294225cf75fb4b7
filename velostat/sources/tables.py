"""Readers for the raw tables the daily load receives.

The raw feeds arrive as Parquet tables, one per source, each row stamped with
the ``fetched_at`` time of the poll that returned it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARIS_ROWS = "paris_station_rows"
NANTES_ROWS = "nantes_station_rows"
COMMUNE_ROWS = "commune_rows"
FEED_FETCHES = "feed_fetches"
RUN_RESPONSES = "run_responses"

# The tables that a run of the daily load reads.
POLL_TABLES = (COMMUNE_ROWS, PARIS_ROWS, NANTES_ROWS)
POLL_COLUMNS = {
    COMMUNE_ROWS: "code string, nom string, population bigint, fetched_at timestamp_ntz",
    PARIS_ROWS: "stationcode string, name string, nom_arrondissement_communes string, code_insee_commune string, "
                "coordonnees_geo struct<lon: double, lat: double>, is_installed string, capacity bigint, "
                "numdocksavailable bigint, numbikesavailable bigint, duedate string, fetched_at timestamp_ntz",
    NANTES_ROWS: "number string, name string, contract_name string, address string, "
                 "position struct<lon: double, lat: double>, status string, bike_stands bigint, "
                 "available_bike_stands bigint, available_bikes bigint, last_update string, fetched_at timestamp_ntz",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three poll tables of one folder, keyed by table name."""
    return {name: read_table(spark, folder, name)
            for name in POLL_TABLES}


def local_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A few ``rows`` from the driver as a table, without Python workers."""
    if not rows:
        return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    text = json.dumps([dict(zip(schema.fieldNames(), row)) for row in rows], default=str)
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), T.ArrayType(schema))))


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None where nothing has been written yet; other errors are raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
