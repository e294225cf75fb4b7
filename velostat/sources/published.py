"""Parquet tables whose partitions change all at once.

New rows are written beside the stored ones, into a folder of their own. One
small marker file then names, per table and partition, the folder that counts
from now on. A reader therefore sees a change whole or not at all, and a
writer that stops half-way leaves only folders that nobody reads. There may be
many readers but one writer at a time. Older folders stay, so every earlier
version can be read as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.sources.tables import local_rows, read_if_written

# Per table: the folder that holds each partition, or None where it no longer has one.
Changes = dict[str, dict[str, str | None]]

MARKER = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("part", T.StringType()), T.StructField("folder", T.StringType()),
    T.StructField("folder_parts", T.LongType())])


class PublishedStore:
    """The tables below ``root``, as of ``version`` (by default the latest one)."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self.places: Changes = {}
        # How many partitions each folder holds, to read folders whole where all of them count.
        self.sizes: dict[str, int] = {}
        self._open(version)

    def _open(self, version: int | None) -> None:
        marks = read_if_written(self.spark, f"{self.root}/published", MARKER)
        if marks is None:
            return
        if version is not None:
            marks = marks.where(F.col("version") <= version)
        # One row per table and partition reaches the driver.
        for mark in (marks.groupBy("table_name", "part")
                     .agg(F.max(F.struct("version", "folder", "folder_parts")).alias("last"))
                     .select("table_name", "part", "last.*").collect()):
            self.version = max(self.version, mark["version"])
            if mark["folder"] is not None:
                self.places.setdefault(mark["table_name"], {})[mark["part"]] = mark["folder"]
                self.sizes[mark["folder"]] = mark["folder_parts"]

    def parts(self, table: str) -> dict[str, str]:
        """The partitions that ``table`` has, each with its folder."""
        return dict(self.places.get(table, {}))

    def read_parts(self, table: str, schema: T.StructType, parts: Collection[str] | None = None,
                   staged: dict[str, str] | None = None) -> DataFrame:
        """``table``, or only those of its partitions that ``parts`` names; empty where nothing is stored.

        ``staged`` reads rows that ``stage`` wrote there, before anybody else can.
        """
        places = self.parts(table) if staged is None else staged
        wanted: dict[str, list[str]] = {}
        for part, folder in places.items():
            if parts is None or part in parts:
                wanted.setdefault(f"{self.root}/{table}/load={folder}", []).append(part)
        paths = [path for folder, found in wanted.items()
                 for path in ([folder] if len(found) == self.sizes.get(folder.rpartition("=")[2])
                              else [f"{folder}/{part}" for part in found])]
        if not paths:
            return local_rows(self.spark, [], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
                .parquet(*paths).select(*schema.fieldNames()))

    def stage(self, table: str, rows: DataFrame, by: Sequence[str] = ()) -> dict[str, str]:
        """Write ``rows``, partitioned by the columns ``by``, where no reader looks; returns their places."""
        folder = f"w{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table}/load={folder}"
        places = {"": folder}
        written = rows.write.option("compression", "zstd")
        if by:
            written.partitionBy(*by).parquet(path)
            files = self.spark.read.schema(rows.schema).parquet(path).inputFiles()
            places = {unquote("/".join(file.split("/")[-1 - len(by):-1])): folder for file in files}
        else:
            written.parquet(path)
        self.sizes[folder] = len(places)
        return places

    def merge(self, table: str, rows: DataFrame, by: Sequence[str],
              combine: Callable[[DataFrame, DataFrame], DataFrame],
              before_publishing: Callable[[], None] = lambda: None) -> set[str]:
        """Publish ``rows``; where partitions hold rows already, ``combine(old, new)`` of both.

        Returns the partitions that ``rows`` touched.
        """
        places = self.stage(table, rows, by)
        touched = places.keys() & self.parts(table).keys()
        if touched:
            old = self.read_parts(table, rows.schema, touched)
            places |= self.stage(table, combine(old, self.read_parts(table, rows.schema, touched, places)), by)
        before_publishing()
        self.publish({table: places})
        return set(places)

    def publish(self, changes: Changes) -> None:
        """Let all ``changes`` count at once: a single file appears, or none."""
        version = self.version + 1
        marks = [(version, table, part, folder, self.sizes.get(folder))
                 for table, parts in changes.items() for part, folder in parts.items()]
        if not marks:
            return
        local_rows(self.spark, marks, MARKER).write.mode("append").parquet(f"{self.root}/published")
        self.version = version
        for _, table, part, folder, _ in marks:
            if folder is None:
                self.places.get(table, {}).pop(part, None)
            else:
                self.places.setdefault(table, {})[part] = folder
