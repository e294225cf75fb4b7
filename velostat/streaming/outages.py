"""Alerts for stations without bikes or free docks, kept current while polls stream in.

Each batch is merged into the stored polls. For the load days that it touches,
the readings of each station are then cut anew into stretches: readings in a
row that are all empty, or all not. An alert is an empty stretch, joined over
midnight with its neighbours. So a late poll corrects the alerts of its day,
and reading the alerts takes the stretches only, never all polls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.plans.consolidate import by_day, conformed
from velostat.plans.feeds import STATION_FEEDS, StationFeed
from velostat.plans.polls import store_polls, stored_polls
from velostat.sources.warehouse import Warehouse
from velostat.streaming.ingest import drain, table_stream

STRETCHES = "outage_stretches"
STRETCHES_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("readings", T.LongType()),
    T.StructField("empty", T.BooleanType()), T.StructField("created_date", T.DateType()),
    T.StructField("feed", T.StringType())])


def readings(polls: DataFrame, feed: StationFeed) -> DataFrame:
    """Each count that a station reported, as a stretch of one reading.

    ``polls`` holds one record per station and poll, so only the counts are shuffled.
    """
    watched = F.explode(F.array(
        F.struct(F.lit("no_bikes").alias("kind"), F.col("bicycle_available").alias("count")),
        F.struct(F.lit("no_docks").alias("kind"), F.col("bicycle_docks_available").alias("count")))).alias("w")
    return (conformed(by_day(polls.where(F.col(feed.code).isNotNull()), feed), feed, "day_part")
            .select(F.col("id").alias("station_id"), "created_date", "day_part", F.col("fetched_at").alias("started_at"), watched)
            .where("w.count IS NOT NULL")
            .select("created_date", "day_part", "station_id", "w.kind", "started_at", F.lit(1).cast("bigint").alias("readings"),
                    (F.col("w.count") == 0).alias("empty")))


def join_stretches(stretches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One stretch for all that follow each other within ``keys`` and are alike."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    return (stretches.withColumn("_before", F.lag("empty").over(in_order))
            .withColumn("_number", F.count_if(~F.col("empty").eqNullSafe(F.col("_before"))).over(in_order))
            .groupBy(*keys, "_number")
            .agg(F.min("started_at").alias("started_at"), F.sum("readings").alias("readings"),
                 F.any_value("empty").alias("empty"))
            .drop("_number"))


class OutageWatch:
    """Streams the station polls into a store below ``root`` and keeps the outages found in them.

    The same ``root`` resumes an earlier watch where it stopped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, root)

    def add(self, feed: StationFeed, batch: DataFrame) -> None:
        """Store the polls of one batch and cut the readings of their load days anew."""
        days = store_polls(self.warehouse, feed.table, batch)
        if days:
            polls = stored_polls(self.warehouse)[feed.table].where(F.col("created_date").isin(days)).drop("created_date")
            found = join_stretches(readings(polls, feed), ["created_date", "day_part", "station_id", "kind"])
            places = self.warehouse.stage(
                STRETCHES, found.withColumn("feed", F.lit(feed.name)).select(*STRETCHES_SCHEMA.fieldNames()),
                ["created_date", "feed"])
            # A day may be left without any reading.
            replaced = {f"created_date={day}/feed={feed.name}": None for day in days}
            self.warehouse.publish({STRETCHES: replaced | places})

    def run(self, folder: str, **options: str) -> None:
        """Take in every poll that has arrived in ``folder`` since the last run."""
        for feed in STATION_FEEDS:
            drain(table_stream(self.spark, folder, feed.table, **options),
                  lambda batch, _epoch, feed=feed: self.add(feed, batch),
                  f"{self.warehouse.root}/checkpoints/{feed.table}")

    def alerts(self) -> DataFrame:
        """Every outage so far; ``ended_at`` is NULL while it lasts."""
        station = ["station_id", "kind"]
        stretches = join_stretches(self.warehouse.read_parts(STRETCHES, STRETCHES_SCHEMA), station)
        following = F.lead("started_at").over(Window.partitionBy(*station).orderBy("started_at"))
        return (stretches.withColumn("ended_at", following).where("empty")
                .select(*station, "started_at", "ended_at", "readings"))
