"""The daily load from the response bodies that each run received.

Bodies are stored as they came, before anything reads them. A run is admitted
only if every one of its responses succeeded and holds records, and each feed
leaves at least one record to load. Records without a key or with a count that
is no integer are set aside, with the reason. The records of admitted runs
then load like any polls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.functions import payload as J
from velostat.functions.columns import station_key
from velostat.operators.latest import latest_per_key
from velostat.operators.merge import upsert
from velostat.plans import pipeline as P
from velostat.plans import star as S
from velostat.plans.consolidate import record_order
from velostat.plans.feeds import STATION_FEEDS
from velostat.plans.model import WarehouseModel
from velostat.plans.polls import store_polls, stored_polls
from velostat.sources import landing as L
from velostat.sources import warehouse as W
from velostat.sources.tables import COMMUNE_ROWS, NANTES_ROWS, PARIS_ROWS, POLL_COLUMNS

BODIES = "run_bodies"
RUN_VERDICTS = "run_verdicts"
REJECTED_RECORDS = "rejected_records"
SOURCE = ("run_at", "response_id", "page")

# Per feed: the raw table its records belong to, their key and their position field.
FEEDS = {
    "communes": (COMMUNE_ROWS, L.commune_payload_records, "code", None),
    "paris": (PARIS_ROWS, L.paris_payload_records, "stationcode", "coordonnees_geo"),
    "nantes": (NANTES_ROWS, L.nantes_payload_records, "number", "position"),
}


@dataclass(frozen=True)
class ReadResponses:
    """What a set of responses holds."""

    records: dict[str, DataFrame]
    """Typed records of admitted runs per raw table, with their ``SOURCE`` and ``array_position``."""

    verdicts: DataFrame
    """``run_at`` and ``reason`` of every run; the reason is NULL if the run is admitted."""

    rejected: DataFrame
    """The records set aside: ``feed``, ``SOURCE``, ``array_position`` and ``reason``."""


def read_responses(responses: DataFrame, bodies: DataFrame) -> ReadResponses:
    """Type the records in ``bodies`` and decide which runs of ``responses`` may load."""
    typed, loadable, rejected = {}, None, None
    for feed, (table, parse, key, place) in FEEDS.items():
        rows = parse(bodies, SOURCE).withColumnRenamed("position", "array_position")
        if place:
            rows = rows.withColumn(place, F.when(F.col("lon").isNotNull() | F.col("lat").isNotNull(),
                                                 F.struct("lon", "lat")))
        # Each body is parsed once, for the verdicts and for the load.
        rows = rows.withColumn("reason", L.why_quarantined(key)).checkpoint(eager=True)
        aside = rows.where(F.col("reason").isNotNull()).select(
            F.lit(feed).alias("feed"), *SOURCE, "array_position", "reason")
        typed[table] = rows.where(F.col("reason").isNull()).withColumn("fetched_at", F.col("run_at"))
        runs = typed[table].select("run_at", F.lit(feed).alias("feed")).distinct()
        loadable = runs if loadable is None else loadable.unionByName(runs)
        rejected = aside if rejected is None else rejected.unionByName(aside)

    read = responses.where(F.col("status") != 200).select(
        "run_at", F.concat("feed", F.lit(" answered with status "), "status").alias("reason"))
    broken = bodies.select("run_at", "feed", J.verdict(F.col("body")).alias("verdict")).where(
        F.col("verdict") != J.RECORDS).select("run_at", F.concat("feed", F.lit(" sent a body that is "), "verdict"))
    every = responses.select("run_at").distinct()
    lacking = (every.select("run_at", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
               .join(loadable, ["run_at", "feed"], "left_anti")
               .select("run_at", F.concat("feed", F.lit(" left no record to load"))))
    reasons = read.union(broken).union(lacking).groupBy("run_at").agg(F.min("reason").alias("reason"))
    verdicts = every.join(reasons, "run_at", "left").checkpoint(eager=True)
    admitted = F.broadcast(verdicts.where(F.col("reason").isNull()).select("run_at"))
    return ReadResponses({table: rows.join(admitted, "run_at", "left_semi") for table, rows in typed.items()},
                         verdicts, rejected)


def load_responses(responses: DataFrame, wh: W.Warehouse) -> DataFrame:
    """Load the runs of ``responses`` into ``wh``; returns the fact table.

    Loading a run again changes nothing. Every run's verdict goes to
    ``run_verdicts`` and each record set aside to ``rejected_records``.
    """
    day = F.to_date("run_at").alias("created_date")
    landed = L.accepted_responses(responses).select(
        "run_at", "response_id", "feed", F.col("page").cast("long").alias("page"), "body", day)
    days = wh.merge(BODIES, landed, ["created_date"], lambda old, new: upsert(old, new, ["response_id"]))
    bodies = wh.read_parts(BODIES, landed.schema, days).join(responses.select("response_id"), "response_id", "left_semi")
    read = read_responses(responses, bodies)
    wh.merge(RUN_VERDICTS, read.verdicts.select("*", day).coalesce(1), ["created_date"],
             lambda old, new: upsert(old, new, ["run_at"]))
    wh.merge(REJECTED_RECORDS, read.rejected.select("*", day), ["created_date"],
             lambda old, new: upsert(old, new, ["response_id", "array_position"]))
    touched = {day for table, rows in read.records.items() for day in store_polls(wh, table, rows)}
    P.derive_in_order(stored_polls(wh), wh, sorted(touched))
    return wh.table(W.FACT)


def fact_lineage(responses: DataFrame) -> DataFrame:
    """Per row of the fact table that ``responses`` give: the response and record its counts came from.

    Of repeats that are equal in every field, the one in the smallest
    ``response_id`` counts, and there the first.
    """
    bodies = L.accepted_responses(responses).withColumn("page", F.col("page").cast("long"))
    records = read_responses(responses, bodies).records
    columns = {table: T.StructType.fromDDL(POLL_COLUMNS[table]).fieldNames() for table in records}
    model = WarehouseModel({table: rows.select(*columns[table]) for table, rows in records.items()})
    facts = S.sourced_facts(model.poll_records, model.commune_rows).select(
        "station_id", "city_id", "created_date", "fetched_at")
    sources = None
    for feed in STATION_FEEDS:
        rank = F.struct(record_order(feed), -F.col("response_id"), -F.col("array_position"))
        rows = records[feed.table].select(
            station_key(feed.prefix, feed.code).alias("station_id"), "fetched_at", "response_id", "page",
            F.col("array_position").alias("position"), rank.alias("_first"))
        sources = rows if sources is None else sources.unionByName(rows)
    first = latest_per_key(sources, ["station_id", "fetched_at"], F.col("_first"))
    return facts.join(first, ["station_id", "fetched_at"]).select(
        "station_id", "city_id", "created_date", F.col("fetched_at").alias("run_at"), "response_id", "page", "position")
