"""Named jobs over a folder of raw tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the raw
tables it needs from ``folder`` and builds its answer lazily.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from velostat.functions.columns import load_day
from velostat.plans import consolidate as C
from velostat.plans import monitoring as MO
from velostat.plans import quality as Q
from velostat.plans import reports as R
from velostat.plans import star as S
from velostat.plans.feeds import NANTES, PARIS
from velostat.plans.model import WarehouseModel
from velostat.plans.responses import fact_lineage as lineage
from velostat.plans.responses import load_responses
from velostat.plans.sql_views import DEFAULT_WAREHOUSE_SQL, run_sql
from velostat.session import fresh_folder, stored
from velostat.sources import warehouse as W
from velostat.sources.published import PublishedStore
from velostat.sources.tables import FEED_FETCHES, PARIS_ROWS, RUN_RESPONSES, read_raw, read_table
from velostat.sources.warehouse import Warehouse
from velostat.streaming.outages import OutageWatch


def _model(spark: SparkSession, folder: str) -> WarehouseModel:
    return WarehouseModel.from_folder(spark, folder)


def _written(spark: SparkSession, table: str, rows: DataFrame, **options: bool) -> DataFrame:
    """``rows`` inserted into ``table`` of a new warehouse, as read back from it."""
    return Warehouse(spark, fresh_folder(spark, "warehouse")).insert_or_replace(table, rows, **options)


# ------------------------------------------------------------------ histories

def city_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated commune history: one row per commune code and load day."""
    return _written(spark, W.CITY_HISTORY, _model(spark, folder).city_history)


def city_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased commune name to one commune code, after the last load day."""
    return _model(spark, folder).city_code_lookup


def stations_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll of the code-keyed feed, one station record per station."""
    return _model(spark, folder).station_batch(PARIS)


def stations_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll of the name-keyed feed, station records with resolved city codes."""
    return _model(spark, folder).station_batch(NANTES)


def statements_paris(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll of the code-keyed feed, one availability reading per station."""
    return _model(spark, folder).statement_batch(PARIS)


def statements_nantes(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll of the name-keyed feed, one availability reading per station."""
    return _model(spark, folder).statement_batch(NANTES)


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated station history of both feeds, one row per station and load day."""
    return _written(spark, W.STATION_HISTORY, _model(spark, folder).station_history)


def statement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated history of availability readings, one row per station and load day."""
    return _written(spark, W.STATEMENT_HISTORY, _model(spark, folder).statement_history)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Station history rows at the table's latest load day."""
    return _model(spark, folder).latest_stations


def station_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five stations of the latest load day by id."""
    return R.station_preview(_model(spark, folder).latest_stations)


# ------------------------------------------------------------------ star

def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """City dimension: latest values of every commune ever loaded."""
    return _written(spark, W.DIM_CITY, S.dated_dimension(_model(spark, folder).city_history, C.DIM_CITY_COLUMNS))


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension of both feeds: latest values, retired stations kept."""
    return _written(spark, W.DIM_STATION, _model(spark, folder).dated_dim_station)


def dim_station_as_of(spark: SparkSession, folder: str, day: str = "2024-10-31") -> DataFrame:
    """The station dimension as it stood after load day ``day``."""
    return S.dim_station_as_of(_model(spark, folder).station_history, day)


def fact_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Availability facts of the latest load, stamped with the run date."""
    return _model(spark, folder).fact_statement


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after every run, each run inserting or replacing its rows."""
    return _written(spark, W.FACT, _model(spark, folder).fact, by_day=True)


# ------------------------------------------------------------------ reports

def docks_by_city(spark: SparkSession, folder: str,
                  cities=R.DEFAULT_CITIES) -> DataFrame:
    """Free docks per named city on the latest load day."""
    m = _model(spark, folder)
    return R.docks_by_city(m.latest_day.fact, m.latest_station_day, m.dim_city, cities)


def bikes_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Mean available bikes per station over all fact rows."""
    m = _model(spark, folder)
    # From the readings of each day, which share the shuffle of the facts.
    return R.bikes_by_station(m.fact, S.dated_dimension(m.day_readings, ("id", "name", "code", "address")))


def docks_by_city_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily free docks, bikes and reporting stations per city."""
    m = _model(spark, folder)
    return R.docks_by_city_daily(m.fact, m.dim_city)


def bikes_by_city_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bikes and free docks per city over all days."""
    m = _model(spark, folder)
    return R.bikes_by_city_mean(m.fact, m.dim_city)


def city_capacity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Installed docks per city on the latest load day."""
    m = _model(spark, folder)
    return R.city_capacity_totals(m.fact_statement, m.latest_stations, m.dim_city)


def unresolved_station_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day stations whose city cannot reach the fact."""
    m = _model(spark, folder)
    return R.unresolved_station_cities(m.latest_stations, m.city_history)


def city_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Commune names shared by several codes, with the code the lookup picks."""
    m = _model(spark, folder)
    return R.city_name_conflicts(m.city_history, m.city_code_lookup)


def stale_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings older than the day they were loaded."""
    return R.stale_readings(_model(spark, folder).statement_history)


def station_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of station descriptions between consecutive load days."""
    return R.station_changes(_model(spark, folder).station_history)


def station_churn(spark: SparkSession, folder: str) -> DataFrame:
    """First and last load day and days present per station."""
    return R.station_churn(_model(spark, folder).station_history)


def empty_full_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and full readings per city and day."""
    m = _model(spark, folder)
    return R.empty_full_stations(m.fact, m.dim_city)


def occupancy_by_city_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of installed docks holding a bike per city and day."""
    m = _model(spark, folder)
    return R.occupancy_by_city_day(m.fact, C.station_history_from(m.day_readings))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Readings against facts per load day."""
    m = _model(spark, folder)
    return R.fact_reconciliation(m.statement_history, m.fact)


def commune_register_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Communes added, removed and revised between consecutive load days."""
    return R.commune_register_delta(_model(spark, folder).city_history)


def status_mix_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stations per city, day and status word."""
    return R.status_mix_by_city(_model(spark, folder).station_history)


def approx_distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stations per commune code and day of the raw code-keyed feed."""
    return R.approx_distinct_stations(read_table(spark, folder, PARIS_ROWS))


def approx_bikes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of available bikes per city."""
    return R.approx_bikes_quantiles(_model(spark, folder).fact)


# ------------------------------------------------------------------ checks

def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records without their key, per table and poll; they are also written apart, each as it came."""
    raws = read_raw(spark, folder)
    Q.quarantined_union(raws).write.parquet(fresh_folder(spark, "quarantine"))
    return Q.null_violations(raws)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Station keys repeated within one poll."""
    return Q.duplicate_keys(_model(spark, folder).raws)


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose station or city is missing from its dimension."""
    m = _model(spark, folder)
    return Q.orphan_facts(m.fact, m.dim_station, m.dim_city)


def run_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, record count and NULL keys per run and feed."""
    return Q.run_validation(_model(spark, folder).raws)


def poll_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Stations present, added and dropped per poll of each feed."""
    return Q.poll_completeness(_model(spark, folder).raws)


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Rows replaced, inserted and kept by each same-day rerun, per history."""
    return Q.history_upsert(_model(spark, folder).raws)


# ------------------------------------------------------------------ landing

def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_FETCHES)


# ------------------------------------------------------------------ stored warehouse


def landed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse from the bodies that each run received; the fact table."""
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    return load_responses(read_table(spark, folder, RUN_RESPONSES), wh)


def fact_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The response and record that each fact row came from."""
    return lineage(read_table(spark, folder, RUN_RESPONSES))


# ------------------------------------------------------------------ streaming


def outage_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """When each station ran out of bikes or free docks, and when it recovered, from streamed polls."""
    watch = OutageWatch(spark, fresh_folder(spark, "stream-outages"))
    watch.run(folder)
    return watch.alerts()


# ------------------------------------------------------------------ service and monitoring


def station_idle_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of load days on which a station's bike count did not change."""
    return MO.idle_spans(_model(spark, folder).statement_history)


def reading_lag_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """How old readings were when polled, per feed and day."""
    return MO.reading_lags(read_raw(spark, folder))


# ------------------------------------------------------------------ learning
