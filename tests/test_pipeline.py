"""The stored load: replay, refused runs, stops, late days, withdrawn runs, streams and SQL."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from velostat.plans.model import WarehouseModel
from velostat.plans.responses import REJECTED_RECORDS, RUN_VERDICTS, fact_lineage, load_responses
from velostat.sources import warehouse as W
from velostat.sources.tables import read_raw

FIRST = dt.date(2024, 10, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(n - 1)


@pytest.fixture(scope="module")
def raws(spark, data_dir):
    """The first four load days, kept in memory."""
    full = read_raw(spark, f"{data_dir}/odd")
    return {k: v.where(F.to_date("fetched_at") < F.lit(day(5))).cache() for k, v in full.items()}


def new_warehouse(spark) -> W.Warehouse:
    return W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def assert_same_tables(wh, raws):
    m = WarehouseModel(raws)
    expected = {W.CITY_HISTORY: m.city_history, W.STATION_HISTORY: m.station_history,
                W.STATEMENT_HISTORY: m.statement_history, W.DIM_CITY: m.dim_city, W.DIM_STATION: m.dim_station, W.FACT: m.fact}
    for table, want in expected.items():
        d = diff(rows_of_spark(wh.table(table).select(*want.columns)), rows_of_spark(want))
        assert not d, f"{table}: {d}"


def without(raws, condition):
    return {name: rows.where(~condition) for name, rows in raws.items()}


def bodies(bikes: int, city: str = "00007") -> dict[str, str]:
    """Made-up answers of the three feeds."""
    station = {"stationcode": "1", "name": "A", "code_insee_commune": city, "capacity": "12", "numbikesavailable": bikes,
               "numdocksavailable": 3, "duedate": "2024-12-02T06:00:00+01:00", "coordonnees_geo": {"lon": 2.0, "lat": 48.0}}
    return {"communes": json.dumps([{"code": "00007", "nom": "Ville"}, {"code": "00008", "nom": "Autre"}]),
            "paris": json.dumps([station | {"stationcode": None}, station, station]),
            "nantes": json.dumps([{"number": 5, "contract_name": "ville", "available_bikes": 1, "available_bike_stands": 2},
                                  {"number": 6, "contract_name": "ville", "available_bikes": "many"}])}


def test_load_from_response_bodies(spark):
    runs = [dt.datetime(2024, 12, 2, 6), dt.datetime(2024, 12, 2, 12), dt.datetime(2024, 12, 2, 18), dt.datetime(2024, 12, 3, 6)]
    answers = [bodies(4), bodies(9) | {"nantes": "[{"}, bodies(5, "00008"), bodies(7) | {"communes": "[]"}]
    rows = [(10 * i + j, run, feed, j, 200, body)
            for i, (run, answer) in enumerate(zip(runs, answers)) for j, (feed, body) in enumerate(answer.items())]
    rows.append((99, runs[3], "paris", 9, 503, ""))
    responses = spark.createDataFrame(rows, "response_id long, run_at timestamp_ntz, feed string, page long, status int, body string")
    wh = new_warehouse(spark)
    expected = {("PARIS-1", "00007", 4), ("PARIS-1", "00008", 5), ("NANTES-5", "00007", 1)}
    for _ in range(2):
        facts = load_responses(responses, wh).collect()
        assert {(r["station_id"], r["city_id"], r["bicycle_available"]) for r in facts} == expected and len(facts) == 3
    verdicts = wh.read_parts(RUN_VERDICTS, spark.createDataFrame([], "run_at timestamp_ntz, reason string").schema)
    assert {r["run_at"]: r["reason"] for r in verdicts.collect()} == {
        runs[0]: None, runs[1]: "nantes left no record to load", runs[2]: None, runs[3]: "communes left no record to load"}
    rejected = wh.read_parts(REJECTED_RECORDS, spark.createDataFrame([], "feed string, reason string").schema)
    assert rejected.where("reason = 'bad_count'").count() == 3 and rejected.where("reason = 'null_key'").count() == 4
    sources = {(r["station_id"], r["city_id"]): (r["response_id"], r["position"]) for r in fact_lineage(responses).collect()}
    assert sources == {("PARIS-1", "00007"): (1, 1), ("PARIS-1", "00008"): (21, 1), ("NANTES-5", "00007"): (22, 0)}
