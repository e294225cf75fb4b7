"""Outage alerts from polls that arrive late, in pieces, twice, and around a stop."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from velostat.plans.feeds import PARIS
from velostat.sources.tables import POLL_COLUMNS, POLL_TABLES, local_rows
from velostat.streaming.outages import STRETCHES, OutageWatch


def no_polls(spark, name):
    return local_rows(spark, [], T.StructType.fromDDL(POLL_COLUMNS[name]))


def polls(spark, *readings):
    """Made-up polls: (hours since the first day began, station, bikes, free docks)."""
    columns = T.StructType.fromDDL(POLL_COLUMNS[PARIS.table])
    rows = []
    for hour, station, bikes, docks in readings:
        row = dict.fromkeys(columns.fieldNames())
        row |= {"stationcode": station, "numbikesavailable": bikes, "numdocksavailable": docks,
                "fetched_at": at(hour).isoformat()}
        rows.append(list(row.values()))
    return local_rows(spark, rows, columns)


def at(hour):
    return dt.datetime(2024, 10, 1) + dt.timedelta(hours=hour)


def found(watch):
    return sorted(tuple(r) for r in watch.alerts().collect())


def test_late_polls_correct_earlier_alerts(spark, tmp_path):
    watch = OutageWatch(spark, str(tmp_path))
    watch.add(PARIS, polls(spark, (20, "a", 0, 5), (30, "a", 0, None), (54, "a", 3, 0), (20, "b", None, None), (9, None, 0, 0)))
    assert found(watch) == [("PARIS-a", "no_bikes", at(20), at(54), 2), ("PARIS-a", "no_docks", at(54), None, 1)]
    # A late poll ends the first outage on its own day, and an earlier one begins it sooner.
    late = polls(spark, (22, "a", 1, 4), (18, "a", 0, 4))
    for _ in range(2):
        watch.add(PARIS, late)
        assert found(watch) == [("PARIS-a", "no_bikes", at(18), at(22), 2), ("PARIS-a", "no_bikes", at(30), at(54), 1),
                                ("PARIS-a", "no_docks", at(54), None, 1)]


def test_a_watch_resumes_after_a_stop(spark, tmp_path):
    def arrive(*readings):
        for name in POLL_TABLES:
            rows = polls(spark, *readings) if name == PARIS.table else no_polls(spark, name)
            rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    arrive((1, "a", 0, 9), (3, "a", 0, 9))
    root = f"{tmp_path}/store"
    OutageWatch(spark, root).run(str(tmp_path))
    arrive((2, "a", 4, 5), (26, "a", 0, 9))
    stopped = OutageWatch(spark, root)

    def stop(changes, publish=stopped.warehouse.publish):
        if STRETCHES in changes:
            raise InterruptedError
        publish(changes)

    stopped.warehouse.publish = stop
    with pytest.raises(Exception, match="InterruptedError"):
        stopped.run(str(tmp_path))
    resumed = OutageWatch(spark, root)
    resumed.run(str(tmp_path))
    assert found(resumed) == [("PARIS-a", "no_bikes", at(1), at(2), 1), ("PARIS-a", "no_bikes", at(3), None, 2)]
