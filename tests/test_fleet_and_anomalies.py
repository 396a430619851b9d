"""Fleet use, shared rides, unusual hours and file changes against plain versions."""

import datetime as dt

import pytest

from meterline.operators import fleet
from meterline.plans.tables import TripTables
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def tables(spark):
    return TripTables(spark, sf_dir("sf0.001"))


@pytest.fixture(scope="module")
def trips(tables):
    return tables.silver_trips.collect()


def test_taxis_in_use(tables, trips):
    hour = dt.timedelta(hours=1)
    got = {r["ts_hour"]: r for r in fleet.taxis_in_use(tables.silver_trips).collect()}
    spans = [(t["tpep_pickup_datetime"], t["tpep_dropoff_datetime"]) for t in trips]
    touched = set()
    for start, end in spans:
        at = start.replace(minute=0, second=0, microsecond=0)
        while at < end:
            touched.add(at)
            at += hour
    assert set(got) == touched
    for ts in sorted(touched)[::7]:
        inside = [(max(a, ts), min(b, ts + hour)) for a, b in spans if a < ts + hour and b > ts]
        at = {m: sum(a <= m < b for a, b in inside) for m in {a for a, _ in inside}}
        peak = max(at.values())
        row = got[ts]
        assert (row["peak_taxis"], row["peak_time"]) == (peak, min(m for m, n in at.items() if n == peak))
        assert row["taxi_hours"] == pytest.approx(sum((b - a) / hour for a, b in inside)) and row["taxi_hours"] <= peak + 1e-9
    assert sum(r["taxi_hours"] for r in got.values()) == pytest.approx(sum((b - a) / hour for a, b in spans))


def test_shared_rides(spark, tables, trips):
    minutes = 60 * 24  # the small table has few trips close together
    got = {(r[0], r[1]): tuple(r)[2:] for r in fleet.shared_rides(tables.silver_trips, minutes).collect()}
    starts = {}
    for t in {tuple(t) for t in trips if t["passenger_count"] in (1, 2) and t["pu_location_id"] != t["do_location_id"]}:
        starts.setdefault((t[1], t[2]), []).append(t[5])
    assert set(got) == set(starts)
    for pair, times in starts.items():
        times.sort()
        shared = at = 0
        while at + 1 < len(times):
            close = times[at + 1] - times[at] <= dt.timedelta(minutes=minutes)
            shared, at = shared + close, at + 1 + close
        assert got[pair] == (len(times), shared, pytest.approx(2 * shared / len(times)))
    assert any(v[1] for v in got.values())
