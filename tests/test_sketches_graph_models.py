"""Approximate, graph and model jobs checked against brute force or held-out data."""

import datetime as dt
import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tripflow import jobs
from tripflow.operators import graph, models


def exact(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW trips AS SELECT * FROM read_parquet('{tables}/trips.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_bikes_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r[0]: r[1] for r in jobs.approx_distinct_bikes_per_day(spark, tables).collect()}
    want = dict(exact(tables, """SELECT CAST(timezone('UTC', start_time) AS DATE), COUNT(DISTINCT bike_id)
        FROM trips WHERE start_time IS NOT NULL AND bike_id IS NOT NULL GROUP BY 1"""))
    assert got.keys() == want.keys()
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in want.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_trips_within_two_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_trips_per_month(spark, tables).collect()}
    want = {(y, m): n for y, m, n in exact(tables, """SELECT year(timezone('UTC', start_time)),
        month(timezone('UTC', start_time)), COUNT(DISTINCT trip_id)
        FROM trips WHERE start_time IS NOT NULL AND trip_id IS NOT NULL GROUP BY 1, 2""")}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.02 * n for k, n in want.items())


def test_approx_quantiles_have_ranks_within_one_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    durations = defaultdict(list)
    for name, d in exact(tables, "SELECT start_station_name, duration_minutes FROM trips WHERE duration_minutes IS NOT NULL"):
        durations[name].append(d)
    for name, n, p50, p90 in jobs.approx_duration_quantiles_by_station(spark, tables).collect():
        values = sorted(durations[name])
        assert n == len(values)
        slack = max(1, 0.01 * n)
        for p, q in ((p50, 0.5), (p90, 0.9)):
            target = math.ceil(q * n)
            lo = values.index(p) + 1
            hi = len(values) - values[::-1].index(p)
            assert lo - slack <= target <= hi + slack


def test_duration_effects_are_broadcast_only_if_small(spark, monkeypatch):
    trips = spark.range(10).select(F.col("id").alias("f_hour"))
    effect = spark.range(3).select(F.col("id").alias("f_hour"), F.lit(0.5).alias("e_f_hour"))

    def strategy():
        return models.with_effect(trips, effect, "f_hour")._jdf.queryExecution().optimizedPlan().toString()

    assert "strategy=broadcast" in strategy()
    monkeypatch.setattr(models, "BROADCAST_LEVELS", 2)
    assert "strategy=broadcast" not in strategy()


def test_components_match_union_find(spark, data_root):
    tables = f"{data_root}/sf0.01"
    links = exact(tables, """SELECT least(start_station_name, end_station_name) a, greatest(start_station_name, end_station_name) b
        FROM trips WHERE trip_id IS NOT NULL AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
          AND start_station_name <> end_station_name GROUP BY 1, 2 HAVING COUNT(*) >= 50""")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r[0]: (r[1], r[2]) for r in jobs.station_route_components(spark, tables).collect()}
    assert got == want


def test_components_of_a_chain_and_an_isolated_pair(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y")], "a STRING, b STRING")
    got = {r[0]: r[1] for r in graph.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_forecast_beats_a_flat_forecast_on_a_held_out_week(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.1/trips.parquet")
    week = dt.date(2024, 12, 2)
    forecast = models.forecast_demand(trips, week)
    actual = models.hourly_station_counts(trips).where(
        (F.col("d") >= F.lit(week)) & (F.col("d") < F.lit(week + dt.timedelta(days=7)))
    ).select(F.col("station").alias("start_station_name"),
             F.timestamp_seconds(F.unix_timestamp(F.col("d").cast("timestamp")) + F.col("hour") * 3600).alias("forecast_hour"),
             "n")
    joined = forecast.join(actual, ["start_station_name", "forecast_hour"], "left").fillna(0, ["n"])
    flat = joined.agg(F.avg("n")).first()[0]
    errors = joined.agg(
        F.avg(F.abs(F.col("expected_trips") - F.col("n"))).alias("model"),
        F.avg(F.abs(F.lit(flat) - F.col("n"))).alias("flat"),
    ).first()
    assert errors["model"] < errors["flat"]


def test_duration_model_beats_the_global_mean_on_later_trips(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scored = jobs.predict_trip_duration(spark, tables).where(F.col("duration_minutes").between(1, 1440))
    logs = scored.select(F.log("duration_minutes").alias("y"), F.log("predicted_minutes").alias("p"))
    mean = logs.agg(F.avg("y")).first()[0]
    errors = logs.agg(
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("model"), F.avg(F.abs(F.col("y") - F.lit(mean))).alias("flat")
    ).first()
    assert errors["model"] < errors["flat"]


def test_station_clusters_are_named_and_cover_every_station(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = jobs.cluster_stations_by_hourly_profile(spark, tables).collect()
    stations = exact(tables, "SELECT COUNT(DISTINCT start_station_name) FROM trips WHERE start_time IS NOT NULL")[0][0]
    assert len(rows) == stations
    assert {r["profile_group"] for r in rows} == {"commuter", "leisure", "mixed"}
    by_group = defaultdict(list)
    for r in rows:
        by_group[r["profile_group"]].append(r["commute_share"])
    mean = {g: sum(v) / len(v) for g, v in by_group.items()}
    assert mean["commuter"] == max(mean.values())
