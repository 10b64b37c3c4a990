"""Steps whose tasks must stay small when the tables grow, on rows made up for the test."""

import pytest

from tripflow.operators import audits
from tripflow.schema import TRIP_SCHEMA


@pytest.fixture()
def trips(spark, monkeypatch):
    monkeypatch.setattr(audits, "ROWS_PER_TASK", 50)
    values = {"trip_id": "string(id % 900)", "bike_id": "string(id % 9)", "start_time": "timestamp_seconds(id % 900)"}
    columns = [f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in TRIP_SCHEMA]
    # As stored rows, so that no column is a constant of the plan.
    return spark.createDataFrame(spark.range(1000).selectExpr(*columns).collect(), TRIP_SCHEMA)


def test_repeats_are_removed_in_more_tasks_when_there_are_more_rows(trips):
    found = audits.dedupe_exact_rows(trips)
    assert found.count() == 900
    assert found.rdd.getNumPartitions() == 20


def test_trips_of_bikes_are_ordered_in_more_tasks_when_there_are_more_rows(trips, monkeypatch):
    tasks = []
    deal = type(trips).repartitionByRange

    def noted(self, number, *columns):
        tasks.append(number)
        return deal(self, number, *columns)

    monkeypatch.setattr(type(trips), "repartitionByRange", noted)
    assert sum(r["trips"] for r in audits.bike_relocations(trips).collect()) == 900
    assert tasks == [20]
