"""Partial tables: every batch counts once, whatever stops or is combined."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelens.operators import summaries
from farelens.operators.curation import curate
from farelens.operators.fare_lows import LOWS_SCHEMA, new_lows
from farelens.plans.inputs import itineraries
from farelens.sources.leg_store import LegSummaryStore
from farelens.sources.partials import PartialTable
from tests.compare import assert_same_rows


def test_partials_are_combined_on_the_way(spark, tmp_path):
    merge = lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n"))
    table = PartialTable(spark, str(tmp_path), "key string, n long", merge, most_folders=3)
    assert table.read().count() == 0 and table.batches() == 0
    for batch in range(8):
        rows = spark.createDataFrame([("a", 1), (f"b{batch}", 10)], "key string, n long")
        assert table.append(rows, batch) and not table.append(rows, batch)
        assert merge(table.read()).where("key = 'a'").first().n == batch + 1
    assert table.batches() == 8 and table.has(0) and not table.has(8)
    assert table.read().count() < 16


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    """Curated quotes with the drop file each one is taken to come from."""
    curated = curate(itineraries(spark, small_dir)).withColumn("fileName", F.concat(F.lit("drop-"), F.dayofweek("searchDate")))
    return curated.cache()


@pytest.mark.parametrize("most_folders", [2, 64])
def test_leg_merges_survive_a_stop(spark, loaded, tmp_path, most_folders):
    store = LegSummaryStore(spark, str(tmp_path), most_folders)
    with pytest.raises(RuntimeError):
        store.merge(loaded)
    history = loaded.where("fileName = 'drop-1'")
    store.initialize(history)
    store.initialize(loaded)
    some, others = loaded.where("fileName in ('drop-2', 'drop-3')"), loaded.where("fileName in ('drop-4', 'drop-5')")

    # The task that writes the first merge fails after it has begun.
    broken = some.withColumn("seatsRemaining", F.when(F.col("fileName") == "drop-3", F.raise_error(F.lit("stopped"))).otherwise(F.col("seatsRemaining")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        store.merge(broken)
    assert store.merge(others)
    assert store.merge(some.union(others))
    assert not store.merge(some.union(others))
    expected = summaries.leg_summary(history.union(some).union(others))
    assert_same_rows(store.summary(), expected.toPandas())
    assert {r.fileName for r in store.merged_files().collect()} == {"drop-2", "drop-3", "drop-4", "drop-5"}


def test_lows_with_ties_and_batches(spark):
    start = dt.datetime(2023, 3, 6, 23, 59)
    # Made-up arrivals: event, minutes after the start, leg, fare.
    rows = [
        (1, 0, "a", 50.0), (2, 0, "a", 40.0), (3, 1, "a", 45.0), (4, 1, "a", 39.0), (5, 1, "a", 38.0), (6, 2, "a", None), (7, 2000, "a", 38.0), (8, 2000, "a", 37.5), (9, 3, "b", 10.0), (10, 5000, "b", 9.0),
    ]
    events = [(e, start + dt.timedelta(minutes=m), leg, start.date(), fare) for e, m, leg, fare in rows]
    expected = {4: 40.0, 5: 40.0, 8: 38.0, 10: 10.0}
    schema = LOWS_SCHEMA.replace(", previousLowest float", "")
    for cut in range(len(events) + 1):
        known = spark.createDataFrame([], LOWS_SCHEMA)
        for batch in (events[:cut], events[cut:]):
            known = known.union(spark.createDataFrame(new_lows(spark.createDataFrame(batch, schema), known).collect(), LOWS_SCHEMA))
        alerts = known.where("previousLowest IS NOT NULL").collect()
        assert {r.eventId: r.previousLowest for r in alerts} == expected and len(alerts) == len(expected)
