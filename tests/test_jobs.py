"""Queries without a SQL statement, checked by invariants, brute force or
held-out accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farelens.operators import summaries
from farelens.plans import exploration, feeds, models, profiles, quotes, reports
from farelens.plans.inputs import curated_quotes
from farelens.sources import feed_lines
from tests.compare import assert_same_rows


def test_counts_sum_to_rows(spark, medium_dir):
    rows = quotes.row_count(spark, medium_dir).first()["rows"]
    for df in (
        reports.leg_summary(spark, medium_dir),
        reports.airline_monthly_summary(spark, medium_dir),
        reports.search_weekday_counts(spark, medium_dir),
        reports.flight_weekday_counts(spark, medium_dir),
    ):
        assert df.agg(F.sum("count")).first()[0] == rows
    ranked = reports.ranked_weekday_counts(spark, medium_dir)
    for kind in ("search", "flight"):
        assert ranked.where(F.col("kind") == kind).agg(F.sum("count")).first()[0] == rows


def test_leg_summary_upsert_equals_summary_of_the_union(spark, medium_dir):
    merged = feeds.leg_summary_upsert(spark, medium_dir)
    lines = spark.read.parquet(f"{medium_dir}/quote_feed_lines.parquet")
    good = feed_lines.good_quotes(feed_lines.classify_lines(lines)).drop("fileName", "lineNumber")
    union = summaries.leg_summary(curated_quotes(spark, medium_dir).unionByName(good))
    expected = union.toPandas()
    assert_same_rows(merged, expected)
    # Merging the same files again changes nothing.
    assert_same_rows(feeds.leg_summary_upsert(spark, medium_dir), expected)


def test_preview_rows_come_from_the_input(spark, small_dir):
    head = quotes.preview(spark, small_dir)
    assert head.count() == 5
    assert head.exceptAll(curated_quotes(spark, small_dir)).count() == 0


def test_top_groups_agree_with_the_top_reports(spark, medium_dir):
    groups = reports.top_groups_by_count(spark, medium_dir)
    legs = [r["count"] for r in reports.top_legs_by_count(spark, medium_dir).orderBy("rank").collect()]
    got = [r["count"] for r in groups.where(F.col("report") == "leg_summary").orderBy("rank").collect()]
    assert got == legs
    months = [r["count"] for r in reports.top_airline_months_by_count(spark, medium_dir).orderBy("rank").collect()]
    got = [r["count"] for r in groups.where(F.col("report") == "airline_monthly_summary").orderBy("rank").collect()]
    assert got == months


def test_exploration_report_agrees_with_the_queries(spark, medium_dir):
    report = exploration.fare_exploration_report(spark, medium_dir)
    profile = profiles.fare_profile(spark, medium_dir).first()
    stats = {r["item"]: r["value"] for r in report.where(F.col("section") == "fare_profile").collect()}
    for name in ("q1", "q3", "lowerFence", "upperFence"):
        assert stats[name] == pytest.approx(profile[name])
    assert stats["outliers"] == profile["outliers"]
    cheapest = [r["totalFare"] for r in profiles.cheapest_outliers(spark, medium_dir).orderBy("rank").collect()]
    got = [r["value"] for r in report.where(F.col("section") == "cheapest_outliers").orderBy("rank").collect()]
    assert got == pytest.approx(cheapest)
    top = [r["count"] for r in reports.top_equipment_by_count(spark, medium_dir).orderBy("rank").collect()]
    got = [r["quotes"] for r in report.where(F.col("section") == "top_equipment").orderBy("rank").collect()]
    assert got == top


def _ranks(values, v):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below, at_or_below


def test_quick_quartiles_within_their_bounds(spark, medium_dir):
    fares = sorted(
        float(r[0]) for r in spark.read.parquet(f"{medium_dir}/itineraries.parquet").select("totalFare").collect() if r[0] is not None
    )
    n = len(fares)
    row = profiles.fare_quartiles_approx(spark, medium_dir).first()
    for p, v in ((0.25, row["q1"]), (0.75, row["q3"])):
        below, at_or_below = _ranks(fares, v)
        assert below <= (p + 0.1) * n and at_or_below >= (p - 0.1) * n
    counted = profiles.approx_outlier_count(spark, medium_dir).first()

    def q(p):
        return fares[min(max(math.ceil(p * n), 1), n) - 1]

    def outside(lo, hi):
        return sum(1 for x in fares if x < lo or x > hi)

    wide = outside(2.5 * q(0.15) - 1.5 * q(0.85), 2.5 * q(0.85) - 1.5 * q(0.15))
    narrow = outside(2.5 * q(0.35) - 1.5 * q(0.65), 2.5 * q(0.65) - 1.5 * q(0.35))
    assert min(wide, narrow) <= counted["outliers"] <= max(wide, narrow)
    assert counted["outliers"] == outside(counted["lowerFence"], counted["upperFence"])


@pytest.fixture(scope="module")
def model_outputs(spark, medium_dir):
    return {
        "fit": models.fare_forest_fit(spark, medium_dir).first(),
        "rmse": models.fare_rmse(spark, medium_dir).first(),
        "baseline": models.mean_fare_baseline_rmse(spark, medium_dir).first(),
        "training": models.fare_model_training(spark, medium_dir).first(),
        "importances": models.forest_feature_importances(spark, medium_dir).collect(),
    }


def test_forest_beats_the_mean(model_outputs):
    fit = model_outputs["fit"]
    assert fit["numTrees"] == 100 and fit["trainRmse"] < fit["baselineRmse"]
    assert model_outputs["rmse"]["rmse"] < model_outputs["baseline"]["rmse"]
    assert model_outputs["rmse"]["nTest"] == model_outputs["baseline"]["nTest"]
    training = model_outputs["training"]
    assert training["rmse"] < training["baselineRmse"]
    assert abs(training["nTest"] / (training["nTrain"] + training["nTest"]) - 0.3) <= 0.03


def test_importances_are_a_distribution(model_outputs):
    weights = [r["importance"] for r in model_outputs["importances"]]
    assert all(w >= 0 for w in weights) and sum(weights) == pytest.approx(1.0, abs=1e-6)
    names = {r["feature"] for r in model_outputs["importances"]}
    assert {"diffSearchFlightDate", "totalTravelDistance"} <= names


def test_predictions_stay_within_training_fares(spark, medium_dir):
    preds = models.fare_predictions(spark, medium_dir)
    lo, hi = preds.agg(F.min("prediction"), F.max("prediction")).first()
    train = models.train_test_split(spark, medium_dir).where(F.col("side") == "train")
    tlo, thi = train.agg(F.min("totalFare"), F.max("totalFare")).first()
    assert tlo <= lo and hi <= thi
    assert preds.count() == models.train_test_split(spark, medium_dir).where(F.col("side") == "test").count()
