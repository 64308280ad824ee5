"""Physical plans: no Python in batch jobs, filters and column pruning reach
the scan, top-k avoids a global sort, hot keys are pre-aggregated."""

from __future__ import annotations

import re

import pytest

from farelens.plans import feeds, ingest, profiles, quotes, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "query",
    [
        quotes.enrich_quotes,
        quotes.duration_minutes,
        reports.leg_summary,
        reports.airline_monthly_summary,
        reports.equipment_summary,
        reports.top_legs_by_count,
        reports.ranked_weekday_counts,
        profiles.fare_outliers,
        profiles.fare_correlations,
        ingest.quote_validation_report,
        feeds.csv_quote_scan,
        feeds.feed_line_quarantine,
    ],
)
def test_no_python_in_batch_plans(spark, medium_dir, query):
    text = plan(query(spark, medium_dir))
    assert not any(node in text for node in PYTHON_NODES), text


def test_outlier_fences_reach_the_scan(spark, medium_dir):
    text = plan(profiles.fare_outliers(spark, medium_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any(re.search(r"LessThan(OrEqual)?\(totalFare", p) and re.search(r"GreaterThan(OrEqual)?\(totalFare", p) for p in pushed), text


def test_projection_prunes_columns(spark, medium_dir):
    text = plan(profiles.fare_range(spark, medium_dir))
    assert "ReadSchema: struct<totalFare:float>" in text, text


def test_equipment_filter_reaches_the_scan(spark, medium_dir):
    text = plan(reports.equipment_summary(spark, medium_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(segmentsEquipmentDescription)" in p for p in pushed), text


def test_top_k_is_not_a_global_sort(spark, medium_dir):
    text = plan(reports.top_legs_by_count(spark, medium_dir))
    assert "TakeOrderedAndProject" in text


def test_leg_summary_aggregates_before_the_shuffle(spark, medium_dir):
    text = plan(reports.leg_summary(spark, medium_dir))
    assert "partial_sum" in text and "partial_max" in text
