"""Known results on the hand-sized fixture."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from farelens.modeling.features import airport_index, fit_feature_encoder
from farelens.operators import curation, profiling, summaries
from tests.fixture import kept_quotes, raw_quotes


@pytest.fixture(scope="module")
def curated(spark):
    return curation.curate(raw_quotes(spark)).withColumn("_row", F.monotonically_increasing_id()).cache()


def _in_order(df, column):
    return [r[0] for r in df.orderBy("_row").select(column).collect()]


def test_derived_columns(curated):
    assert _in_order(curated, "isNonStopInt") == [1, 1, 1, 1, 0, 0, 0, 0, 0, 1]
    assert _in_order(curated, "duration") == [150, 150, 150, 0, 495, 495, 0, 660, 0, 0]
    assert _in_order(curated, "diffSearchFlightDate") == [4, 3, 2, 7, 15, 13, 17, 16, 2, 1]


def test_leg_and_equipment_rows(curated):
    legs = summaries.leg_summary(curated.drop("_row"))
    assert legs.count() == 8
    assert legs.where("legId = 'C'").count() == 2
    assert summaries.equipment_summary(legs).count() == 5
    assert legs.agg(F.sum("count")).first()[0] == 10


def test_weekday_counts(curated):
    search = {r[0]: r[1] for r in summaries.weekday_counts(curated, "searchDayOfWeek").collect()}
    flight = {r[0]: r[1] for r in summaries.weekday_counts(curated, "flightDayOfWeek").collect()}
    assert search == {1: 4, 2: 2, 3: 1, 6: 1, 7: 2}
    assert flight == {1: 3, 2: 2, 4: 5}


def test_airline_report_is_mean_of_leg_means(curated):
    legs = summaries.leg_summary(curated.drop("_row"))
    report = {
        (r["segmentsAirlineName"], r["year"], r["month"]): r
        for r in summaries.airline_monthly_summary(legs).collect()
    }
    delta = report[("Delta", 2022, 4)]
    assert delta["avgTotalFare"] == pytest.approx(300.0)
    assert delta["sumTotalFare"] == pytest.approx(1000.0)
    assert delta["count"] == 4
    assert delta["avgSeatsRemaining"] == pytest.approx(6.0)
    assert delta["avgTotalTravelDistance"] == pytest.approx(1450.0)
    assert delta["TotalTravelDistance"] == 2900
    assert delta["avgTravelDuration"] == pytest.approx(75.0)
    assert delta["totalTravelDuration"] == 150
    united = report[("United||United", 2022, 5)]
    assert (united["avgTotalFare"], united["count"], united["TotalTravelDistance"]) == (
        pytest.approx(900.0),
        3,
        5400,
    )
    late = report[("Delta", 2023, 1)]
    assert (late["avgTotalFare"], late["count"], late["avgTravelDuration"]) == (pytest.approx(150.0), 2, 0.0)
    assert len(report) == 4


def test_fare_profile(curated):
    prof = profiling.profile(curated.select("totalFare"), "totalFare", {"nulls": "nullFares"}).first()
    assert prof["nullFares"] == 1
    assert (prof["min"], prof["max"]) == (100.0, 2100.0)
    assert (prof["q1"], prof["q3"]) == (200.0, 400.0)
    assert (prof["lowerFence"], prof["upperFence"]) == (-100.0, 700.0)
    assert prof["outliers"] == 1
    fences = profiling.Fences(prof["q1"], prof["q3"])
    assert [r["legId"] for r in profiling.outliers(curated, "totalFare", fences).collect()] == ["D"]


def test_complete_cases_and_indexes(curated):
    complete = curation.complete_cases(curated)
    assert complete.count() == 7
    index = {(r["column"], r["code"]): r["idx"] for r in airport_index(complete).collect()}
    assert index[("startingAirport", "ATL")] == 0
    assert index[("startingAirport", "BOS")] == 1
    assert index[("startingAirport", "LAX")] == 2
    assert index[("destinationAirport", "BOS")] == 0
    assert index[("destinationAirport", "LAX")] == 1
    assert index[("destinationAirport", "ATL")] == 2


def test_first_feature_vector(curated):
    complete = curation.complete_cases(curated)
    encoder = fit_feature_encoder(complete)
    first = encoder.transform(complete).orderBy("_row").select(vector_to_array("features")).first()[0]
    assert first == [1.0, 0.0, 1.0, 0.0, 4.0, 950.0]


def test_kept_quotes_round_trip(spark):
    assert curation.drop_unused_columns(raw_quotes(spark)).collect() == kept_quotes(spark).collect()
