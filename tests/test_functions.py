"""Column functions on small made-up inputs, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelens import functions as fx
from farelens.functions.dates import weekday_name_of_number

DURATIONS = [
    ("PT2H29M", 149, 149),
    ("PT0H5M", 5, 5),
    ("PT1H90M", 150, 150),
    ("PT2H", 0, 120),
    ("PT45M", 0, 45),
    ("P1DT2H3M", 0, 1563),
    ("P1D", 0, 1440),
    ("xPT2H29M", 0, None),
    ("PT2H29M\n", 0, None),
    ("pt2h29m", 0, None),
    ("PT", 0, None),
    ("", 0, None),
    (None, 0, None),
    ("PT99999999999H1M", 0, None),
    ("PT000001H000002M", 62, 62),
    ("P", 0, None),
    ("P1DT", 0, 1440),
]


@pytest.fixture(scope="module")
def durations(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DURATIONS], "t string")
    rows = df.select(
        "t", fx.duration_minutes(F.col("t")).alias("strict"), fx.duration_minutes_iso(F.col("t")).alias("iso")
    ).collect()
    return {r["t"]: (r["strict"], r["iso"]) for r in rows}


@pytest.mark.parametrize("text,strict,iso", DURATIONS)
def test_duration_rules(durations, text, strict, iso):
    assert durations[text] == (strict, iso)


def test_nonstop_flag_counts_null_as_zero(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.select(fx.nonstop_flag(F.col("b"))).collect()] == [1, 0, 0]


def test_weekdays(spark):
    days = [dt.date(2023, 3, 5) + dt.timedelta(days=i) for i in range(7)]  # a Sunday first
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "d date")
    rows = df.select(fx.day_of_week(F.col("d")), fx.weekday_name(F.col("d")), F.col("d")).collect()
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 6, 7, None]
    assert [r[1] for r in rows] == [
        "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", None,
    ]
    names = df.select(weekday_name_of_number(fx.day_of_week(F.col("d")))).collect()
    assert [r[0] for r in names] == [r[1] for r in rows]


def test_lead_days_sign_and_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 28), dt.date(2024, 3, 1)), (dt.date(2023, 3, 2), dt.date(2023, 3, 1))], "s date, f date")
    assert [r[0] for r in df.select(fx.booking_lead_days(F.col("f"), F.col("s"))).collect()] == [2, -1]
    assert [r[0] for r in df.select(fx.flight_year(F.col("f")), ).collect()] == [2024, 2023]
    assert [r[0] for r in df.select(fx.flight_month(F.col("f"))).collect()] == [3, 3]


@pytest.mark.parametrize(
    "text,label",
    [("Delta||United", "Delta/United"), ("||||", "//"), ("|||", "/|"), ("a|b", "a|b"), (" Vireo  V320 ||x", " Vireo  V320 /x"), (None, None)],
)
def test_segment_label(spark, text, label):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fx.segment_label(F.col("t"))).first()[0] == label


@pytest.mark.parametrize("text,known", [(None, False), ("||", False), ("||||", True), ("||Vireo V320", True), (" ||", True)])
def test_known_equipment(spark, text, known):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fx.is_known_equipment(F.col("t"))).first()[0] is known
