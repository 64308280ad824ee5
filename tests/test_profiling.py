"""Repeated rows of a small made-up table."""

from __future__ import annotations

from farelens.operators import profiling


def test_repeated_rows_compare_every_value(spark):
    # Made-up rows: moved nulls and separators differ, -0.0 and 0.0 are equal.
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a,", "b", 1.0), ("a", ",b", 1.0), ("", None, 0.0), ("", None, -0.0), (None, "", 0.0)]
    table = spark.createDataFrame(rows + rows[:2], "x string, y string, z float")
    assert profiling.repeated_rows(table).first()["rows"] == 3
    assert profiling.repeated_rows(table.limit(0)).first()["rows"] == 0
    plan = profiling.repeated_rows(table)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
