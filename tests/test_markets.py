"""Self-transfers on small made-up tables."""

from __future__ import annotations

import datetime

import numpy as np

from farelens.operators import markets


def test_lowest_between_matches_a_plain_search():
    draw = np.random.default_rng(5)
    times, values = np.sort(draw.integers(0, 200, 90)), draw.integers(1, 999, 90).astype(float)
    start = draw.integers(-20, 220, 300)
    end = start + draw.integers(0, 120, 300)
    found, any_fits = markets.lowest_between(times, values, start, end)
    for a, b, lowest, fits in zip(start, end, found, any_fits):
        inside = values[(times >= a) & (times <= b)]
        assert fits == (len(inside) > 0) and (not fits or lowest == inside.min())


def test_transfers_keep_their_limits(spark):
    # Made-up tickets: from A over V to B, the second one 2 or 24 hours after the first, or just outside.
    day, hour = datetime.date(2023, 5, 1), 3600
    rows = [("A", "V", "0", str(hour), 100.0), ("V", "A", str(9 * hour), str(10 * hour), 1.0)]
    for departs, fare in ((3 * hour - 1, 5.0), (3 * hour, 40.0), (25 * hour, 30.0), (25 * hour + 1, 5.0)):
        rows.append(("V", "B", str(departs), str(departs + hour), fare))
    quotes = spark.createDataFrame(
        [(*row, day, day) for row in rows],
        "startingAirport string, destinationAirport string, segmentsDepartureTimeEpochSeconds string, "
        "segmentsArrivalTimeEpochSeconds string, totalFare float, searchDate date, flightDate date",
    )
    found = markets.self_transfer_fares(quotes)
    assert [tuple(r) for r in found.collect()] == [("A", "B", day, 130.0, "V", None)]
