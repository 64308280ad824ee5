"""What quotes tell about competition: who undercuts whom, what two separate
tickets cost, and how many seats were sold.

Quotes are first reduced to the lowest fare per airline, flight or day, so
that joins and windows grow with the timetable and the calendar, not with the
number of quotes.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import flight_month, flight_year
from farelens.operators.summaries import exact_fare
from farelens.operators.trips import entry

ROUTE = ["startingAirport", "destinationAirport"]
HOUR = 3600
DAY = 24 * HOUR
#: Seconds between the arrival of one ticket and the departure of the next.
SHORTEST_TRANSFER, LONGEST_TRANSFER = 2 * HOUR, DAY


def airline_undercutting(quotes: DataFrame) -> DataFrame:
    """For each two airlines, how often either is cheaper where both offer the
    same route and flight day on the same search day.

    Only trips flown by one airline throughout count. A market has at most one
    row per airline when it meets itself.
    """
    market = [*ROUTE, "flightDate", "searchDate"]
    names = F.array_distinct(F.transform(F.split("segmentsAirlineName", r"\|\|", -1), lambda name: F.trim(name)))
    single = F.when(F.array_size(names) == 1, F.get(names, F.lit(0)))
    priced = quotes.dropna(subset=["totalFare", *ROUTE]).select(*market, single.alias("airline"), "totalFare")
    lowest = priced.where("airline != ''").groupBy(*market, "airline").agg(F.min("totalFare").cast("double").alias("fare"))
    other = lowest.withColumnsRenamed({"airline": "rival", "fare": "rivalFare"})
    shared = lowest.join(other, market).where("airline < rival").groupBy("airline", "rival").agg(
        F.count(F.lit(1)).alias("markets"),
        F.count_if(F.col("fare") < F.col("rivalFare")).alias("cheaper"),
        F.count_if(F.col("rivalFare") < F.col("fare")).alias("dearer"),
        F.avg("fare").alias("meanFare"),
        F.avg("rivalFare").alias("rivalMeanFare"),
    )
    swapped = shared.select(
        F.col("rival").alias("airline"), F.col("airline").alias("rival"), "markets",
        F.col("dearer").alias("cheaper"), F.col("rivalMeanFare").alias("meanFare"), F.col("meanFare").alias("rivalMeanFare"),
    )
    return shared.drop("dearer").union(swapped)


def lowest_between(times: np.ndarray, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span from `start` to `end`, the lowest of `values` in it, and
    whether there is any. `times` ascend; both limits belong to a span.

    The lowest of 1, 2, 4, ... neighbours is kept, and two such runs cover a
    span, so the work does not grow with what the spans hold.
    """
    low, high = np.searchsorted(times, start, "left"), np.searchsorted(times, end, "right")
    length = high - low
    found, width = np.full(len(low), np.nan), 1
    while width <= length.max(initial=0):
        here = (length >= width) & (length < 2 * width)
        found[here] = np.fmin(values[low[here]], values[high[here] - width])
        values, width = np.fmin(values[:-width], values[width:]), 2 * width
    return found, length > 0


def cheapest_transfers(first: pa.Table, second: pa.Table) -> pa.Table:
    """The lowest fare sum for each origin, flight day and destination, from
    tickets to and from one airport that were seen on one day."""
    first = first.sort_by([("startingAirport", "ascending"), ("flightDate", "ascending")])
    second = second.sort_by([("destinationAirport", "ascending"), ("departs", "ascending")])
    origins, days = first["startingAirport"].to_numpy(), first["flightDate"].to_numpy()
    targets, departs = second["destinationAirport"].to_numpy(), second["departs"].to_numpy()
    earliest, latest = first["earliest"].to_numpy(), first["latest"].to_numpy()
    cents, next_cents = first["cents"].to_numpy(), second["nextCents"].to_numpy()
    trips = np.flatnonzero(np.r_[True, (origins[1:] != origins[:-1]) | (days[1:] != days[:-1])][: len(days)])
    bounds = np.flatnonzero(np.r_[True, targets[1:] != targets[:-1], True]) if len(targets) else []
    none = np.empty(0, np.int64)
    places, ends, sums = [none], [none], [none.astype(float)]
    for begin, end in zip(bounds[:-1], bounds[1:]) if len(trips) else ():
        lowest, any_fits = lowest_between(departs[begin:end], next_cents[begin:end], earliest, latest)
        kept = np.logical_or.reduceat(any_fits, trips) & (origins[trips] != targets[begin])
        places.append(trips[kept])
        ends.append(np.full(kept.sum(), begin))
        sums.append(np.fmin.reduceat(cents + lowest, trips)[kept])
    found = first.select(["startingAirport", "flightDate", "via"]).take(pa.array(np.concatenate(places)))
    found = found.append_column("destinationAirport", second["destinationAirport"].take(pa.array(np.concatenate(ends))))
    return found.append_column("cents", pa.array(np.concatenate(sums)))


def self_transfer_fares(quotes: DataFrame) -> DataFrame:
    """The cheapest trip on two separate tickets, 2 to 24 hours apart at a third
    airport, for each pair of airports and day, beside the cheapest single one.

    Both tickets were seen on the same search day. They meet by transfer airport
    and search day, where each first ticket looks up the cheapest next one to
    every destination; pairs of tickets are never listed.
    """
    offered = quotes.dropna(subset=["totalFare", *ROUTE]).where("searchDate <= flightDate")
    at = lambda column, place: F.element_at(F.split(F.col(column).cast("string"), r"\|\|", -1), place)
    tickets = offered.where("startingAirport != destinationAirport").select(
        *ROUTE, "flightDate", "searchDate",
        F.round(F.col("totalFare").cast("double") * 100).alias("cents"),
        entry(at("segmentsDepartureTimeEpochSeconds", 1), "departureTimeEpochSeconds").alias("departs"),
        entry(at("segmentsArrivalTimeEpochSeconds", -1), "arrivalTimeEpochSeconds").alias("arrives"),
    )
    first = (
        tickets.groupBy("startingAirport", F.col("destinationAirport").alias("via"), "flightDate", "searchDate", "arrives")
        .agg(F.min("cents").alias("cents"))
        .withColumn("earliest", F.try_add("arrives", F.lit(SHORTEST_TRANSFER)))
        .withColumn("latest", F.try_add("arrives", F.lit(LONGEST_TRANSFER)))
        .where("latest IS NOT NULL")
    )
    second = (
        tickets.where("departs IS NOT NULL")
        .groupBy(F.col("startingAirport").alias("via"), "destinationAirport", "searchDate", "departs")
        .agg(F.min("cents").alias("nextCents"))
    )
    trip = [*ROUTE, "flightDate"]
    transfers = first.groupBy("via", "searchDate").cogroup(second.groupBy("via", "searchDate")).applyInArrow(
        cheapest_transfers, "startingAirport string, flightDate date, via string, destinationAirport string, cents double"
    )
    lowest = transfers.groupBy(*trip, "via").agg(F.min("cents").alias("cents"))
    best = lowest.groupBy(*trip).agg(F.min(F.struct("cents", "via")).alias("best"))
    direct = tickets.groupBy(*trip).agg((F.min("cents") / 100).alias("singleFare"))
    return best.join(direct, trip, "left").select(
        *trip, (F.col("best.cents") / 100).alias("transferFare"), F.col("best.via").alias("viaAirport"), "singleFare"
    )


def seat_sales_estimate(quotes: DataFrame) -> DataFrame:
    """Seats sold and their revenue per airline text and flight month, taken
    from falls in the seats left between a flight's quoted days.

    A fall counts at the earlier day's lowest fare; a rise counts nothing.
    """
    flight = ["legId", "flightDate", "segmentsAirlineName"]
    offered = quotes.dropna(subset=["seatsRemaining", "totalFare"]).where("searchDate <= flightDate")
    days = offered.groupBy(*flight, "searchDate").agg(F.min("seatsRemaining").alias("seats"), F.min("totalFare").alias("fare"))
    in_order = Window.partitionBy(*flight).orderBy("searchDate")
    steps = days.select(
        "segmentsAirlineName", flight_year(F.col("flightDate")).alias("year"), flight_month(F.col("flightDate")).alias("month"),
        "seats", F.lag("seats").over(in_order).alias("before"), F.lag("fare").over(in_order).alias("fare"),
    )
    sold = F.greatest(F.col("before") - F.col("seats"), F.lit(0))
    totals = steps.groupBy("segmentsAirlineName", "year", "month").agg(
        F.count_if(F.col("before").isNull()).alias("flights"),
        F.sum(sold).alias("seatsSold"),
        F.coalesce(F.sum(sold * exact_fare(F.col("fare"))).cast("double"), F.lit(0.0)).alias("revenue"),
    )
    return totals.withColumn("avgFareSold", F.when(F.col("seatsSold") > 0, F.col("revenue") / F.col("seatsSold")))


# The table functions above run in Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
