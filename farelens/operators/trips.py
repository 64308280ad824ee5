"""Flight segments and connections of quoted trips, and how their fares move.

Groups that gather rows are bounded by the calendar: a leg or a route and
flight day has at most one lowest fare per search day, whatever the number
of quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.curation import enrich_quotes
from farelens.schema import CURATED_COLUMNS, KEPT_COLUMNS, RAW_COLUMNS
from farelens.sources.feed_lines import INTEGER_PATTERN

PREFIX = "segments"
#: The per-segment columns by the names their single entries get.
SEGMENT_LISTS = {
    name[len(PREFIX)].lower() + name[len(PREFIX) + 1 :]: name for name in RAW_COLUMNS if name.startswith(PREFIX)
}
NUMBER_TYPES = {
    "departureTimeEpochSeconds": "bigint",
    "arrivalTimeEpochSeconds": "bigint",
    "durationInSeconds": "bigint",
    "distance": "int",
}
LONGEST_STAY = 14


def split_lists() -> list[Column]:
    """The per-segment columns split into lists of text."""
    return [F.split(F.col(c).cast("string"), r"\|\|", -1).alias(n) for n, c in SEGMENT_LISTS.items()]


def lists_agree() -> Column:
    """Whether the lists of a quote are equally long; null if it has none."""
    sizes = [F.array_size(n) for n in SEGMENT_LISTS]
    return F.least(*sizes) == F.greatest(*sizes)


def segment_lists(raw: DataFrame) -> DataFrame:
    """`legId` and the split per-segment lists of quotes whose lists agree in
    length. A null list is empty; quotes without any list are left out."""
    none = F.array().cast("array<string>")
    return raw.select("legId", *split_lists()).where(lists_agree()).select(
        "legId", *[F.coalesce(n, none).alias(n) for n in SEGMENT_LISTS]
    )


def entry(text: Column, name: str) -> Column:
    """One list entry: null if empty, a number where the column holds numbers."""
    if name in NUMBER_TYPES:
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(NUMBER_TYPES[name]))
    return F.when(text != "", text)


def leg_segments(raw: DataFrame) -> DataFrame:
    """Each leg's distinct flight segments, with the number of quotes showing them."""
    rows = segment_lists(raw).select("legId", F.posexplode(F.arrays_zip(*SEGMENT_LISTS)).alias("place", "entry"))
    values = [entry(F.col(f"entry.{n}"), n).alias(n) for n in SEGMENT_LISTS]
    segments = rows.select("legId", (F.col("place") + 1).alias("segment"), *values)
    return segments.groupBy("legId", "segment", *SEGMENT_LISTS).agg(F.count(F.lit(1)).alias("quotes"))


def fill_missing_distances(raw: DataFrame) -> DataFrame:
    """Curated quotes whose missing travel distance is the sum of their
    segments' distances, with `distanceSource` telling where it is from.

    A segment without a distance gets the one shown most often between its
    airports, the smallest on a tie. Distances are added up once per distinct
    route; quotes that have a distance take no part in the join.
    """
    hop = ["departureAirportCode", "arrivalAirportCode", "distance"]
    none = F.array().cast("array<string>")
    route = F.when(lists_agree(), F.arrays_zip(*[F.coalesce(n, none).alias(n) for n in hop]))
    hops = lambda rows: rows.select("*", F.explode("route").alias("hop")).select(
        "route", *[entry(F.col(f"hop.{n}"), n).alias(n) for n in hop]
    )
    shown = hops(raw.select(*split_lists()).select(route.alias("route"))).drop("route").dropna().groupBy(*hop).count()
    usual = shown.groupBy(*hop[:2]).agg(F.max_by("distance", F.struct("count", -F.col("distance"))).alias("usual"))

    lacking = raw.where("totalTravelDistance IS NULL").select(*KEPT_COLUMNS, *split_lists()).select(*KEPT_COLUMNS, route.alias("route"))
    lengths = hops(lacking.select("route").distinct()).join(usual, hop[:2], "left").groupBy("route").agg(
        F.sum(F.coalesce("distance", "usual")).alias("length"),
        F.count_if(F.coalesce("distance", "usual").isNull()).alias("unknown"),
    )
    summed = lengths.where("unknown = 0").select("route", F.col("length").try_cast("int").alias("length"))
    filled = lacking.join(summed, "route", "left").withColumn("totalTravelDistance", F.col("length"))
    source = F.when(F.col("length").isNotNull(), "segments").alias("distanceSource")
    stated = raw.where("totalTravelDistance IS NOT NULL").select(*KEPT_COLUMNS, F.lit("quote").alias("distanceSource"))
    rows = stated.union(filled.select(*KEPT_COLUMNS, source))
    return enrich_quotes(rows, ["distanceSource"]).select(*CURATED_COLUMNS, "distanceSource")


def hub_connections(raw: DataFrame) -> DataFrame:
    """Connections at each airport and the minutes between arrival and departure.

    Quotes of a leg that show the same connection count once.
    """
    pairs = segment_lists(raw).select(
        "legId",
        F.col("arrivalAirportCode").alias("airport"),
        F.col("arrivalTimeEpochSeconds").alias("arrival"),
        F.slice("departureTimeEpochSeconds", F.lit(2), F.array_size("departureTimeEpochSeconds")).alias("departure"),
    )
    rows = pairs.select("legId", F.posexplode(F.arrays_zip("airport", "arrival", "departure")).alias("place", "entry"))
    connections = rows.select(
        "legId",
        "place",
        entry(F.col("entry.airport"), "arrivalAirportCode").alias("airport"),
        entry(F.col("entry.arrival"), "arrivalTimeEpochSeconds").alias("arrival"),
        entry(F.col("entry.departure"), "departureTimeEpochSeconds").alias("departure"),
    )
    known = connections.dropna(subset=["airport", "arrival", "departure"]).distinct()
    wait = F.when(F.col("departure") >= F.col("arrival"), F.col("departure") - F.col("arrival"))
    return known.groupBy("airport").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(F.col("departure") < F.col("arrival")).alias("impossible"),
        (F.min(wait) / 60).alias("shortestMinutes"),
        (F.avg(wait) / 60).alias("meanMinutes"),
        (F.max(wait) / 60).alias("longestMinutes"),
    )


def leg_fare_history(quotes: DataFrame) -> DataFrame:
    """A row for each period in which a leg's lowest fare stayed the same.
    Days without a quote don't end a period."""
    priced = quotes.where(F.col("totalFare").isNotNull())
    days = priced.groupBy("legId", "searchDate").agg(F.min("totalFare").alias("fare"))
    in_order = Window.partitionBy("legId").orderBy("searchDate")
    before = days.withColumn("previousFare", F.lag("fare").over(in_order))
    changed = (~F.col("fare").eqNullSafe(F.col("previousFare"))).cast("int")
    periods = before.withColumn("period", F.sum(changed).over(in_order))
    return (
        periods.groupBy("legId", "period")
        .agg(
            F.min("searchDate").alias("fromDate"),
            F.max("searchDate").alias("toDate"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min("fare").alias("fare"),
            F.min_by("previousFare", "searchDate").alias("previousFare"),
        )
        .drop("period")
    )


def last_seen_fares(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each request the lowest fare of the latest day, up to its own, on
    which its route and flight day were quoted; null if they never were."""
    trip = ["startingAirport", "destinationAirport", "flightDate"]
    priced = quotes.where(F.col("totalFare").isNotNull()).dropna(subset=trip)
    days = priced.groupBy(*trip, "searchDate").agg(F.min("totalFare").alias("lowestFare"))
    seen = days.groupBy(*trip).agg(F.collect_list(F.struct("searchDate", "lowestFare")).alias("seen"))
    latest = F.array_max(F.filter("seen", lambda day: day["searchDate"] <= F.col("searchDate")))
    found = requests.select("requestId", "searchDate", *trip).join(seen, trip, "left").withColumn("latest", latest)
    return found.select(
        "requestId",
        F.col("latest.searchDate").alias("seenDate"),
        F.date_diff("searchDate", "latest.searchDate").alias("ageDays"),
        F.col("latest.lowestFare").alias("lowestFare"),
    )


def round_trip_fares(quotes: DataFrame) -> DataFrame:
    """The cheapest way out and back, 1 to 14 days later, for each pair of
    airports and days, from fares seen on the same day; in whole cents."""
    offered = quotes.where("totalFare IS NOT NULL AND searchDate <= flightDate")
    cents = F.round(F.col("totalFare").cast("double") * 100)
    lowest = offered.groupBy("startingAirport", "destinationAirport", "searchDate", "flightDate").agg(F.min(cents).alias("cents"))
    out = lowest.withColumnRenamed("flightDate", "departDate")
    back = lowest.select(
        F.col("startingAirport").alias("destinationAirport"),
        F.col("destinationAirport").alias("startingAirport"),
        "searchDate",
        F.col("flightDate").alias("returnDate"),
        F.col("cents").alias("backCents"),
    )
    stay = F.date_diff("returnDate", "departDate")
    trips = out.join(back, ["startingAirport", "destinationAirport", "searchDate"]).where(stay.between(1, LONGEST_STAY))
    best = F.min(F.struct((F.col("cents") + F.col("backCents")).alias("cents"), "searchDate")).alias("best")
    return trips.groupBy("startingAirport", "destinationAirport", "departDate", "returnDate").agg(best).select(
        "startingAirport", "destinationAirport", "departDate", "returnDate",
        (F.col("best.cents") / 100).alias("totalFare"), F.col("best.searchDate").alias("searchDate"),
    )
