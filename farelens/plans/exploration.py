"""The exploration job: every report of one exploration run in one table.

The leg summary is computed once and checkpointed (cutting its lineage to
the shared checkpoint folder), then feeds the top legs, the airline-month
and the equipment reports. Both weekday counts come from one scan grouped
on the pair of weekdays (at most 64 groups). The fare profile finds exact
fences with a few bounded aggregates, and the outlier list and count use
those fences as literals pushed to the scan.

Output rows: section, rank, item (a readable label), quotes, avgFare and
value (the section's headline number: fare sum, fare or statistic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions import segment_label
from farelens.functions.dates import weekday_name_of_number
from farelens.operators import curation, profiling, ranking, summaries
from farelens.plans.inputs import curated_quotes
from farelens.schema import LEG_KEYS
from farelens.session import checkpoint_root

TOP = 20


def _section(df: DataFrame, name: str, item, quotes, avg_fare, value) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.col("rank").cast("int").alias("rank"),
        item.cast("string").alias("item"),
        quotes.cast("bigint").alias("quotes"),
        avg_fare.cast("double").alias("avgFare"),
        value.cast("double").alias("value"),
    )


def exploration_report(spark: SparkSession, curated: DataFrame) -> DataFrame:
    """All exploration results over curated quotes, as one long table."""
    checkpoint_root(spark)
    legs = summaries.leg_summary(curated).checkpoint()
    airline = summaries.airline_monthly_summary(legs)
    equipment = summaries.equipment_summary(legs)

    top_legs = ranking.top_k(legs, ranking.sort_keys("count", LEG_KEYS), TOP)
    top_airline = ranking.top_k(airline, ranking.sort_keys("count", ["segmentsAirlineName", "year", "month"]), TOP)
    top_equipment = ranking.top_k(equipment, ranking.sort_keys("count", ["segmentsEquipmentDescription"]), TOP)

    pairs = curated.groupBy("searchDayOfWeek", "flightDayOfWeek").agg(F.count(F.lit(1)).alias("count"))
    weekday_sections = []
    for kind, column in (("search_weekdays", "searchDayOfWeek"), ("flight_weekdays", "flightDayOfWeek")):
        counts = pairs.groupBy(F.col(column).alias("day")).agg(F.sum("count").alias("count"))
        order = Window.orderBy(F.col("count").desc(), F.col("day").asc_nulls_last())
        ranked = counts.withColumn("rank", F.row_number().over(order))
        weekday_sections.append(
            _section(ranked, kind, weekday_name_of_number(F.col("day")), F.col("count"), F.lit(None), F.col("count"))
        )

    fares = curated.select("totalFare")
    profile = profiling.profile(fares, "totalFare", {"nulls": "nullFares", "min": "minFare", "max": "maxFare"})
    stats = ["rows", "nullFares", "minFare", "maxFare", "q1", "q3", "iqr", "lowerFence", "upperFence", "outliers"]
    profile_rows = profile.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("rank"), F.lit(s).alias("item"), F.col(s).cast("double").alias("value"))
                    for i, s in enumerate(stats)
                ]
            )
        ).alias("s")
    ).select("s.*")
    q = profile.select("q1", "q3").first()
    fences = profiling.Fences(q["q1"], q["q3"])
    outliers = curation.fare_projection(profiling.outliers(curated, "totalFare", fences))
    cheapest = ranking.top_k(
        outliers, ranking.sort_keys(None, ["diffSearchFlightDate", "totalTravelDistance"], asc_first="totalFare"), TOP
    )

    leg_label = F.concat_ws(" ", *[F.coalesce(F.col(k).cast("string"), F.lit("-")) for k in LEG_KEYS])
    month_label = F.concat_ws(
        " ",
        F.coalesce(segment_label(F.col("segmentsAirlineName")), F.lit("-")),
        F.coalesce(F.format_string("%04d-%02d", F.col("year"), F.col("month")), F.lit("-")),
    )
    sections = [
        _section(top_legs, "top_legs", leg_label, F.col("count"), F.col("avgTotalFare"), F.col("sumTotalFare")),
        _section(top_airline, "top_airline_months", month_label, F.col("count"), F.col("avgTotalFare"), F.col("sumTotalFare")),
        _section(
            top_equipment,
            "top_equipment",
            segment_label(F.col("segmentsEquipmentDescription")),
            F.col("count"),
            F.col("avgTotalFare"),
            F.col("sumTotalFare"),
        ),
        *weekday_sections,
        _section(profile_rows, "fare_profile", F.col("item"), F.lit(None), F.lit(None), F.col("value")),
        _section(
            cheapest,
            "cheapest_outliers",
            F.format_string("lead %s days, %s miles", F.col("diffSearchFlightDate"), F.col("totalTravelDistance")),
            F.lit(1),
            F.lit(None),
            F.col("totalFare"),
        ),
    ]
    report = sections[0]
    for s in sections[1:]:
        report = report.unionByName(s)
    return report


def fare_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration job over the raw quotes in `folder`."""
    return exploration_report(spark, curated_quotes(spark, folder))
