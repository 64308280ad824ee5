"""Fare model: splits, encodings, forest quality and scoring of odd requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.modeling import forest as rf
from farelens.modeling import backtest, drops, splits
from farelens.modeling.features import fit_feature_encoder
from farelens.modeling.store import ModelStore, training_fingerprint
from farelens.operators import curation
from farelens.plans import models
from farelens.plans.inputs import curated_quotes, itineraries
from farelens.streaming import pricing


@pytest.fixture(scope="module")
def eligible(spark, medium_dir):
    return curation.eligible_rows(curated_quotes(spark, medium_dir)).cache()


def test_hash_split_is_disjoint_complete_and_by_leg(eligible):
    train, test = splits.hash_split(eligible)
    assert train.count() + test.count() == eligible.count()
    both = train.select("legId").intersect(test.select("legId"))
    assert both.count() == 0


def test_random_split_share(eligible):
    train, test = splits.random_split(eligible, 0.7, 42)
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == eligible.count()
    assert abs(n_test / (n_train + n_test) - 0.3) <= 0.03


def test_forest_beats_mean_and_stays_in_range(spark, eligible):
    train, test = splits.hash_split(eligible)
    model = rf.fit_fare_model(train, num_trees=20, seed=7)
    mean = train.agg(F.avg("totalFare")).first()[0]
    scored = model.predict(test)
    row = scored.agg(rf.rmse(F.col("prediction")).alias("m"), rf.rmse(F.lit(mean)).alias("b")).first()
    assert row["m"] < row["b"]
    lo, hi = train.agg(F.min("totalFare"), F.max("totalFare")).first()
    bounds = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= bounds[0] and bounds[1] <= hi
    weights = [w for _, w in model.importances()]
    assert all(w >= 0 for w in weights) and sum(weights) == pytest.approx(1.0, abs=1e-6)


def test_forest_learns_from_cases_instead_of_quotes(spark, eligible):
    train = eligible.select(*models.feat.AIRPORT_COLUMNS, *models.feat.NUMERIC_FEATURES, "totalFare")
    merged = rf.merge_near_cases(rf.fare_cases(train))
    fares = train.agg(F.count("*"), F.sum(F.col("totalFare").cast("double"))).first()
    assert tuple(merged.agg(F.sum("rows"), F.sum("fares")).first()) == tuple(fares)
    assert max(merged.agg(*[F.count_distinct(c) for c in models.feat.NUMERIC_FEATURES]).first()) <= rf.BINS


def test_fit_reads_the_quotes_once(spark, eligible):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    slim = eligible.select(*models.feat.AIRPORT_COLUMNS, *models.feat.NUMERIC_FEATURES, "totalFare")
    _, rows, mean = rf.fit_with_mean_fare(slim.mapInArrow(counted, slim.schema), num_trees=2, seed=1)
    assert read.value == rows == slim.count()
    assert mean == pytest.approx(slim.agg(F.avg(F.col("totalFare").cast("double"))).first()[0])


def test_nearest_value(spark):
    found = spark.range(9).select(rf.nearest("id", [1.0, 4.0, 6.0]), rf.nearest("id", [2.0])).collect()
    assert [tuple(r) for r in found] == [(v, 2.0) for v in (1.0, 1.0, 1.0, 4.0, 4.0, 4.0, 6.0, 6.0, 6.0)]


def test_unseen_null_and_lower_case_airports_score(spark, eligible):
    model = rf.fit_fare_model(eligible, num_trees=5, seed=1)
    # Made-up requests with codes the model never saw.
    requests = spark.createDataFrame(
        [("zzz", None, 10, 900), (None, "QQQ", 3, 400), ("zzz", None, 10, 900), (None, None, 1, None)],
        "startingAirport string, destinationAirport string, diffSearchFlightDate int, totalTravelDistance int",
    )
    preds = [r["prediction"] for r in model.predict(requests).collect()]
    assert preds[0] == preds[2]
    assert all(p is not None for p in preds[:3])


def test_encoder_slots(spark, eligible):
    encoder = fit_feature_encoder(eligible)
    index = models.feat.airport_index(eligible).groupBy("column").count().collect()
    widths = {r["column"]: r["count"] - 1 for r in index}
    names = encoder.feature_names()
    assert len(names) == widths["startingAirport"] + widths["destinationAirport"] + 2


def test_score_fare_requests_prices_every_request(spark, medium_dir):
    out = models.score_fare_requests(spark, medium_dir)
    requests = spark.read.parquet(f"{medium_dir}/fare_requests.parquet")
    assert out.count() == requests.count()
    joined = out.join(requests, "requestId")
    assert joined.where(F.col("totalTravelDistance").isNull() & F.col("predictedFare").isNotNull()).count() == 0
    assert joined.where(F.col("totalTravelDistance").isNotNull() & F.col("predictedFare").isNull()).count() == 0


def test_stored_model_prices_like_the_trained_one(spark, eligible, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    older = store.load_or_fit(lambda: rf.fit_fare_model(eligible, num_trees=3, seed=5))
    newer = rf.fit_fare_model(eligible, num_trees=4, seed=6)
    store.save(newer)
    loaded = store.load()
    assert loaded.forest.getNumTrees == 4 and loaded.importances() == newer.importances()
    assert store.load_or_fit(lambda: older).forest.getNumTrees == 4
    both = loaded.predict(newer.predict(eligible, "trained"), "stored")
    assert both.where(~F.col("trained").eqNullSafe(F.col("stored"))).isEmpty()


def test_fingerprint_follows_the_rows_only(eligible):
    assert training_fingerprint(eligible) == training_fingerprint(eligible.repartition(5))
    assert training_fingerprint(eligible) != training_fingerprint(eligible.union(eligible.limit(1)))


def test_priced_stream_resumes_where_it_stopped(spark, medium_dir, eligible, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    requests = spark.read.parquet(f"{medium_dir}/fare_requests.parquet").repartition(4)
    models = {"price": rf.fit_fare_model(eligible, num_trees=3, seed=5)}
    for part in (0, 1):
        requests.where(F.pmod("requestId", F.lit(2)) == part).write.mode("append").parquet(landing)
        for _ in range(2):
            pricing.start_pricing(spark, landing, root, models, max_files_per_trigger=2).awaitTermination()
    got = {r.requestId: r.price for r in pricing.prices(spark, root, ("price",)).collect()}
    assert got == {r.requestId: r.price for r in pricing.price_requests(requests, models).collect()}
    assert pricing.prices(spark, root, ("price",)).count() == requests.count()


def test_backtest_knows_earlier_months_only(spark, eligible):
    kept = ["searchDate", *models.feat.AIRPORT_COLUMNS, *models.feat.NUMERIC_FEATURES, "totalFare"]
    until_june = eligible.select(*kept).where("searchDate < '2023-06-01'")
    found = {r.searchMonth: r for r in backtest.monthly_errors(eligible, seed=3, num_trees=5).collect()}
    assert sum(r.nTest for r in found.values()) + min(r.nTrain for r in found.values()) == eligible.count()
    assert sum(r.nTest * r.rmse**2 for r in found.values()) < sum(r.nTest * r.baselineRmse**2 for r in found.values())
    # Without June and later, and with another May fare for each quote, April's row stays the same.
    changed = until_june.withColumn("totalFare", F.when(F.month("searchDate") == 5, F.lit(1.0)).otherwise(F.col("totalFare")).cast("float"))
    again = {r.searchMonth: r for r in backtest.monthly_errors(changed, seed=3, num_trees=5).collect()}
    april = min(again)
    assert len(again) == 2 and again[april] == found[april]
    assert backtest.monthly_errors(until_june.limit(0)).count() == 0


def test_drop_forecast_beats_a_constant_and_ignores_the_future(spark, medium_dir):
    quotes = itineraries(spark, medium_dir)
    cases = drops.leg_days(quotes).cache()
    side = splits.hash_side(F.col("legId"))
    model = drops.fit_drop_model(cases.where(side == "train"), seed=1, num_trees=20)
    share = cases.where(side == "train").agg(F.avg(F.col("willDrop").cast("int"))).first()[0]
    true = F.col("willDrop").cast("int")
    row = drops.forecast(model, cases.where(side == "test")).agg(
        F.avg(F.pow(F.col("probability") - true, 2)), F.avg(F.pow(F.lit(share) - true, 2)), F.min("probability"), F.max("probability")
    ).first()
    assert row[0] < row[1] and 0 <= row[2] and row[3] <= 1
    inputs = [c for c in cases.columns if c != "willDrop"]
    # Later quotes that are all cheaper change labels, never inputs.
    later = F.when(F.col("searchDate") > "2023-05-15", F.lit(1.0)).otherwise(F.col("totalFare")).cast("float")
    changed = drops.leg_days(quotes.withColumn("totalFare", F.when(F.col("totalFare").isNotNull(), later)))
    before = F.col("searchDate") <= "2023-05-15"
    assert cases.where(before).select(inputs).exceptAll(changed.where(before).select(inputs)).isEmpty()


def test_drop_cases_of_a_small_leg(spark):
    # Made-up quotes of one leg: days 1, 3 and 12 apart, with two fares on the first day.
    rows = [("a", f"2023-04-{day:02d}", fare) for day, fare in ((1, 90.0), (1, 80.0), (3, 80.0), (10, 70.0), (22, 60.0))]
    quotes = spark.createDataFrame(rows, "legId string, searchDate string, totalFare float").select(
        "legId", F.to_date("searchDate").alias("searchDate"), F.to_date(F.lit("2023-05-01")).alias("flightDate"), "totalFare",
        F.lit(None).cast("int").alias("seatsRemaining"), F.lit(None).cast("int").alias("totalTravelDistance"), F.lit(None).cast("boolean").alias("isNonStop"),
    )
    found = {str(r.searchDate)[-2:]: (r.fare, r.willDrop) for r in drops.leg_days(quotes).collect()}
    assert found == {"01": (80.0, False), "03": (80.0, True)}
