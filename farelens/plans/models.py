"""Fare model queries: encodings, feature vectors, splits, forest fit,
predictions, errors and importances, and pricing of fare requests."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.modeling import features as feat
from farelens.modeling import forest as rf
from farelens.modeling import backtest, drops, splits
from farelens.modeling.store import ModelStore, training_fingerprint
from farelens.operators import curation
from farelens.plans.inputs import CURATED_QUOTES_SQL, curated_quotes, itineraries
from farelens.session import state_path
from farelens.sources.tables import read_table, stream_path, table_path
from farelens.streaming import pricing

SEED = 42


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    return curation.complete_cases(curated_quotes(spark, folder))


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    return curation.eligible_rows(curated_quotes(spark, folder))


def airport_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of origin and destination codes among complete cases."""
    return feat.airport_index(_complete(spark, folder))


def airport_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slot of each airport code (k - 1 slots, last code none)."""
    return feat.one_hot_layout(airport_index(spark, folder))


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Model features of every complete case as a list of doubles."""
    rows = _complete(spark, folder)
    encoder = feat.fit_feature_encoder(rows)
    return encoder.transform(rows).select(
        "legId",
        "searchDate",
        "startingAirport",
        "destinationAirport",
        "diffSearchFlightDate",
        "totalTravelDistance",
        "totalFare",
        vector_to_array(F.col(encoder.output_col)).alias("features"),
    )


def hash_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Side of every leg under the seeded MD5 split."""
    legs = read_table(spark, folder, "itineraries").select("legId").distinct()
    return legs.select("legId", splits.hash_side(F.col("legId"), SEED).alias("side"))


def random_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per side of a seeded 70/30 random split of the eligible rows."""
    train, test = splits.random_split(_eligible(spark, folder).select("legId"), 0.7, SEED)
    return train.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("train").alias("side"), "rows").union(
        test.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("test").alias("side"), "rows")
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible row tagged with its side under the leg hash split."""
    rows = _eligible(spark, folder)
    return rows.select("legId", "searchDate", "totalFare", splits.hash_side(F.col("legId"), SEED).alias("side"))


def _hash_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return splits.hash_split(_eligible(spark, folder), SEED)


def fare_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 100-tree forest on the training legs; report its training error
    next to that of predicting the mean fare."""
    train, _ = _hash_sides(spark, folder)
    model, _, mean = rf.fit_with_mean_fare(train, rf.NUM_TREES, SEED)
    scored = model.predict(train.select("totalFare", *feat.AIRPORT_COLUMNS, *feat.NUMERIC_FEATURES))
    return scored.agg(
        F.lit(rf.NUM_TREES).cast("int").alias("numTrees"),
        F.count(F.lit(1)).alias("trainRows"),
        rf.rmse(F.col("prediction")).alias("trainRmse"),
        rf.rmse(F.lit(mean).cast("double")).alias("baselineRmse"),
    )


def _stored_model(spark: SparkSession, folder: str, train: DataFrame) -> rf.FareModel:
    """The forest for these training rows, fitted only if no earlier job has stored it."""
    root = state_path(spark, "fare_models", table_path(folder, "itineraries"), training_fingerprint(train), str(SEED))
    return ModelStore(spark, root).load_or_fit(lambda: rf.fit_fare_model(train, rf.NUM_TREES, SEED))


def fare_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Forest predictions for the held-out legs."""
    train, test = _hash_sides(spark, folder)
    return _stored_model(spark, folder, train).predict(test).select("legId", "searchDate", "totalFare", "prediction")


def fare_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out root mean squared error of the forest."""
    scored = fare_predictions(spark, folder)
    return scored.agg(F.count(F.lit(1)).alias("nTest"), rf.rmse(F.col("prediction")).alias("rmse"))


def mean_fare_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of predicting the mean training fare."""
    train, test = _hash_sides(spark, folder)
    mean = train.agg(F.avg(F.col("totalFare").cast("double"))).first()[0]
    guess = F.lit(mean).cast("double")
    return test.agg(
        guess.alias("trainMean"),
        F.count(F.lit(1)).alias("nTest"),
        rf.rmse(guess).alias("rmse"),
    )


def forest_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each feature slot of the fitted forest."""
    train, _ = _hash_sides(spark, folder)
    model = _stored_model(spark, folder, train)
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(model.importances(), schema)


def fare_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """The training job: seeded random 70/30 split, fit on train only, held-out
    RMSE of the forest and of the mean-fare baseline."""
    train, test = splits.random_split(_eligible(spark, folder), 0.7, SEED)
    model, n_train, mean = rf.fit_with_mean_fare(train, rf.NUM_TREES, SEED)
    scored = model.predict(test)
    return scored.agg(
        F.lit(n_train).cast("bigint").alias("nTrain"),
        F.count(F.lit(1)).alias("nTest"),
        rf.rmse(F.col("prediction")).alias("rmse"),
        rf.rmse(F.lit(mean).cast("double")).alias("baselineRmse"),
    )


def score_fare_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Price every fare request with a forest trained on all eligible quotes.

    Unseen, null or differently spelled airports encode as all zeros; a
    request without a distance gets no price.
    """
    model = _stored_model(spark, folder, _eligible(spark, folder))
    return pricing.price_requests(read_table(spark, folder, "fare_requests"), {"predictedFare": model})


def stored_model_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all eligible quotes, store the model, and price arriving
    requests both with the model at hand and with the stored copy."""
    root = state_path(spark, "stored_model_pricing", table_path(folder, "itineraries"), table_path(folder, "fare_requests"))
    trained = rf.fit_fare_model(_eligible(spark, folder), rf.NUM_TREES, SEED)
    store = ModelStore(spark, f"{root}/model")
    store.save(trained)
    models = {"trainedFare": trained, "storedFare": store.load()}
    pricing.start_pricing(spark, stream_path(folder, "fare_requests"), root, models).awaitTermination()
    return pricing.prices(spark, root, tuple(models))


def fare_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the forest in each search month when trained on the months before it."""
    return backtest.monthly_errors(_eligible(spark, folder), SEED)


def fare_drop_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a lower fare within a week for the leg days of held-out legs."""
    cases = drops.leg_days(itineraries(spark, folder))
    side = splits.hash_side(F.col("legId"), SEED)
    model = drops.fit_drop_model(cases.where(side == "train"), SEED)
    return drops.forecast(model, cases.where(side == "test"))


# --- The same results in DuckDB SQL ---------------------------------------

_COMPLETE_SQL = f"""
SELECT * FROM ({CURATED_QUOTES_SQL})
WHERE startingAirport IS NOT NULL AND destinationAirport IS NOT NULL
  AND diffSearchFlightDate IS NOT NULL AND totalTravelDistance IS NOT NULL
"""

AIRPORT_INDEX_SQL = f"""
WITH c AS ({_COMPLETE_SQL}),
n AS (
  SELECT 'startingAirport' AS "column", startingAirport AS code, count(*) AS rows FROM c GROUP BY 2
  UNION ALL
  SELECT 'destinationAirport', destinationAirport, count(*) FROM c GROUP BY 2
)
SELECT "column", code, rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, code) - 1 AS INTEGER) AS idx
FROM n
"""

AIRPORT_ONE_HOT_SQL = f"""
WITH i AS ({AIRPORT_INDEX_SQL}),
w AS (SELECT "column", CAST(count(*) - 1 AS INTEGER) AS width FROM i GROUP BY 1)
SELECT i."column", code, idx, CASE WHEN idx < width THEN idx END AS slot, width
FROM i JOIN w USING ("column")
"""

FEATURE_VECTOR_SQL = f"""
WITH c AS ({_COMPLETE_SQL}),
h AS ({AIRPORT_ONE_HOT_SQL}),
o AS (SELECT code, slot, width FROM h WHERE "column" = 'startingAirport'),
d AS (SELECT code, slot, width FROM h WHERE "column" = 'destinationAirport')
SELECT c.legId, c.searchDate, c.startingAirport, c.destinationAirport,
       c.diffSearchFlightDate, c.totalTravelDistance, c.totalFare,
       list_concat(
         list_transform(range(o.width), lambda s: CASE WHEN s = o.slot THEN 1.0 ELSE 0.0 END),
         list_transform(range(d.width), lambda s: CASE WHEN s = d.slot THEN 1.0 ELSE 0.0 END),
         [CAST(c.diffSearchFlightDate AS DOUBLE), CAST(c.totalTravelDistance AS DOUBLE)]
       ) AS features
FROM c JOIN o ON c.startingAirport = o.code JOIN d ON c.destinationAirport = d.code
"""

_SIDE_SQL = "CASE WHEN CAST(('0x' || substr(md5('42:' || legId), 1, 8)) AS UBIGINT) % 100 < 70 THEN 'train' ELSE 'test' END"

HASH_TRAIN_TEST_SPLIT_SQL = f"SELECT DISTINCT legId, {_SIDE_SQL} AS side FROM itineraries"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT legId, searchDate, totalFare, {_SIDE_SQL} AS side FROM ({_COMPLETE_SQL}) WHERE totalFare IS NOT NULL
"""

MEAN_FARE_BASELINE_RMSE_SQL = f"""
WITH e AS (SELECT *, {_SIDE_SQL} AS side FROM ({_COMPLETE_SQL}) WHERE totalFare IS NOT NULL),
m AS (SELECT avg(CAST(totalFare AS DOUBLE)) AS trainMean FROM e WHERE side = 'train')
SELECT any_value(m.trainMean) AS trainMean, count(*) AS nTest,
       sqrt(avg(power(CAST(totalFare AS DOUBLE) - m.trainMean, 2))) AS rmse
FROM e, m WHERE side = 'test'
"""
