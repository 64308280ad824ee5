"""Command-line jobs, for spark-submit or `python -m farelens`.

    python -m farelens ingest  <raw-quotes> <curated-store> [--csv]
    python -m farelens explore <curated-store> <report-folder>
    python -m farelens train   <curated-store> <result-folder> [--seed N]
    python -m farelens score   <result-folder> <fare-requests> <priced-folder>

The session comes from the launcher's configuration (master, executors,
spark.checkpoint.dir). Outputs go to new folders; an existing folder is an
error, never overwritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farelens.modeling import forest, splits
from farelens.operators import curation
from farelens.plans.exploration import exploration_report
from farelens.plans.ingest import ingest_quotes
from farelens.sources import quote_files
from farelens.streaming.pricing import price_requests


def _ingest(spark: SparkSession, args) -> None:
    raw = quote_files.read_quote_csv(spark, args.source) if args.csv else spark.read.parquet(args.source)
    rows = ingest_quotes(spark, raw, args.target)
    print(f"ingested {rows} quotes into {args.target}")


def _explore(spark: SparkSession, args) -> None:
    report = exploration_report(spark, quote_files.read_curated(spark, args.source))
    report.coalesce(1).write.mode("errorifexists").parquet(args.target)
    print(f"exploration report written to {args.target}")


def _train(spark: SparkSession, args) -> None:
    rows = curation.eligible_rows(quote_files.read_curated(spark, args.source))
    train, test = splits.random_split(rows, 0.7, args.seed)
    model = forest.fit_fare_model(train, forest.NUM_TREES, args.seed)
    mean = train.agg(F.avg(F.col("totalFare").cast("double"))).first()[0]
    result = model.predict(test).agg(
        F.count(F.lit(1)).alias("nTest"),
        forest.rmse(F.col("prediction")).alias("rmse"),
        forest.rmse(F.lit(mean).cast("double")).alias("baselineRmse"),
    )
    result.coalesce(1).write.mode("errorifexists").parquet(f"{args.target}/errors")
    model.save(f"{args.target}/model")
    print(spark.read.parquet(f"{args.target}/errors").first().asDict())


def _score(spark: SparkSession, args) -> None:
    model = forest.FareModel.load(f"{args.source}/model")
    priced = price_requests(spark.read.parquet(args.requests), {"predictedFare": model})
    priced.write.mode("errorifexists").parquet(args.target)
    print(f"prices written to {args.target}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farelens")
    jobs = parser.add_subparsers(dest="job", required=True)
    ingest = jobs.add_parser("ingest", help="raw quotes to the curated store")
    ingest.add_argument("source")
    ingest.add_argument("target")
    ingest.add_argument("--csv", action="store_true", help="the source is a folder of CSV drop files")
    explore = jobs.add_parser("explore", help="exploration report over the curated store")
    explore.add_argument("source")
    explore.add_argument("target")
    train = jobs.add_parser("train", help="fit and evaluate the fare forest")
    train.add_argument("source")
    train.add_argument("target")
    train.add_argument("--seed", type=int, default=42)
    score = jobs.add_parser("score", help="price fare requests with the model that train stored")
    score.add_argument("source")
    score.add_argument("requests")
    score.add_argument("target")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farelens-{args.job}").getOrCreate()
    {"ingest": _ingest, "explore": _explore, "train": _train, "score": _score}[args.job](spark, args)


if __name__ == "__main__":
    main()
