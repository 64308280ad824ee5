"""The command-line jobs chained on a small table."""

from __future__ import annotations

import os
import tempfile

from farelens.__main__ import main


def test_ingest_explore_train_score(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-")
    store = os.path.join(out, "curated")
    main(["ingest", os.path.join(small_dir, "itineraries.parquet"), store])
    main(["explore", store, os.path.join(out, "report")])
    report = spark.read.parquet(os.path.join(out, "report"))
    assert report.where("section = 'fare_profile'").count() == 10
    main(["train", store, os.path.join(out, "model")])
    result = spark.read.parquet(os.path.join(out, "model", "errors")).first()
    assert result["rmse"] < result["baselineRmse"]
    requests = os.path.join(small_dir, "fare_requests.parquet")
    main(["score", os.path.join(out, "model"), requests, os.path.join(out, "prices")])
    priced = spark.read.parquet(os.path.join(out, "prices"))
    assert priced.count() == spark.read.parquet(requests).count()
    assert not priced.where("predictedFare IS NOT NULL").isEmpty()
