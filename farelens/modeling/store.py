"""Trained fare models kept for later use.

A model is stored as a whole, airport encodings and forest together, in a
folder of its own, and becomes the current one when its commit record
appears. Pricing jobs therefore always load a complete model, also while a
newer one is being stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.modeling.features import AIRPORT_COLUMNS, NUMERIC_FEATURES
from farelens.modeling.forest import LABEL, FareModel
from farelens.sources.snapshots import SnapshotTable


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.versions = SnapshotTable(spark, root)

    def save(self, model: FareModel) -> None:
        """Store `model` in place of the current one."""
        head = self.versions.latest()
        version = 0 if head is None else head[0] + 1
        folder = f"{self.versions.root}/model-{version}-{uuid.uuid4().hex[:8]}"
        model.save(folder)
        self.versions.commit(version, folder)

    def load(self) -> FareModel:
        """The current model, without reading quotes or fitting anything."""
        head = self.versions.latest()
        if head is None:
            raise FileNotFoundError(f"no model stored in {self.versions.root}")
        return FareModel.load(head[1])

    def load_or_fit(self, fit: Callable[[], FareModel]) -> FareModel:
        """The current model; if there is none, the one that `fit` returns, stored first."""
        if self.versions.latest() is None:
            self.save(fit())
        return self.load()


def training_fingerprint(train: DataFrame) -> str:
    """A short text that changes with the rows a model is trained on, in any order."""
    row_hash = F.xxhash64(*AIRPORT_COLUMNS, *NUMERIC_FEATURES, LABEL)
    found = train.agg(F.count(F.lit(1)), F.bit_xor(row_hash), F.sum(F.pmod(row_hash, F.lit(2**31)))).first()
    return "-".join(map(str, found))
