"""Train/test splits of quote rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TRAIN_PERCENT = 70


def hash_side(leg_id: Column, seed: int = DEFAULT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' for a leg id, from the MD5 of '<seed>:<legId>'.

    The first 8 hex digits, read as an unsigned integer, modulo 100, below
    `train_percent` means train. All quotes of a leg land on one side, and
    the answer depends on nothing but the id, so no shuffle or join is needed.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), leg_id))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def hash_split(df: DataFrame, seed: int = DEFAULT_SEED, leg_column: str = "legId") -> tuple[DataFrame, DataFrame]:
    """(train, test) by the leg hash."""
    side = hash_side(F.col(leg_column), seed)
    return df.where(side == "train"), df.where(side == "test")


def random_split(df: DataFrame, train_share: float = 0.7, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test): each row independently on one side, seeded."""
    train, test = df.randomSplit([train_share, 1.0 - train_share], seed=seed)
    return train, test
