"""Helpers the training-data operators share: intermediate tables in the
shared folder and gapless numbering within keys of any size."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.session import checkpoint_root

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

NUMBERING_BUCKETS = 4096
#: Places in a bitmap, which so takes 16 MB.
BITMAP_BITS = 27
#: Copies that a single bit in a group of four stands for; -1 where keys of different copies meet, or none.
COPIES_OF_BITS = np.array([-1, 0, 1, -1, 2, -1, -1, -1, 3, -1, -1, -1, -1, -1, -1, -1], np.int32)


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` in the shared folder every executor reaches."""
    return f"{checkpoint_root(spark).rstrip('/')}/farelens/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` computed once into the shared folder and read back, so that later
    steps neither repeat the work nor depend on any executor's disk."""
    spark = df.sparkSession
    folder = fresh_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_row_identity(df: DataFrame) -> DataFrame:
    """`df` with `row_file` and `row_number`, which tell all its rows apart and
    stay the same whenever it is read again. Rows that don't come straight
    from files are written first."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = written(df, "rows")
    return df.select("*", F.xxhash64("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_number"))


def unpacked(record: str, columns: list[str], added: list[str]) -> list[Column]:
    """The fields `columns` of the struct `record`. One that has the name of an
    `added` column is called `own_<name>`, with more `own_` if that is taken too."""
    taken = {name.lower() for name in [*columns, *added]}
    fields = []
    for name in columns:
        free = name
        if name.lower() in {other.lower() for other in added}:
            while free.lower() in taken:
                free = f"own_{free}"
            taken.add(free.lower())
        fields.append(F.col(record).getField(name).alias(free))
    return fields


def set_bits(rows: DataFrame, place: Column) -> Broadcast:
    """A bitmap of the places (0 to 2^27 - 1) that `rows` have, for tasks to
    leave out early what cannot match them. It takes 16 MB for any number of rows."""
    blocks = rows.groupBy(F.bitmap_bucket_number(place + 1).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")
    )
    whole = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for block, bits in blocks.collect():
        whole[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(whole)


def has_bit(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def parted(rows: DataFrame, wanted: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """`rows` whose hash in `column` is among those of `wanted`, and the rest.

    A bitmap tells them apart, so nothing is moved. The first part may hold a
    few rows of other hashes that share a place in it. Hashes must not be null.
    """
    bits = set_bits(wanted, F.pmod(column, F.lit(1 << BITMAP_BITS)))

    @F.arrow_udf("boolean")
    def known(hashes: pa.Array) -> pa.Array:
        return pa.array(has_bit(bits.value, hashes.to_numpy() & ((1 << BITMAP_BITS) - 1)))

    return rows.where(known(column)), rows.where(~known(column))


def repeated(rows: DataFrame, times: DataFrame, key: list[str]) -> DataFrame:
    """Every row of `rows` as often as `times` says, which has the `copies`
    (0 to 3) of each `key` once. Keys must not be null.

    A bitmap holds the copies by the hash of the key, so that rows stay where
    they are. Only those whose place in it also belongs to a key with other
    copies are moved and joined. Both are read twice.
    """
    slots = (1 << BITMAP_BITS) // 4
    bits = set_bits(times, F.pmod(F.xxhash64(*key), F.lit(slots)) * 4 + F.col("copies"))

    @F.arrow_udf("int")
    def known(hashes: pa.Array) -> pa.Array:
        places = hashes.to_numpy() & (slots - 1)
        return pa.array(COPIES_OF_BITS[bits.value[places >> 1] >> (places % 2 * 4).astype(np.uint8) & 15])

    copies = known(F.xxhash64(*key))
    copied = lambda found, count: found.select(*rows.columns, F.explode(F.array_repeat(F.lit(0), count)).alias("_copy")).select(*rows.columns)
    return copied(rows, copies).union(copied(rows.where(copies < 0).join(times.select(*key, "copies"), key), F.col("copies")))


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """`rows` with column `name`: 0, 1, 2, ... within each value of `keys`.

    A key's rows are dealt into hash buckets that are numbered apart and
    then shifted by the rows in earlier buckets, so even a key that holds
    most rows is never sorted in one task. `keys` must not be null. The
    order within a key follows the hash of `order`, then `order`; rows equal
    in all of it are interchangeable.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_BUCKETS)))
    group = [*keys, "_bucket"]
    earlier = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    shifts = (
        bucketed.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*group, F.coalesce(earlier, F.lit(0)).alias("_shift"))
    )
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1
    return (
        bucketed.withColumn("_place", place)
        .join(shifts, group)
        .withColumn(name, F.col("_shift") + F.col("_place"))
        .drop("_bucket", "_place", "_shift")
    )
