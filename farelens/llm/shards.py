"""Sharding by fixed virtual slots.

Each record hashes into one of a fixed number of slots; a small stored map
says which shard holds each slot. Rebalancing edits the map, never the hash:
slots stay where they are as long as their shard is not overfull, and only
the others move. The map has one row per slot, so its size does not depend
on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.common import fresh_folder, numbered, unpacked, written
from farelens.sources.tables import read_table

SLOTS = 8192
#: Bytes counted for a record besides its text.
RECORD_OVERHEAD = 16


def even_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Slots dealt to shards in turn, before any size is known."""
    return spark.range(slots).select(
        F.col("id").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard")
    )


def rebalanced(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The slot map edited for `shards` shards of near equal bytes.

    Each shard keeps its largest slots up to an equal share of all bytes.
    What exceeds the share, or sits on a shard that no longer exists, goes
    slot by slot, largest first, to the shard that is lightest by then.
    Slots without bytes stay on existing shards. A slot larger than a share
    ends on a shard of its own as far as others can avoid it.
    """
    every = Window.partitionBy()
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    share = F.sum("bytes").over(every) / shards
    weighed = (
        slot_map.join(slot_bytes, "virtual_slot", "left")
        .withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("long"))
        .withColumn("stays", (F.col("shard") < shards) & ((filled <= share) | (F.col("bytes") == 0)))
    )
    entry = F.struct((-F.col("bytes")).alias("by"), "virtual_slot", "bytes", "shard", "stays")
    slots = weighed.agg(F.sort_array(F.collect_list(entry)).alias("slots"))
    kept = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.aggregate(
            F.filter("slots", lambda slot: slot.stays & (slot.shard == shard)),
            F.lit(0).cast("long"),
            lambda total, slot: total + slot.bytes,
        ),
    )
    state = F.struct(
        F.col("kept").alias("loads"),
        F.array().cast("array<struct<virtual_slot:bigint,shard:int>>").alias("placed"),
    )

    def place(state, slot):
        lightest = F.array_position(state.loads, F.array_min(state.loads)).cast("int") - 1
        loads = F.transform(state.loads, lambda load, i: F.when(i == lightest, load + slot.bytes).otherwise(load))
        move = F.struct(slot.virtual_slot.alias("virtual_slot"), lightest.alias("shard"))
        return F.struct(loads.alias("loads"), F.concat(state.placed, F.array(move)).alias("placed"))

    stay = F.transform(
        F.filter("slots", lambda slot: slot.stays),
        lambda slot: F.struct(slot.virtual_slot.alias("virtual_slot"), slot.shard.alias("shard")),
    )
    moved = F.aggregate(F.filter("slots", lambda slot: ~slot.stays), state, place).placed
    return slots.withColumn("kept", kept).select(F.inline(F.concat(stay, moved)))


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the map beside the earlier ones and read it back."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def shard_records(records: DataFrame, identity: list[str], shards: int, folder: str) -> DataFrame:
    """`records` (with a `size` in bytes) with `virtual_slot`, `shard` and `place`.

    The first map deals slots in turn; the second, edited by the measured
    bytes, is the one used. Both versions are stored in `folder`. `place`
    counts a shard's records from 0 without gaps. `records` is read more
    than once. Rows equal in all `identity` columns share a slot; an empty
    table gives an empty result. A column of `records` that has the name of
    an added one is returned as `own_<name>`.
    """
    slotted = records.select(
        F.struct("*").alias("record"), F.struct(*identity).alias("identity"), "size",
        F.pmod(F.xxhash64(*identity), F.lit(SLOTS)).alias("virtual_slot"),
    )
    slot_bytes = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    first = store_map(even_map(records.sparkSession, shards), folder, 1)
    current = store_map(rebalanced(first, slot_bytes, shards), folder, 2)
    sharded = slotted.join(F.broadcast(current), "virtual_slot")
    added = ["virtual_slot", "shard", "place"]
    return numbered(sharded, ["shard"], ["identity"], "place").select(*unpacked("record", records.columns, added), *added)


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of near equal bytes, with their place in the shard.

    A null text counts no bytes besides the record's 16 and has the checksum
    of empty text.
    """
    documents = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    records = written(
        documents.select(
            "doc_id",
            (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "document-sizes",
    )
    sharded = shard_records(records, ["doc_id", "text_crc32"], shards, fresh_folder(spark, "slot-maps"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
