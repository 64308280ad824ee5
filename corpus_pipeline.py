"""Documents made ready for training: bad ones removed, template lines
dropped, near duplicates reduced to one, sources mixed to their weights, and
the texts encoded to token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame; docs is what
the stage before it left, and folder holds the tables it may learn from. All
but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import byte_pairs, common, line_quality, line_templates, near_duplicates, source_mix
from farelens.sources.tables import read_table

ROW = ["row_file", "row_number"]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    field = line_quality.train_field(docs, read_table(spark, folder, "labels"))
    return line_quality.good_documents(docs, field)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur as templates; `n_chars` follows the text."""
    left = line_templates.drop_template_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    rows = common.with_row_identity(docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW)
    groups = near_duplicates.near_duplicate_groups(rows.select(key.alias("key"), "text"))
    kept = F.when(F.col("key") == F.col("group"), 1).otherwise(0).alias("copies")
    times = common.written(groups.select("key.row_file", "key.row_number", kept), "kept-documents")
    return common.repeated(rows, times, ROW).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources get their target words."""
    rows = common.with_row_identity(docs)
    sizes = common.written(
        rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", source_mix.word_count().alias("size"), *ROW),
        "word-counts",
    )
    mix = source_mix.mix_sources(sizes, ["doc_id", "text_hash"])
    times = common.written(mix.select(*ROW, "copies"), "mix-copies")
    return common.repeated(rows, times, ROW).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`doc_id`, the byte-level BPE `ids` of each text, and the `text` they decode to."""
    ranks = byte_pairs.default_ranks()
    return byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", mixed_documents),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`, each one's result written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = common.written(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
