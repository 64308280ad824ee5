"""Line deduplication with a tree of line templates.

As in log parsing, a tree of fixed depth sorts lines by their number of
words and their leading words. Words with digits count as variable from the
start. Within a leaf the rest of a line is cut into a few fields; a field
that enough different documents share is constant, any other is variable.
A line's template is its leaf and its constant fields. Lines whose template
recurs across documents are dropped everywhere. A long line in only two
documents stays in the first of them.

Versions of one document share many lines without any of them being a
template. Documents that are about half alike or more, as their sketches
tell, therefore count as one, and so do all that are linked in this way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.common import WORD_PATTERN, parted, written
from farelens.llm.components import connected_components
from farelens.llm.near_duplicates import sketch
from farelens.llm.shingles import shingle_set
from farelens.sources.tables import read_table

WORD = re.compile(WORD_PATTERN)
DIGIT = re.compile(r"\d")
NUMBER = re.compile(r"[^\x20\x09-\x0D]*\d[^\x20\x09-\x0D]*")
LEADING_WORDS = 2
FIELDS = 6
#: Share of a line's fields that must be constant.
CONSTANT_SHARE = 0.75
#: Different documents that make a template.
LEAST_DOCUMENTS = 3
#: Lines of so many words hardly recur by chance: two documents make their template.
LONG_LINE = 10
LEAST_DOCUMENTS_LONG = 2
LINES_AT_ONCE = 50_000
SKETCHES_AT_ONCE = 1000

#: Minwise hashes of 4 bytes in a document's sketch, and how many make a band:
#: documents that are half alike have a band in common in 19 of 20 cases.
SKETCH = 63
BAND = 3
SHINGLE_WORDS = 5
#: Share of equal hashes that makes two documents versions of one. Short texts
#: can be half alike by a single line and must agree more.
ALIKE = 0.45
SHORT_TEXT = 50
ALIKE_SHORT = 0.75

LINES = "text_hash long, line int, least int, leaf long, fields array<int>"


def different_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    """Each text of a task once."""
    seen = set()
    for batch in batches:
        for text_hash, text in zip(batch.column("text_hash").to_pylist(), batch.column("text")):
            if text_hash not in seen:
                seen.add(text_hash)
                yield text_hash, text.as_py()


def place_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaf and field hashes of every line with words, and in how many documents it must recur."""
    from xxhash import xxh3_64_intdigest, xxh32_intdigest

    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32())]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, ["text_hash", "line", "least", "leaf", "fields"])

    rows = []
    for text_hash, text in different_texts(batches):
        for number, line in enumerate(text.split("\n")):
            words = WORD.findall(NUMBER.sub("0", line) if DIGIT.search(line) else line)
            if words:
                rest = words[LEADING_WORDS:]
                size = min(FIELDS, len(rest))
                cuts = [len(rest) * i // size for i in range(size + 1)] if size else [0]
                # Fields are only compared within a leaf, so 4 bytes tell them apart.
                fields = [xxh32_intdigest(" ".join(rest[a:b])) - 2**31 for a, b in zip(cuts, cuts[1:])]
                leaf = xxh3_64_intdigest(f"{len(words)} {' '.join(words[:LEADING_WORDS])}") - 2**63
                least = LEAST_DOCUMENTS_LONG if len(words) >= LONG_LINE else LEAST_DOCUMENTS
                rows.append((text_hash, number, least, leaf, fields))
        if len(rows) >= LINES_AT_ONCE:
            yield packed(rows)
            rows = []
    if rows:
        yield packed(rows)


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sketch of every text with words, and whether it is short."""
    found: list[tuple[int, bytes, bool]] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["text_hash", "sketch", "short"])

    for text_hash, text in different_texts(batches):
        shingles = shingle_set(text, SHINGLE_WORDS)
        if len(shingles):
            found.append((text_hash, sketch(shingles)[:SKETCH].tobytes(), len(shingles) < SHORT_TEXT))
        if len(found) >= SKETCHES_AT_ONCE:
            yield packed()
            found = []
    if found:
        yield packed()


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs `a` and `b` whose sketches agree often enough."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, SKETCH) for c in ("sketch", "_sketch"))
        least = np.where(batch.column("short").to_numpy(zero_copy_only=False), ALIKE_SHORT, ALIKE)
        yield batch.select(["a", "b"]).filter(pa.array((one == other).mean(axis=1) >= least))


def document_versions(texts: DataFrame) -> DataFrame:
    """`text_hash` and `document` for all texts that are versions of another one.

    Texts with an equal band are compared with the first of them only, so
    that large groups take no more comparisons than they have members.
    """
    sketches = written(texts.mapInArrow(sketch_texts, "text_hash long, sketch binary, short boolean").dropDuplicates(["text_hash"]), "text-sketches")
    places = F.sequence(F.lit(0), F.lit(SKETCH // BAND - 1))
    hashes = lambda i: F.substring(F.col("sketch"), i * 4 * BAND + 1, F.lit(4 * BAND))
    bands = sketches.select("text_hash", F.explode(F.transform(places, lambda i: F.xxhash64(i, hashes(i)))).alias("band"))
    firsts = written(bands.groupBy("band").agg(F.min("text_hash").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-bands")
    met, _ = parted(bands, firsts, "band")
    pairs = written(met.join(firsts, "band").where("text_hash != first").select(F.col("text_hash").alias("a"), F.col("first").alias("b")).distinct(), "band-pairs")
    paired, _ = parted(sketches, pairs.select(F.explode(F.array("a", "b")).alias("text_hash")), "text_hash")
    sides = pairs.join(paired.toDF("a", "sketch", "short"), "a").join(paired.toDF("b", "_sketch", "_short"), "b")
    sides = sides.select("a", "b", "sketch", "_sketch", (F.col("short") | F.col("_short")).alias("short"))
    links = written(sides.mapInArrow(alike, "a long, b long"), "version-links")
    return connected_components(links).select(F.col("vertex").alias("text_hash"), F.col("component").alias("document"))


def shared(rows: DataFrame, *key: str) -> DataFrame:
    """The keys that lines of enough documents have, with the `first` document if there are just two."""
    each = rows.select(*key, "least", "document").distinct()
    counted = each.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("least").alias("least"), F.min("document").alias("first"))
    return counted.where("n >= least").select(*key, F.when(F.col("n") == 2, F.col("first")).alias("first"))


def recurring_lines(lines: DataFrame) -> DataFrame:
    """`text_hash` and `line` of the lines to drop: those whose template is in `least` or more documents."""
    leaves = written(shared(lines, "leaf").drop("first"), "shared-leaves")
    met, _ = parted(lines, leaves, "leaf")
    lines = written(met.join(leaves, "leaf"), "shared-lines")
    fields = lines.select("text_hash", "line", "document", "least", "leaf", F.posexplode("fields").alias("place", "field"))
    constant = written(shared(fields, "leaf", "place", "field").drop("first"), "constant-fields")
    found = (
        fields.join(constant, ["leaf", "place", "field"])
        .groupBy("text_hash", "line")
        .agg(F.sort_array(F.collect_set(F.struct("place", "field"))).alias("constants"))
    )
    known = lines.join(found, ["text_hash", "line"], "left")
    constants = F.when(F.col("constants").isNull(), 0).otherwise(F.size("constants"))
    templated = written(
        known.where(constants >= CONSTANT_SHARE * F.size("fields")).select(
            "text_hash", "line", "document", "least", F.xxhash64("leaf", "constants").alias("template")
        ),
        "templated-lines",
    )
    recurring = written(shared(templated, "template"), "recurring-templates")
    elsewhere = F.col("first").isNull() | (F.col("first") != F.col("document"))
    return templated.join(recurring, "template").where(elsewhere).select("text_hash", "line")


def template_lines(documents: DataFrame) -> DataFrame:
    """`text_hash` and the numbers, from 0, of the `lines` that follow a recurring template."""
    texts = documents.select("text_hash", "text").where("text != ''")
    versions = document_versions(texts)
    several, single = parted(texts, versions, "text_hash")
    known = several.mapInArrow(place_lines, LINES).join(versions, "text_hash", "left")
    lines = known.withColumn("document", F.coalesce("document", "text_hash")).union(
        single.mapInArrow(place_lines, LINES).withColumn("document", F.col("text_hash"))
    )
    lines = written(lines, "placed-lines")
    return written(recurring_lines(lines).groupBy("text_hash").agg(F.collect_set("line").alias("lines")), "dropped-lines")


def drop_template_lines(documents: DataFrame) -> DataFrame:
    """`documents` without the lines of their `text` that recur as a template.

    All rows and other columns stay; a text may end up empty, and null stays
    null. Texts without such lines stay as they are to the byte. A document
    counts once however many copies and versions it has. `documents` is read
    five times; only those that lose lines are moved.
    """
    own = documents.select(F.struct("*").alias("own"), "text", F.xxhash64("text").alias("text_hash"))
    lines = template_lines(own)
    listed, others = parted(own, lines, "text_hash")
    joined = listed.hint("merge").join(lines, "text_hash", "left")
    number = lambda line, i: ~F.array_contains("lines", i)
    left = F.array_join(F.filter(F.split("text", "\n", -1), number), "\n")
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(left)
    field = lambda c: F.col("own").getField(c).alias(c)
    shortened = joined.select(*[text.alias(c) if c.lower() == "text" else field(c) for c in documents.columns])
    return shortened.union(others.select(*map(field, documents.columns)))


def documents_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without recurring template lines; other columns stay as they were."""
    return drop_template_lines(read_table(spark, folder, "documents"))
