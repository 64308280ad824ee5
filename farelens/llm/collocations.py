"""Phrases whose words occur together more often than apart.

Phrases are counted one length after the other. A phrase can only be frequent
if both phrases of one word less in it are, so each pass leaves out what the
pass before has ruled out, by a bitmap of fixed size.

The counts of each length are streams that are kept in two orders: sorted by
all words but the last (prefix order) and by all words but the first (suffix
order). Merging the streams of neighbouring lengths in step, in both orders,
gives every phrase the counts of its beginnings and endings, and the largest
count among the phrases that extend it by one word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.common import BITMAP_BITS, has_bit, set_bits, written
from farelens.sources.tables import read_table

#: A to Z in lower case, tabs as spaces, and what ends a piece of text as line feeds.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
#: Texts of about so many bytes are counted together, which takes some 20 times their memory.
BYTES_AT_ONCE = 1 << 22
#: Counts passed on together.
COUNTS_AT_ONCE = 1 << 16
UNKNOWN_LANGUAGE = "und"


def bitmap_place(phrase: str = "phrase") -> F.Column:
    """Where a phrase's bit lies in the bitmap; `checksums` has the same for Python."""
    checksum = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), F.col(phrase).cast("binary")))
    return F.shiftright(checksum, 32 - BITMAP_BITS)


def checksums(lang: bytes, phrases: pa.Array) -> np.ndarray:
    start = crc32(lang + b"\0")
    return np.array([crc32(phrase, start) for phrase in phrases.to_pylist()], np.int64) >> (32 - BITMAP_BITS)


def phrase_counts(lang: bytes, texts: list[bytes], filters: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """The phrases of one word more than there are `filters`, and how often they occur in `texts`."""
    data = b"\n".join(texts).translate(PLAIN).replace(b"\n", b" \n ")
    coded = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").flatten().dictionary_encode()
    vocabulary, words = coded.dictionary, coded.indices.to_numpy()
    words = words[np.array(pc.not_equal(vocabulary, b""))[words]].astype(np.int64)
    names = vocabulary
    # The phrase that starts at each word, or -1 where a piece of text ends before it does.
    phrases = np.where(np.array(pc.not_equal(vocabulary, b"\n"))[words], words, -1)
    for length, bits in enumerate(filters, start=1):
        frequent = np.append(has_bit(bits, checksums(lang, names)), False)[phrases]
        starts = np.flatnonzero(frequent[:-1] & frequent[1:])
        pairs, known = np.unique(phrases[starts] << 32 | words[starts + length], return_inverse=True)
        added = vocabulary.take(pa.array(pairs & 0xFFFFFFFF))
        names = pc.binary_join_element_wise(names.take(pa.array(pairs >> 32)), added, pa.scalar(b" ", pa.large_binary()))
        phrases = np.full(len(phrases), -1)
        phrases[starts] = known
    counts = np.bincount(phrases[phrases >= 0], minlength=len(names))
    found = np.flatnonzero(counts)
    return names.take(pa.array(found)), counts[found]


def counter(filters: list[Broadcast]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, size = [f.value for f in filters], {}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                names, counts = phrase_counts(lang.encode(), texts, known)
                for start in range(0, len(names), COUNTS_AT_ONCE):
                    phrases = names.slice(start, COUNTS_AT_ONCE).cast(pa.large_string()).cast(pa.string())
                    columns = [pa.repeat(lang, len(phrases)), phrases, pa.array(counts[start : start + COUNTS_AT_ONCE], pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                text = text.as_py()
                waiting.setdefault(lang, []).append(text)
                size += len(text)
                if size >= BYTES_AT_ONCE:
                    yield from counted()
                    waiting, size = {}, 0
        yield from counted()

    return count


def counted_phrases(texts: DataFrame, filters: list[Broadcast]) -> DataFrame:
    """`lang`, `phrase` and `n` of the phrases that the filters leave."""
    counts = texts.mapInArrow(counter(filters), "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def beside_shorter(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """`longer` with the counts of all its beginnings (`firsts`) and endings
    (`lasts`), by merging with the next shorter stream in prefix and suffix order."""
    words = F.split("phrase", " ")
    keyed = longer.select("lang", "phrase", "n", (F.size(words) - 1).alias("_rest"), words.alias("_words"))
    first, last = F.slice("_words", F.lit(1), F.col("_rest")), F.slice("_words", F.lit(2), F.col("_rest"))
    keyed = keyed.select("lang", "phrase", "n", F.array_join(first, " ").alias("first"), F.array_join(last, " ").alias("last"))
    side = lambda key, counts: shorter.select("lang", F.col("phrase").alias(key), F.concat(counts, F.array("n")).alias(counts))
    in_prefix_order = keyed.hint("merge").join(side("first", "firsts"), ["lang", "first"])
    return in_prefix_order.hint("merge").join(side("last", "lasts"), ["lang", "last"])


def extended(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """`shorter` with `extension`, the largest count of a phrase of one word more around it."""
    for side in ("first", "last"):
        most = longer.groupBy("lang", F.col(side).alias("phrase")).agg(F.max("n").alias(f"_{side}"))
        shorter = shorter.hint("merge").join(most, ["lang", "phrase"], "left")
    return shorter.withColumn("extension", F.greatest("_first", "_last")).drop("_first", "_last")


def weakest_cut() -> F.Column:
    """The cut of a phrase with the lowest `score`, its beginning's count `l` and its ending's `r`.

    Counts up to 10^15 give exact scores: products have up to 38 digits.
    """
    wide = lambda count: count.cast("decimal(15,0)")
    a = wide(F.col("n"))
    top = (a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")
    # `lasts` grows from the shortest ending, so the ending after the first k words is the k-th from its end.
    cuts = F.zip_with("firsts", F.reverse("lasts"), lambda l, r: F.struct(l.alias("l"), r.alias("r")))
    score = lambda cut: F.call_function("div", top, wide(cut.l) * wide(cut.r)).alias("score")
    return F.array_min(F.transform(cuts, lambda cut, k: F.struct(score(cut), k.alias("k"), cut.l.alias("l"), cut.r.alias("r"))))


def collocations(documents: DataFrame, least: int = 10, longest: int = 3, covered: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to `longest` words per language.

    `documents` has `text` and `lang` and is read once per phrase length;
    texts that are null or empty count nothing, and a null `lang` is `und`.
    Phrases lie between marks of punctuation and occur `least` times or more.
    A phrase's score compares its count `a` with the counts of its two parts
    `l` and `r` at its weakest cut, in millionths of a * a / (l * r). Phrases
    that occur inside one longer phrase in `covered` percent of all cases are
    left out. `n` counts all words of the language. Ties go to the more
    frequent phrase, then to the first by its bytes.
    """
    texts = documents.where("text != ''").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    words = written(counted_phrases(texts, []), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    none = F.array().cast("array<bigint>")
    streams = [words.where(F.col("n") >= least).select("lang", "phrase", "n", none.alias("firsts"), none.alias("lasts"))]
    filters: list[Broadcast] = []
    for _ in range(1, longest):
        filters.append(set_bits(streams[-1], bitmap_place()))
        counts = counted_phrases(texts, filters).where(F.col("n") >= least)
        streams.append(written(beside_shorter(written(counts, "phrase-counts"), streams[-1]), "phrase-streams"))
    found = None
    for stream, longer in zip(streams[1:], [*streams[2:], None]):
        if longer is not None:
            open_ = F.col("extension").isNull() | (100 * F.col("extension") < covered * F.col("n"))
            stream = extended(stream, longer).where(open_)
        cut = stream.select("lang", "phrase", F.col("n").alias("a"), weakest_cut().alias("cut"))
        found = cut if found is None else found.union(cut)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), F.col("cut.score").cast("long").alias("score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
