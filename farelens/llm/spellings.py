"""Words grouped with their likely spelling variants.

Every word gets an end mark and is turned around: `word$`, `ord$w`, `rd$wo`
and so on. In these rotations any single edit sits at the very end, so two
words that differ in one letter have equal rotations but for the last letter,
and a word that lacks a letter equals the longer word's rotation without it.
Sorting the rotations by what comes before the edited letter brings all words
one edit apart next to each other, in groups no larger than the alphabet.

Each group is scanned once. A word's neighbours there are counted and the most
frequent one noted without listing the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.common import written

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 5
END_MARK = "$"
#: Different words a task counts before it passes their counts on.
WORDS_AT_ONCE = 500_000


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`word` and `n`, some words more than once."""
    runs = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            counts.update(runs.findall(text.as_py().translate(lower)))
            if len(counts) >= WORDS_AT_ONCE:
                yield counted()
                counts.clear()
    yield counted()


def frequent_words(texts: DataFrame, least: int = 3) -> DataFrame:
    """`word` and `n` of all runs of 5 or more letters that occur `least` times
    in the column `text`. Only A to Z are put in lower case; null texts have no words."""
    counts = texts.where("text != ''").select("text").mapInArrow(count_words, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of the words, by the part `before` the edited letter.

    `whole` rows stand for the word itself, to which another may add a letter;
    the others skip a letter of their own. `again` tells that the letter
    repeats the one before it: leaving out either gives the same shorter word,
    which only the first of them may meet.
    """
    letter = lambda i: F.substr("word", i, F.lit(1))
    turned = lambda start, i: F.concat(F.substr("word", start), F.lit(END_MARK), F.substr("word", F.lit(1), i - 1))
    places = F.sequence(F.lit(1), F.length("word"))
    skipped = F.transform(
        places, lambda i: F.struct(turned(i + 1, i).alias("before"), F.lit(False).alias("whole"), ((i > 1) & (letter(i) == letter(i - 1))).alias("again"))
    )
    gaps = F.sequence(F.lit(1), F.length("word") + 1)
    complete = F.transform(gaps, lambda i: F.struct(turned(i, i).alias("before"), F.lit(True).alias("whole"), F.lit(False).alias("again")))
    return words.select("word", "n", F.inline(F.concat(skipped, complete)))


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n_near` and `best`, the most frequent near word with its count,
    for the words that have one.

    Near words differ by one inserted, deleted or replaced letter. Of equally
    frequent ones the first in code point order is best.
    """
    entry = F.struct((-F.col("n")).alias("rank"), "word")
    group, ranked = Window.partitionBy("before"), Window.partitionBy("before").orderBy("whole", F.desc("n"), "word")
    skips, meets = ~F.col("whole"), ~F.col("whole") & ~F.col("again")
    count = lambda condition: F.count_if(condition).over(group)
    first = F.min(F.when(skips, entry)).over(group)
    scanned = rotations(words).select(
        "word", "whole", "again", entry.alias("own"), count(skips).alias("skipping"), count(meets).alias("meeting"),
        F.max(F.when(F.col("whole"), entry)).over(group).alias("shorter"),
        first.alias("first"), F.min(F.when(meets, entry)).over(group).alias("first_meeting"),
        F.lead(F.when(skips, entry)).over(ranked).alias("second"),
    )
    other = F.when(F.col("own") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(~F.col("again"), F.col("shorter"))
    found = scanned.select(
        "word",
        F.when(F.col("whole"), F.col("meeting")).otherwise(F.col("skipping") - 1 + shorter.isNotNull().cast("int")).alias("near"),
        F.when(F.col("whole"), F.col("first_meeting")).otherwise(F.least(other, shorter)).alias("best"),
    )
    return found.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def with_roots(words: DataFrame) -> DataFrame:
    """`words` with `root`, where following `form` from word to word ends.

    Each round doubles the steps taken, and forms grow at least twofold in
    count with each step, so six rounds cover any table.
    """
    roots = written(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling-roots")
        roots = ahead.drop("further")
        if ahead.where("further IS NOT NULL").isEmpty():
            return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """`word`, `form`, `root`, `n`, `n_near` and `form_n` for a table of
    different words and their counts `n`.

    A word's `form` is its most frequent near word if that is at least `times`
    (2 or more) as frequent, else null; its `root` is the last of the forms
    that follow from it. `words` is read several times.
    """
    best = F.when(-F.col("best.rank") >= times * F.col("n"), F.col("best"))
    known = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), best.word.alias("form"), (-best.rank).alias("form_n")
    )
    return with_roots(written(known, "near-words")).select("word", "form", "root", "n", "n_near", "form_n")


def text_spellings(texts: DataFrame) -> DataFrame:
    """The spelling groups of all frequent words in the column `text`."""
    return spelling_groups(written(frequent_words(texts), "frequent-words"))
