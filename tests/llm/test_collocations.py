"""Phrase mining against a plain count of every phrase."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelens.llm.collocations import COUNTS_AT_ONCE, collocations, counter

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def expected(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + 2] for p, a in phrases.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * f[p[i : i + 2]]}
        rows = []
        for phrase, a in phrases.items():
            if phrase not in hidden:
                cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min(cuts)
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], start=1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    chosen = random.Random(5)
    words = ["the", "The", "red", "fox", "ÉTÉ", "été", "a\x01b", "a", "b", "x-y", "\xa0", "#"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!? "]
    rows = [("".join(chosen.choice(words) + chosen.choice(ends) for _ in range(chosen.randrange(60))), chosen.choice(["en", "fr", None, "und"])) for _ in range(300)]
    return rows + [(None, "en"), ("", "fr"), ("alone", "de"), ("the red fox " * 20_000, "en")] + [("new york city", "en")] * 40


def test_phrases_equal_a_plain_count(spark, texts):
    rows = spark.createDataFrame([(i, text, lang, "own", 1) for i, (text, lang) in enumerate(texts)], SCHEMA)
    found = sorted(map(tuple, collocations(rows.repartition(5)).collect()))
    assert found == expected(texts)
    assert any(row[2] == "new york city" for row in found) and not any(row[2] == "york city" for row in found)


def test_only_the_strongest_are_kept(spark, texts):
    rows = spark.createDataFrame([(i, text, lang, None, None) for i, (text, lang) in enumerate(texts)], SCHEMA)
    assert sorted(map(tuple, collocations(rows, top=5).collect())) == expected(texts, top=5)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    from farelens.llm.collocations import weakest_cut

    a, l, r = 10**14 + 7, 10**14 + 9, 3 * 10**14 + 1
    row = spark.range(1).select(F.lit(a).alias("n"), F.array(F.lit(l)).alias("firsts"), F.array(F.lit(r)).alias("lasts"))
    assert row.select(weakest_cut().alias("cut")).first().cut.score == 1_000_000 * a * a // (l * r)


def test_results_are_named(spark):
    names = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collocations(spark.createDataFrame([], SCHEMA)).columns == names


def test_counting_takes_little_memory_and_passes_on_small_batches():
    texts = [" ".join(f"w{i * 1000 + k}" for k in range(1000)) for i in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    tracemalloc.start()
    try:
        sizes = [(part.num_rows, sum(part.column("n").to_pylist())) for part in counter([])(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert max(rows for rows, _ in sizes) <= COUNTS_AT_ONCE
    assert sum(n for _, n in sizes) == 1_500_000
    assert peak < 60e6
