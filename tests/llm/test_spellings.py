"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter

from farelens.llm.spellings import frequent_words, spelling_groups

SCHEMA = "doc_id long, text string, word string, n string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_groups(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if one_edit_apart(word, w)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return sorted(rows)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    chosen = random.Random(3)
    counts = {"".join(chosen.choice("abé") for _ in range(chosen.randrange(5, 8))): chosen.choice([3, 3, 4, 7, 15, 31, 64, 500]) for _ in range(600)}
    counts |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "aaaaaaaaa": 48, "aaaaaaaaaa": 96, "zzzzz": 3, "ÿÿÿÿÿ": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling_groups(words).collect())) == expected_groups(counts)


def test_words_are_runs_of_letters(spark):
    texts = [(i, "Straße ÀÉÎÕÜ àéîõü Hello hellO wor'ds×÷xx four 12345 " * (i % 4 + 1), None, None) for i in range(40)]
    texts += [(400, None, None, None), (401, "", None, None), (None, "twice twice", None, None), (403, "z" * 100_000 + " rare1", None, None)]
    counts = Counter(lower(run) for _, text, *_ in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    expected = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    documents = spark.createDataFrame(texts, SCHEMA).repartition(7)
    assert dict(map(tuple, frequent_words(documents).collect())) == expected
    assert set(expected) == {"straße", "ÀÉÎÕÜ", "àéîõü", "hello", "ds×÷xx"}


def test_no_words_have_no_groups(spark):
    documents = spark.createDataFrame([(1, None, "x", "y")], SCHEMA)
    assert spelling_groups(frequent_words(documents)).count() == 0
