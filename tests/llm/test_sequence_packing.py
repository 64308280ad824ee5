"""Packed sequences put together again and compared with the documents' own ids."""

import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from farelens.llm.byte_pairs import default_ranks
from farelens.llm.sequence_packing import add_checksums, full_combinations, pack_documents, plan_sequences

SCHEMA = "doc_id long, text string, start string, number string, length string"


@cache
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@cache
def reference_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("window", [16, 64, 1024])
def test_all_documents_come_back_from_full_sequences(spark, window):
    chosen = random.Random(window)
    texts = {i: " ".join(chosen.choice(["token", "été", "x1", "\n", "<|endoftext|>", "東京"]) for _ in range(chosen.randrange(90))) for i in range(150)}
    texts |= {500: None, 501: "", 502: "", 503: "word " * 30_000, 504: "z" * 20_000} | {i: "the same copy" for i in range(600, 900)}
    rows = spark.createDataFrame([(i, text, "a", None, "b") for i, text in texts.items()], SCHEMA).repartition(6)
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(rows, default_ranks(), 0, window).collect():
        ids = np.frombuffer(row.ids, "<u2").tolist()
        assert len(ids) == row.length
        documents[row.doc_id].append((row.start, row.doc_tokens, ids))
        sequences[row.sequence_id].append((row.offset, len(ids)))
    assert documents.keys() == texts.keys()
    for doc_id, pieces in documents.items():
        whole = []
        for start, tokens, ids in sorted(pieces):
            assert start == len(whole)
            whole += ids
        assert whole == reference_ids(texts[doc_id]) and tokens == len(whole)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence, pieces in sequences.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == window or sequence == len(sequences) - 1


def test_most_rests_stay_whole():
    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 2_000_000), minlength=1025)
    plan = plan_sequences(counts)
    loose = sum((counts[n] - first) * n for n, first in zip(plan.length[plan.end_to_end], plan.first[plan.end_to_end]))
    assert loose < 0.02 * (counts * np.arange(1025)).sum()


def test_combinations_fill_the_window_once_each():
    found = sorted(map(tuple, full_combinations(12).tolist()))
    expected = {tuple(sorted((a, b, 12 - a - b), reverse=True)) for a in range(13) for b in range(13 - a)}
    assert found == sorted(expected)


def test_repeated_ids_and_no_documents(spark):
    rows = spark.createDataFrame([(None, "one", "", "", ""), (7, "two", "", "", ""), (7, "two", "", "", "")], SCHEMA)
    packed = pack_documents(rows, default_ranks(), 0, 8)
    placed = sorted((row.sequence_id, row.offset, row.length) for row in packed.collect())
    assert placed == [(0, 0, 2), (0, 2, 2), (0, 4, 2)]
    assert pack_documents(rows.limit(0), default_ranks(), 0).count() == 0
    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, sequence_id long, offset long"
    assert packed.mapInArrow(add_checksums, schema).select("ids_crc32").distinct().count() == 2
