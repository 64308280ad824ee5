"""Archives, token files, byte-pair coding, shards and vector search: exact
round trips and brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelens.llm import byte_pairs, common, shards, token_blocks, vector_search, web_archive

ODD_TEXTS = [None, "", " ", "\n\n", "plain words, twice: plain words", "<|endoftext|> 'll don't", "é́ 日本語  　x", "\x00\x1c\x85", "a" * 5000, " " * 3000 + "b"]


def test_archive_round_trip(spark, tmp_path):
    page, other = "<p>" + "x" * 1200, "<p>" + "y" * 999
    rows = [(1, "http://a/\r\nX: 1", page), (7, None, page), (3, "http://b", page), (4, "u", other), (5, "u", "z"), (6, "u", "z"), (None, "n", None), (8, "u", "é" * 600)]
    pages = spark.createDataFrame([(*row, 1) for row in rows], "page_id long, url string, html string, offset int")
    folder = str(tmp_path)
    index = web_archive.write_archives(pages, folder)
    found = {row.page_id: row for row in web_archive.read_archives(index, folder).collect()}
    assert len(found) == len(rows) == index.count()
    for page_id, _, html in rows:
        row, data = found[page_id], (html or "").encode()
        refers_to = 7 if page_id in (1, 3) else None
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(data), hashlib.sha1(data).hexdigest(), refers_to)
        assert bytes(row.payload) == (b"" if refers_to else data)
        assert row.record_type == ("revisit" if refers_to else "response")
    some = web_archive.read_archives(index.where("url = 'u'"), folder).collect()
    assert sorted(row.page_id for row in some) == [4, 5, 6, 8]
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), folder), folder).collect() == []


@pytest.mark.parametrize("top", [1, 2, 300, 49408, 2**32 - 1])
def test_blocks_round_trip(top):
    rng = np.random.default_rng(top)
    ids = rng.integers(0, top, (5, token_blocks.BLOCK), dtype=np.uint32, endpoint=True)
    ids[1] = top
    ids[2, :-9] = 0
    for row, block in zip(ids, token_blocks.pack_blocks(ids)):
        assert np.array_equal(token_blocks.unpack_block(memoryview(block)), row)


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    rng = random.Random(1)
    texts = [*ODD_TEXTS, " ".join(str(rng.random()) for _ in range(3000))]
    rows = [(i * 13 % 11, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, part string").repartition(3)
    files = token_blocks.write_tokens(table, str(tmp_path), path, 2)
    found = sorted(token_blocks.token_digests(files, str(tmp_path)).collect())
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_blocks.token_digests(token_blocks.write_tokens(table.limit(0), str(tmp_path), path, 2), str(tmp_path)).collect() == []


def test_joined_halves_equal_whole_encoding():
    ranks = byte_pairs.default_ranks()
    halves = byte_pairs.BytePairCodec(ranks, leaf_chars=5)
    rng = random.Random(2)
    parts = ["a", "b'", "'r", "e", "'ll", " ", "  ", "\n", "é", "23", ".", "!!", "\x1c", "\xa0", "　", "日", "the "]
    texts = [text or "" for text in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(500)]
    for text in texts:
        ids = halves.encode(text)
        assert ids == halves.encoding.encode_ordinary(text)
        assert halves.decode(ids) == text.encode()


def test_encoded_rows(spark):
    table = spark.createDataFrame([(i, text, 1) for i, text in enumerate(ODD_TEXTS)] + [(None, "x", 1)] * 2, "doc_id long, text string, ids int")
    encoded = byte_pairs.encode_documents(table, byte_pairs.default_ranks()).collect()
    digests = byte_pairs.round_trip_digests(table, byte_pairs.default_ranks()).collect()
    assert len(encoded) == len(digests) == len(ODD_TEXTS) + 2
    counts = {row.doc_id: len(row.ids) for row in encoded}
    for row in digests:
        text = "x" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        assert (row.n_tokens, row.decoded_sha256) == (counts[row.doc_id], hashlib.sha256(text.encode()).hexdigest())


def test_encoding_and_decoding_hold_few_texts_at_once():
    ranks, texts = byte_pairs.default_ranks(), [f"{i} " + "a b c d " * 125 for i in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        byte_pairs.BytePairCodec(ranks)
        codec = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        encoded = list(byte_pairs.encoder(ranks)(iter([batch])))
        decoded = list(byte_pairs.decoder(ranks)(iter([pa.Table.from_batches(encoded).combine_chunks().to_batches()[0]])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pa.Table.from_batches(decoded)["text"].to_pylist() == texts
    assert peak < codec + 10e6


def test_shards_are_even_and_places_gapless(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, rng.randint(16, 3000), "x") for i in range(3000)] + [(None, 50, "x")] * 3 + [(1, 9000, "y")] * 2
    table = spark.createDataFrame(rows, "doc_id long, size long, bytes string")
    found = shards.shard_records(table, ["doc_id", "size"], 8, str(tmp_path)).collect()
    loads = [sum(row.size for row in found if row.shard == s) for s in range(8)]
    assert len(found) == len(rows) and max(loads) - min(loads) < 0.01 * max(loads)
    for shard in range(8):
        places = sorted(row.place for row in found if row.shard == shard)
        assert places == list(range(len(places)))


def test_shards_keep_columns_with_the_names_of_added_ones(spark, tmp_path):
    table = spark.createDataFrame([(1, 20, "mine", 3), (2, 30, None, 4)], "doc_id long, size long, shard string, virtual_slot int")
    found = shards.shard_records(table, ["doc_id"], 2, str(tmp_path / "maps"))
    assert found.columns == ["doc_id", "size", "own_shard", "own_virtual_slot", "virtual_slot", "shard", "place"]
    assert sorted((row.doc_id, row.own_shard, row.own_virtual_slot) for row in found.collect()) == [(1, "mine", 3), (2, None, 4)]
    assert shards.shard_records(table.limit(0), ["doc_id"], 2, str(tmp_path / "none")).collect() == []


def test_growing_moves_only_the_new_shards_bytes(spark):
    sizes = spark.range(shards.SLOTS).select(F.col("id").alias("virtual_slot"), (F.col("id") % 97 + 1).alias("bytes"))
    before = shards.rebalanced(shards.even_map(spark, 8), sizes, 8)
    after = shards.rebalanced(before, sizes, 9).withColumnRenamed("shard", "later")
    moved = before.join(after, "virtual_slot").where("shard != later").join(sizes, "virtual_slot")
    total, gone = (df.agg(F.sum("bytes")).first()[0] for df in (sizes, moved))
    assert after.count() == shards.SLOTS and total / 9 - 97 <= gone <= 1.05 * total / 9
    loads = [row.total for row in after.join(sizes, "virtual_slot").groupBy("later").agg(F.sum("bytes").alias("total")).collect()]
    assert len(loads) == 9 and max(loads) - min(loads) <= 97


def test_numbering_splits_large_keys(spark):
    rows = spark.range(5000).select((F.col("id") % 3 == 0).alias("hot"), (F.col("id") % 7).alias("value"))
    found = common.numbered(rows, ["hot"], ["value"], "place").collect()
    for key in (True, False):
        places = sorted(row.place for row in found if row.hot == key)
        assert places == list(range(len(places)))


@pytest.mark.parametrize("spread", [3, 10**8])
def test_search_equals_brute_force(spark, spread):
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(40)]) for i in range(0, 400)]
    rows += [(i, rows[0][1]) for i in range(400, 460)] + [(500, None), (501, [1, None]), (502, []), (None, rows[1][1]), (503, [1, 2])]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, vector array<bigint>, score int")
    found = vector_search.top_products(table.where("vec_id % 50 = 0"), table, 5).collect()
    usable = [(i, v) for i, v in rows if i is not None and v and len(v) == 40]
    for query_id in range(0, 451, 50):
        query = dict(usable)[query_id]
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != query_id)[:5]
        own = sorted((row.rank, -row.score, row.vec_id) for row in found if row.query_id == query_id)
        assert own == [(rank + 1, *pair) for rank, pair in enumerate(scores)]
    assert vector_search.top_products(table.limit(0), table, 5).collect() == []
