"""Dropped CSV lines: the Spark parser against a plain-Python one, and the
durable load against reruns and interrupted loads."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelens.plans import feeds
from farelens.schema import RAW_SCHEMA, SEGMENT_SCALAR_COLUMNS
from farelens.sources import feed_lines
from farelens.sources.feed_store import FeedStore

TYPES = [f.dataType.simpleString() for f in RAW_SCHEMA.fields]
NAMES = [f.name for f in RAW_SCHEMA.fields]


def py_split(text: str) -> list[str]:
    fields, cur, quoted = [], "", False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def py_parse(value: str, kind: str, segment: bool):
    if value == "":
        return None
    if kind == "string":
        return value
    if kind == "date":
        text = value[:10] if segment else value
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if kind == "boolean":
        return {"true": True, "false": False}.get(value.lower())
    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?\d+", value):
            return None
        v = int(value)
        limit = 2**31 if kind == "int" else 2**63
        return v if -limit <= v < limit else None
    if kind == "float":
        return float(value) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", value) else None
    raise AssertionError(kind)


def py_classify(rows):
    """{(file, line): kind} by the written rules, line by line."""
    headers = {}
    for fn, ln, line in rows:
        if ln == 1:
            headers[fn] = line[:-1] if line.endswith("\r") else line
    kinds = {}
    for fn, ln, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if ln == 1:
            kind = "file_header"
        elif re.fullmatch(r"\s*", text):
            kind = "blank"
        elif text == headers.get(fn):
            kind = "header"
        else:
            fields = py_split(text)
            if len(fields) != 27:
                kind = "field_count"
            else:
                ok = all(
                    f == "" or TYPES[i] == "string" or NAMES[i] in SEGMENT_SCALAR_COLUMNS or py_parse(f, TYPES[i], False) is not None
                    for i, f in enumerate(fields)
                )
                kind = "good" if ok else "bad_value"
        kinds[(fn, ln)] = kind
    return kinds


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_kinds_match_python(spark, scale):
    from tests.conftest import data_root

    path = os.path.join(data_root(), scale, "quote_feed_lines.parquet")
    rows = [tuple(r.values()) for r in pq.read_table(path).to_pylist()]
    want = py_classify(rows)
    got = {(r[0], r[1]): r[2] for r in feed_lines.classify_lines(spark.read.parquet(path)).select("fileName", "lineNumber", "kind").collect()}
    assert got == want


def test_scan_values_match_python(spark, medium_dir):
    path = os.path.join(medium_dir, "quote_feed_lines.parquet")
    rows = [tuple(r.values()) for r in pq.read_table(path).to_pylist()]
    scanned = {(r[0], r[1]): r for r in feed_lines.scan_lines(spark.read.parquet(path)).collect()}
    count = 0
    for fn, ln, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if ln == 1 or text == "":
            assert (fn, ln) not in scanned
            continue
        fields = py_split(text) + [""] * 27
        want = [py_parse(fields[i], TYPES[i], NAMES[i] in SEGMENT_SCALAR_COLUMNS) for i in range(27)]
        got = list(scanned[(fn, ln)])[2:]
        for name, a, b in zip(NAMES, got, want):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-6), (fn, ln, name)
            else:
                assert a == b, (fn, ln, name, a, b)
        count += 1
    assert count == len(scanned)


def test_odd_split_cases(spark):
    # Made-up lines covering quoting corner cases.
    lines = ['a,"b,c",d', '"x""y",', ',,', '"open,quote', 'a"b,c"d,e']
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = [r[0] for r in df.select(feed_lines.split_fields(F.col("t"))).collect()]
    assert got == [py_split(t) for t in lines]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "fileName string, lineNumber int, line string")


def test_load_once_and_ledger(spark, medium_dir):
    lines = spark.read.parquet(os.path.join(medium_dir, "quote_feed_lines.parquet"))
    store = FeedStore(spark, tempfile.mkdtemp(prefix="feed-store-"))
    assert store.load(lines) is not None
    first = store.quotes().count()
    assert store.load(lines) is None
    assert store.quotes().count() == first
    ledger = store.ledger().collect()
    for r in ledger:
        assert r["goodRows"] + r["badLines"] + r["blankLines"] + 1 == r["totalLines"]
    assert sum(r["goodRows"] for r in ledger) == first
    assert sum(r["badLines"] for r in ledger) == store.quarantine().count()
    keys = store.quotes().select("fileName", "lineNumber")
    assert keys.distinct().count() == first


def test_interrupted_load_is_invisible_and_redone(spark):
    header = ",".join(NAMES)
    good = "L1,2023-03-06,2023-03-10,AAA,BBB,X,PT1H5M,0,False,False,True,10.0,12.5,3,100,,,,,,,Air,AI,Jet,,,coach"
    rows = [("landing/quotes/2023-03-07/a.csv", 1, header), ("landing/quotes/2023-03-07/a.csv", 2, good)]
    store = FeedStore(spark, tempfile.mkdtemp(prefix="feed-store-"))
    # A load that wrote its rows but stopped before its ledger commit.
    classified = feed_lines.classify_lines(_lines(spark, rows))
    feed_lines.good_quotes(classified).withColumn("loadId", F.lit("stopped")).write.partitionBy("year", "month").parquet(store.quotes_path)
    assert store.quotes().count() == 0
    store.load(_lines(spark, rows))
    got = store.quotes().collect()
    assert len(got) == 1 and got[0]["duration"] == 65 and got[0]["totalFare"] == 12.5
    assert store.ledger().first()["dropDay"] == dt.date(2023, 3, 7)


def test_stream_by_drop_day_equals_one_pass(spark, medium_dir):
    from farelens.streaming.feeds import start_feed_stream

    landing = tempfile.mkdtemp(prefix="landing-")
    source = os.path.join(medium_dir, "quote_feed_lines.parquet")
    table = pq.read_table(source)
    names = sorted(set(table.column("fileName").to_pylist()))
    # Two landing files, each holding whole drop files.
    for i, part in enumerate((names[: len(names) // 2], names[len(names) // 2 :])):
        mask = [n in part for n in table.column("fileName").to_pylist()]
        pq.write_table(table.filter(mask), os.path.join(landing, f"lines-{i}.parquet"))
    streamed = FeedStore(spark, tempfile.mkdtemp(prefix="feed-stream-"))
    start_feed_stream(spark, landing, streamed, max_files_per_trigger=1).awaitTermination()
    start_feed_stream(spark, landing, streamed, max_files_per_trigger=1).awaitTermination()
    once = FeedStore(spark, tempfile.mkdtemp(prefix="feed-once-"))
    once.load(spark.read.parquet(source))
    assert streamed.quotes().exceptAll(once.quotes()).count() == 0
    assert once.quotes().exceptAll(streamed.quotes()).count() == 0
    assert sorted(streamed.ledger().collect()) == sorted(once.ledger().collect())
    assert streamed.ledger().count() == len(names)


def test_quarantine_query_lists_every_bad_line(spark, medium_dir):
    path = os.path.join(medium_dir, "quote_feed_lines.parquet")
    rows = [tuple(r.values()) for r in pq.read_table(path).to_pylist()]
    kinds = py_classify(rows)
    want = sorted((fn, ln, line, kinds[(fn, ln)]) for fn, ln, line in rows if kinds[(fn, ln)] in feed_lines.REASONS)
    got = sorted(tuple(r) for r in feeds.feed_line_quarantine(spark, medium_dir).collect())
    assert got == want


def test_long_fields_and_white_space_lines(spark):
    # Made-up lines: a field of a million characters, bare and quoted, and a line of blanks.
    long = "x" * 1_000_000
    lines = [("f", 1, "header"), ("f", 2, f'a,{long},"{long},"'), ("f", 3, "  "), ("f", 4, ""), ("f", 5, "\r")]
    df = spark.createDataFrame(lines, "fileName string, lineNumber int, line string")
    fields = df.where("lineNumber = 2").select(feed_lines.split_fields(F.col("line"))).first()[0]
    assert fields == ["a", long, long + ","]
    assert sorted(r.lineNumber for r in feed_lines.scan_lines(df).collect()) == [2, 3]


def test_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    from farelens.plans import feeds, streams

    for name in ("quote_events", "quote_feed_lines"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (streams.streaming_quote_ingest, feeds.incremental_feed_ingest):
        whole, parts = query(spark, small_dir).collect(), query(spark, str(tmp_path)).collect()
        assert whole and sorted(map(str, whole)) == sorted(map(str, parts))


def test_redelivered_files_leave_the_stored_quotes(spark, tmp_path):
    # Made-up drop files: two redelivered ones, one that differs in a single line, and one without quotes.
    header, quote = ",".join(NAMES), ",".join({"legId": "L1", "searchDate": "2023-04-01", "flightDate": "2023-04-09"}.get(n, "") for n in NAMES)
    contents = {
        "landing/quotes/2023-04-03/quotes-b.csv": [header, quote, quote],
        "landing/quotes/2023-04-02/quotes-z.csv": [header, quote, quote],
        "landing/quotes/2023-04-03/quotes-a.csv": [header, quote, quote],
        "landing/quotes/2023-04-05/quotes-c.csv": [header, quote, quote.replace("L1", "L2")],
        "landing/quotes/2023-04-05/quotes-d.csv": [header],
        "landing/quotes/2023-04-06/quotes-d.csv": [header],
    }
    rows = [(name, i, line) for name, lines in contents.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "fileName string, lineNumber int, line string").write.parquet(str(tmp_path / "quote_feed_lines.parquet"))
    expected = [
        ("landing/quotes/2023-04-03/quotes-a.csv", "landing/quotes/2023-04-02/quotes-z.csv", 2),
        ("landing/quotes/2023-04-03/quotes-b.csv", "landing/quotes/2023-04-02/quotes-z.csv", 2),
        ("landing/quotes/2023-04-06/quotes-d.csv", "landing/quotes/2023-04-05/quotes-d.csv", 0),
    ]
    for _ in range(2):
        assert sorted(map(tuple, feeds.redelivered_file_cleanup(spark, str(tmp_path)).collect())) == expected
        left = feeds._store(spark, "redelivered_file_cleanup", str(tmp_path)).quotes()
        assert sorted(row.fileName[-14:] for row in left.collect()) == ["2/quotes-z.csv"] * 2 + ["5/quotes-c.csv"] * 2


def test_redelivered_files_match_whole_file_comparison(spark, medium_dir):
    lines = spark.read.parquet(os.path.join(medium_dir, "quote_feed_lines.parquet"))
    files = {}
    for row in sorted(lines.collect(), key=lambda row: (row.fileName, row.lineNumber)):
        files.setdefault(row.fileName, []).append((row.lineNumber, row.line))
    originals = {}
    for name in sorted(files):  # names start with the drop day
        originals.setdefault(tuple(files[name]), name)
    expected = {name: originals[tuple(text)] for name, text in files.items() if originals[tuple(text)] != name}
    found = feed_lines.redelivered_files(lines).collect()
    assert expected and {row.fileName: row.originalFile for row in found} == expected and len(found) == len(expected)
