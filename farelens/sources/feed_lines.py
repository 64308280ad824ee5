"""Dropped CSV quote files, one row per text line (fileName, lineNumber, line).

Parsing happens in native column expressions, line by line, so the work
spreads over all tasks with no shuffle; only the header comparison joins
each line to its file's first line.

Rules: one trailing carriage return is dropped; lines that are then empty or
white space are blank; line 1 of a file is its header. Fields split at
commas outside double quotes; a quoted field loses its quotes and "" inside
it reads as ". Fields bind by position to the fixed 27-column schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.curation import curate
from farelens.operators.parallel import broadcast_if_small, spread
from farelens.schema import RAW_SCHEMA, SEGMENT_SCALAR_COLUMNS

# One field after a comma: unquoted characters, or quoted runs (an
# unclosed quote runs to the end of the line). Possessive, so that matching a
# long field takes no stack.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'

DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"

# Most file headers (about 1 KB each) joined to lines by broadcast.
MAX_BROADCAST_HEADERS = 20_000

# Reasons a line is set aside, in the order they are tested.
REASONS = ("header", "field_count", "bad_value")


def strip_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(text: Column) -> Column:
    return text.rlike(r"\A\s*\z")


def split_fields(text: Column) -> Column:
    """array<string> of the unquoted fields of one CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def _parse(field: Column, dtype: T.DataType, segment: bool) -> Column:
    """A field's typed value, or null when it is empty or does not parse."""
    value = F.when(field != "", field)
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.DateType):
        text = F.substring(value, 1, 10) if segment else value
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(value)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(dtype))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(dtype))
    raise TypeError(f"no parser for {dtype}")


def typed_columns(fields: Column) -> list[Column]:
    """The 27 raw columns from a field array: missing fields are null,
    extra fields are ignored."""
    cols = []
    for i, f in enumerate(RAW_SCHEMA.fields):
        field = F.get(fields, i)
        cols.append(_parse(field, f.dataType, f.name in SEGMENT_SCALAR_COLUMNS).cast(f.dataType).alias(f.name))
    return cols


def values_parse(fields: Column) -> Column:
    """True when every non-empty checked field parses for its type (the six
    per-segment number and date columns are not checked)."""
    ok = F.lit(True)
    for i, f in enumerate(RAW_SCHEMA.fields):
        if f.name in SEGMENT_SCALAR_COLUMNS or isinstance(f.dataType, T.StringType):
            continue
        field = F.get(fields, i)
        ok = ok & ((field == "") | _parse(field, f.dataType, False).isNotNull())
    return ok


def _kind(fields: Column, text: Column, header: Column, line_number: Column) -> Column:
    return (
        F.when(line_number == 1, F.lit("file_header"))
        .when(is_blank(text), F.lit("blank"))
        .when(text == header, F.lit("header"))
        .when(F.size(fields) != len(RAW_SCHEMA.fields), F.lit("field_count"))
        .when(~values_parse(fields), F.lit("bad_value"))
        .otherwise(F.lit("good"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its fields and kind: 'file_header' (line 1), 'blank',
    'good', or one of the quarantine reasons."""
    text = strip_carriage_return(F.col("line"))
    prepared = spread(lines).select("fileName", "lineNumber", "line", text.alias("text"))
    headers = lines.where(F.col("lineNumber") == 1).select("fileName", strip_carriage_return(F.col("line")).alias("headerText"))
    # One header row per file: broadcast when the count shows few files,
    # otherwise a shuffled join that adaptive execution splits for a hot file.
    joined = prepared.join(broadcast_if_small(headers, MAX_BROADCAST_HEADERS), "fileName", "left")
    # Bind the split fields once (a one-element array mapped by a lambda), so
    # a filter on the kind that Catalyst moves below this projection does
    # not repeat the split for every field it tests.
    parsed = F.transform(
        F.array(split_fields(F.col("text"))),
        lambda f: F.struct(
            f.alias("fields"), _kind(f, F.col("text"), F.col("headerText"), F.col("lineNumber")).alias("kind")
        ),
    )[0]
    return joined.select("fileName", "lineNumber", "line", parsed.alias("parsed")).select(
        "fileName", "lineNumber", "line", "parsed.fields", "parsed.kind"
    )


def scan_lines(lines: DataFrame) -> DataFrame:
    """Lenient scan: every line after line 1 that isn't empty (a repeated header
    or white space too) as fileName, lineNumber and the 27 typed raw columns."""
    text = strip_carriage_return(F.col("line"))
    kept = spread(lines).where((F.col("lineNumber") != 1) & (text != ""))
    fields = split_fields(text)
    return kept.select("fileName", "lineNumber", fields.alias("fields")).select(
        "fileName", "lineNumber", *typed_columns(F.col("fields"))
    )


def good_quotes(classified: DataFrame) -> DataFrame:
    """Good lines as fileName, lineNumber and the 19 curated columns."""
    good = classified.where(F.col("kind") == "good")
    raw = good.select("fileName", "lineNumber", *typed_columns(F.col("fields")))
    return curate(raw, extra=("fileName", "lineNumber"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Bad lines as fileName, lineNumber, line (unchanged) and reason."""
    bad = classified.where(F.col("kind").isin(*REASONS))
    return bad.select("fileName", "lineNumber", "line", F.col("kind").alias("reason"))


def drop_day(file_name: Column) -> Column:
    """The drop date in a 'landing/quotes/<day>/...' path."""
    return F.try_to_date(F.regexp_extract(file_name, r"landing/quotes/([^/]+)/", 1), "yyyy-MM-dd")


def file_ledger(classified: DataFrame) -> DataFrame:
    """Per file: dropDay, totalLines, goodRows, badLines, blankLines."""
    kind = F.col("kind")
    return classified.groupBy("fileName").agg(
        F.count(F.lit(1)).alias("totalLines"),
        F.count_if(kind == "good").alias("goodRows"),
        F.count_if(kind.isin(*REASONS)).alias("badLines"),
        F.count_if(kind == "blank").alias("blankLines"),
    ).select("fileName", drop_day(F.col("fileName")).alias("dropDay"), "totalLines", "goodRows", "badLines", "blankLines")


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines under the same numbers as another file,
    with that `originalFile`: the one of the earliest drop day, then the first
    by name.

    Files are told apart by their number of lines and two sums of 64-bit line
    hashes, so that no file is gathered in one task.
    """
    hashes = F.xxhash64("lineNumber", "line"), F.xxhash64("line", "lineNumber", F.lit("second"))
    files = lines.groupBy("fileName").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(h.cast("decimal(20,0)")).alias(f"hash{i}") for i, h in enumerate(hashes)]
    )
    content = ["lines", "hash0", "hash1"]
    day = drop_day(F.col("fileName"))
    originals = files.groupBy(*content).agg(F.min(F.struct(day.isNull().alias("undated"), day.alias("day"), "fileName")).alias("first"))
    named = originals.select(*content, F.col("first.fileName").alias("originalFile"))
    return files.join(named, content).where("fileName != originalFile").select("fileName", "originalFile")
