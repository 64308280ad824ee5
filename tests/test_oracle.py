"""Every query that has a DuckDB statement of its result matches it, on the
regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from farelens.plans import feeds, ingest, markets, models, profiles, quotes, reports, streams, trips
from farelens.plans.inputs import CURATED_QUOTES_SQL
from tests.compare import assert_same_rows, duckdb_frame


def _pairs():
    pairs = []
    for module in (quotes, reports, profiles, models, ingest, feeds, streams, trips, markets):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if callable(getattr(module, query, None)):
                    pairs.append(pytest.param(getattr(module, query), getattr(module, name), id=query))
    pairs.append(pytest.param(quotes.enrich_quotes, CURATED_QUOTES_SQL, id="enrich_quotes"))
    pairs.append(pytest.param(quotes.drop_unused_columns, quotes.KEPT_COLUMNS_SQL, id="drop_unused_columns"))
    pairs.append(pytest.param(ingest.ingest_quotes_to_parquet, CURATED_QUOTES_SQL, id="ingest_quotes_to_parquet"))
    return pairs


PAIRS = _pairs()


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_duckdb(spark, medium_dir, query, sql):
    assert_same_rows(query(spark, medium_dir), duckdb_frame(medium_dir, sql))


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duckdb_frame(odd_dir, sql))


def test_pairs_cover_the_reports():
    ids = {p.id for p in PAIRS}
    for name in ("leg_summary", "airline_monthly_summary", "equipment_summary", "fare_profile", "streaming_leg_summary"):
        assert name in ids
