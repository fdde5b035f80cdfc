"""Each query that SQL can state is compared with its reference SQL, run by
DuckDB over the same tables, as multisets of rows."""

import os

import pytest

from compare import diff, duck
from litscreen import catalog

NAMES = sorted(catalog.REFERENCE_SQL)


@pytest.fixture(scope="module")
def small_db(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, small_db, name):
    result = getattr(catalog, name)(spark, sf_small)
    assert diff(result, small_db, catalog.REFERENCE_SQL[name]) is None


ODD_NAMES = ["page_audit", "corrupt_records", "batch_inventory", "late_pages", "to_papers", "invalid_keys",
             "screen_citations", "apply_removals", "key_health", "duplicate_keys", "query_validation",
             "search_any", "new_or_modified", "last_run", "lookback_window", "journal_summary",
             "label_conflicts", "link_duplicate_papers", "repair_ids"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_odd_rows_match_reference_sql(spark, sf_small, name):
    odd = os.path.join(os.path.dirname(sf_small), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables beside the scale folders")
    result = getattr(catalog, name)(spark, odd)
    assert diff(result, duck(odd), catalog.REFERENCE_SQL[name]) is None
