"""Every job that has reference SQL returns the same rows as DuckDB runs it."""

from __future__ import annotations

import pytest

from quotecast.plans import archive, history, messages
from quotecast.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {}
for module in (history, archive, messages):
    for name in available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    df = JOBS[name](spark, folder)
    cols, duck = duckdb_rows(folder, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    rows = df.collect()
    assert rows, "expected a non-empty result"
    assert_same_rows(rows, duck)
