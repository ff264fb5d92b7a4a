"""Each job equals its plain SQL restatement over the raw tables (DuckDB)."""

import os

import pytest

from cubeworks.plans import (charts, exports, maintenance, metadata, service, site_cubes,
                             uploads_queries)
from cubeworks.plans.reference_sql import BY_QUERY
from oracle import compare, duck

MODULES = [uploads_queries, metadata, charts, exports, maintenance, service, site_cubes]
# Stream queries run from feeds built outside the library; they are compared there.
STREAMED = {"stream_merge_aggregates", "stream_upload_ledger", "stream_dedup_deltas",
            "stream_upload_completeness", "stream_upload_to_catalog"}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(set(BY_QUERY) - STREAMED))
def test_matches_sql(spark, store, name):
    base, con = store
    extra, missing = compare(job(name)(spark, base), con, BY_QUERY[name])
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
