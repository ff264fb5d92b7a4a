"""Updates change what they mention in a stored document, and nothing else."""

import datetime as dt

from cubeworks.plans.documents import update_documents
from cubeworks.sources.tables import SCHEMAS

T1, T2 = dt.datetime(2025, 1, 1, 0, 0, 0, 123456), dt.datetime(2025, 1, 2)


def test_documents_keep_what_updates_do_not_mention(spark, scratch):
    path = f"{scratch}/documents"

    def apply(*updates):
        rows = [(seq, T1, site, study, "p", "099", field, value) for seq, site, study, field, value in updates]
        found = update_documents(spark, path, spark.createDataFrame(rows, SCHEMAS["ledger_deltas"]))
        return {(r.site, r.study, r.field): r.value for r in found.collect()}

    first = apply((1, "007", "a", "last_upload", T1), (2, "007", "a", "odd name", None), (3, "x", "a", "deleted", T1))
    assert first == {("007", "a", "last_upload"): T1, ("007", "a", "odd name"): None, ("x", "a", "deleted"): T1}
    second = [(9, "007", "a", "last_upload", None), (8, "007", "a", "odd name", T2), (7, "007", "a", "odd name", T1),
              (6, "007", "b", "last_upload", T2), (5, "new", "a", "last_error", T2)]
    wanted = first | {("007", "a", "odd name"): T2, ("007", "b", "last_upload"): T2, ("new", "a", "last_error"): T2}
    assert apply(*second) == wanted
    assert apply(*second) == wanted
    assert apply() == wanted
