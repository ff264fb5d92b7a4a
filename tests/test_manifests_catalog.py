"""Manifest decoding, ownership and catalog helpers on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from cubeworks.operators import catalog as catalog_ops
from cubeworks.operators import manifests as manifest_ops
from cubeworks.sources.manifests import decode, decode_manifest

# Made-up manifest text for the tests.
GOOD = """
study_prefix = "demo"
description = "Démo study"
study_owner = "site_b"

[stages]
nightly = [{type = "build", tables = [{name = "demo__t1", description = "T one"}, "demo__t2"]}]
adhoc = [{type = "build", tables = [{name = "demo__t1", description = "again"}]}]

[[data_dictionary]]
name = "gender"
display = "Gender"
description = "first"

[[data_dictionary]]
name = "gender"
display = "Ignored"
description = "second"
type = "string"
"""


def test_decode_manifest_fields():
    d = decode_manifest(1, GOOD)
    assert d["parse_ok"] and d["study_prefix"] == "demo" and d["study_owner"] == "site_b"
    stages = {s["stage"]: s["tables"] for s in d["stages"]}
    assert [t["name"] for t in stages["nightly"]] == ["demo__t1", "demo__t2"]
    assert [t["inline"] for t in stages["nightly"]] == [True, False]
    assert [e["name"] for e in d["data_dictionary"]] == ["gender", "gender"]


def test_decode_bad_toml():
    d = decode_manifest(2, "study_prefix = [unclosed")
    assert d["parse_ok"] is False and d["stages"] is None


def test_summary_and_ownership(spark):
    files = spark.createDataFrame(
        [(1, GOOD), (2, "not = [valid"), (3, GOOD.replace('study_owner = "site_b"\n', "")),
         (4, 'description = "no prefix"')], "file_id long, toml string")
    decoded = decode(files)
    ident = spark.createDataFrame(
        [(1, "u1", "demo", "site_a", "001"), (2, "u2", "demo", "site_a", "001"),
         (3, "u3", "demo", "site_b", "001"), (4, "u4", "demo", "site_c", "001")],
        "file_id long, upload_id string, study string, site string, version string")
    decoded = decoded.join(ident, "file_id")
    summary = {r.file_id: r for r in manifest_ops.manifest_summary(decoded).collect()}
    assert summary[1].stage_names == ["adhoc", "nightly"]
    assert summary[1].table_names == ["demo__t1", "demo__t2"]
    assert summary[1].dict_names == ["gender", "gender"]
    assert summary[2].parse_ok is False and summary[2].table_names is None
    t0 = dt.datetime(2025, 1, 1)
    batches = spark.createDataFrame(
        [("u1", t0), ("u2", t0 - dt.timedelta(days=1)), ("u3", t0 + dt.timedelta(days=1)),
         ("u4", t0 - dt.timedelta(days=2))], "upload_id string, uploaded_at timestamp")
    resolved = manifest_ops.resolve_manifests(decoded, batches).collect()
    assert len(resolved) == 1
    row = resolved[0]
    # file 2 does not parse and file 4 has no prefix, so site_a (file 1) uploaded first.
    assert (row.owner_site, row.current_file_id, row.n_refused) == ("site_a", 1, 1)


def test_latest_versions(spark):
    versions = spark.createDataFrame(
        [("s", "p", v) for v in ["099", "100", "1000", "2", "abc", "0999"]] + [("s", "q", "x1")],
        "study string, package string, version string")
    got = {r.package: r.version
           for r in catalog_ops.latest_numeric_version(versions, ["study", "package"]).collect()}
    assert got == {"p": "1000", "q": None}
    ties = spark.createDataFrame([("s", "p", "1"), ("s", "p", "001")], "study string, package string, version string")
    assert catalog_ops.latest_numeric_version(ties, ["study", "package"]).first().version == "001"
    studies = spark.createDataFrame([("a", "099"), ("a", "100"), ("b", "beta"), ("b", "alpha")],
                                    "study string, version string")
    got = {r.study: r.version for r in catalog_ops.latest_study_version(studies).collect()}
    assert got == {"a": "100", "b": "beta"}


def test_owner_display(spark):
    current = spark.createDataFrame([("s", "1", "site_a"), ("s", "2", "site_z"), ("s", "3", None)],
                                    "study string, version string, study_owner string")
    directory = spark.createDataFrame(
        [("b_login", "site_a", "Site A"), ("a_login", "site_a", None), ("c_login", "site_a", "Other")],
        "login string, path string, display string")
    got = {r.version: (r.owner, r.owner_display)
           for r in catalog_ops.owner_display(current, directory).collect()}
    assert got == {"1": ("site_a", "Site A"), "2": ("site_z", "site_z"), "3": (None, None)}


def test_enrich_dictionary_first_entry_wins(spark):
    decoded = decode(spark.createDataFrame([(1, GOOD)], "file_id long, toml string")) \
        .withColumn("study", F.lit("demo")).withColumn("version", F.lit("001"))
    tables = spark.createDataFrame([("demo", "001", "demo__t1")],
                                   "study string, version string, table_name string")
    profiles = spark.createDataFrame(
        [("demo__t1__001", "gender", "string", 3), ("demo__t1__001", "age", "integer", 9)],
        "table_id string, column string, type string, distinct_values_count long")
    got = {r.column: (r.type, r.display, r.description)
           for r in catalog_ops.enrich_dictionary(tables, decoded, profiles).collect()}
    assert got == {"gender": ("string", "Gender", "first"), "age": ("integer", None, None)}


def test_ledger_documents_round_trip(spark, small_dir):
    import json

    from cubeworks.plans import metadata
    docs = metadata.ledger_documents(spark, small_dir).collect()
    rebuilt = set()
    for row in docs:
        for study, packages in json.loads(row.doc).items():
            for package, versions in packages.items():
                for version, fields in versions.items():
                    rebuilt.add((row.site, study, package, version,
                                 tuple(fields.get(f) is not None for f in metadata.ledger.LEDGER_FIELDS)))
    folded = {(r.site, r.study, r.package, r.version,
               tuple(r[f] is not None for f in metadata.ledger.LEDGER_FIELDS))
              for r in metadata.fold_upload_ledger(spark, small_dir).collect()}
    assert rebuilt == folded


def test_period_updates_only_changed_keys(spark, small_dir, scratch):
    from cubeworks.plans import metadata
    first = metadata.refresh_study_periods(spark, small_dir, store=f"{scratch}/a")
    assert spark.read.parquet(f"{scratch}/a/period_updates").count() == first.count()
    again = metadata.refresh_study_periods(spark, small_dir, store=f"{scratch}/b",
                                           previous=f"{scratch}/a/periods")
    assert again.count() == first.count()
    assert spark.read.parquet(f"{scratch}/b/period_updates").count() == 0


def test_dropped_tables_are_served_no_more(spark, small_dir, scratch):
    from cubeworks.plans import maintenance, served
    from cubeworks.plans.uploads import published_store
    published = published_store(spark, small_dir)
    store = served.fork(spark, published, "test")
    left = maintenance.drop_aggregates(spark, small_dir, store=store)

    def rows(where):
        return sum(served.served_aggregate(spark, where, kind)
                   .where("study = 'resp_watch' and version = '099'").count() for kind in served.FAMILY_NAMES)

    assert rows(published) > 0 and rows(store) == 0
    assert left.where("site is null and study = 'resp_watch' and version = '099'").isEmpty()
    rest = maintenance.retract_periods(spark, small_dir, store=f"{scratch}/p")
    assert rest.count() == spark.read.parquet(f"{scratch}/p/periods").count()


def test_decoded_manifests_match_direct_parse(spark, small_dir):
    import tomllib

    from cubeworks.plans import metadata
    from cubeworks.sources.tables import read_table
    texts = {r.file_id: r.toml for r in read_table(spark, small_dir, "manifest_files").collect()}
    for row in metadata.decode_manifests(spark, small_dir).collect():
        try:
            doc = tomllib.loads(texts[row.file_id])
        except tomllib.TOMLDecodeError:
            assert row.parse_ok is False
            continue
        assert row.parse_ok and row.study_prefix == doc.get("study_prefix")
        stages = doc.get("stages", {})
        assert row.stage_names == sorted(stages)
        names = set()
        for actions in stages.values():
            for action in actions:
                for t in action.get("tables", []):
                    names.add(t if isinstance(t, str) else t["name"])
        assert row.table_names == sorted(names)
        assert row.dict_names == [e["name"] for e in doc.get("data_dictionary", [])]
