"""Storage connectors and cube building on small inputs the tests write themselves."""

import io
import os
import zipfile

from pyspark.sql import types as T

from cubeworks import SENTINEL
from cubeworks.operators import routing
from cubeworks.operators.cube import build_cube
from cubeworks.sinks.tables import write_nested_json
from cubeworks.sources import storage


def test_list_objects_gives_routable_keys(spark, scratch):
    key = "site_upload/st/pk/s1/001/st__pk.cube.parquet"
    os.makedirs(os.path.join(scratch, os.path.dirname(key)))
    with open(os.path.join(scratch, key), "wb") as fh:
        fh.write(b"x" * 7)
    listed = storage.list_objects(spark, scratch).collect()
    assert [(r.path, r.size_bytes) for r in listed] == [(key, 7)]
    routed = routing.route_objects(storage.list_objects(spark, scratch)).first()
    assert (routed.study, routed.package, routed.site, routed.version, routed.kind) == (
        "st", "pk", "s1", "001", "cube")


def test_unpack_zips(spark, scratch):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        archive.writestr("manifest.toml", 'study_prefix = "st"\n')
        archive.writestr("st__pk.cube.parquet", b"\x00\x01")
    with open(os.path.join(scratch, "upload.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    # Deliberately corrupted zip, made up for the test.
    with open(os.path.join(scratch, "broken.zip"), "wb") as fh:
        fh.write(b"not a zip")
    rows = storage.read_zips(spark, scratch).collect()
    good = sorted((os.path.basename(r.zip_path), r.member, r.content) for r in rows if r.error is None)
    assert good == [("upload.zip", "manifest.toml", b'study_prefix = "st"\n'),
                    ("upload.zip", "st__pk.cube.parquet", b"\x00\x01")]
    assert [os.path.basename(r.zip_path) for r in rows if r.error is not None] == ["broken.zip"]


def test_nested_json_round_trip(spark, scratch):
    rows = [("s1", "st", "pk", "001", 3), ("s1", "st", "pk", "002", None), ("s2", "st", "qq", "001", 5)]
    df = spark.createDataFrame(rows, "site string, study string, package string, version string, n long")
    write_nested_json(df, f"{scratch}/docs", "site", ["study", "package", "version"], ["n"])
    back = storage.read_nested_json(spark, f"{scratch}/docs", "site", ["study", "package", "version"],
                                    T.StructType([T.StructField("n", T.LongType())]))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_build_cube_levels_sentinel_and_suppression(spark):
    rows = [("f", "A"), ("f", None), ("m", "A"), ("f", "A")]
    df = spark.createDataFrame(rows, "gender string, race string")
    cube = {(r.gender, r.race): r.cnt for r in build_cube(df, ["gender", "race"]).collect()}
    assert cube[(None, None)] == 4
    assert cube[("f", None)] == 3 and cube[(None, SENTINEL)] == 1 and cube[("f", "A")] == 2
    assert len(cube) == 1 + 2 + 2 + 3
    suppressed = build_cube(df, ["gender", "race"], min_cell=2).collect()
    assert all(r.cnt >= 2 for r in suppressed)
    sets = build_cube(df, ["gender", "race"], grouping_sets=[["gender"], []]).collect()
    assert {(r.gender, r.race) for r in sets} == {("f", None), ("m", None), (None, None)}


def test_read_texts_then_decode(spark, scratch):
    from pyspark.sql import functions as F

    from cubeworks.sources.manifests import decode
    os.makedirs(os.path.join(scratch, "m"))
    with open(os.path.join(scratch, "m", "manifest.toml"), "w") as fh:
        fh.write('study_prefix = "st"\n\n[stages]\nnightly = [{type = "build", tables = ["st__a"]}]\n')
    texts = storage.read_texts(spark, os.path.join(scratch, "m"))
    decoded = decode(texts.select(F.lit(1).cast("long").alias("file_id"), F.col("text").alias("toml"))).first()
    assert decoded.parse_ok and decoded.study_prefix == "st"
    assert decoded.stages[0].tables[0].name == "st__a"


def test_path_helpers(spark):
    from pyspark.sql import functions as F

    from cubeworks.functions import paths
    df = spark.createDataFrame([("core__count_dx.annotated_cube.parquet", "7"),
                                ("manifest.toml", "1000"), ("x.y.z", "42")], "m string, v string")
    got = df.select(paths.member_package(F.col("m")).alias("p"),
                    paths.pad_version(F.col("v")).alias("v")).collect()
    assert [(r.p, r.v) for r in got] == [("count_dx", "007"), ("manifest", "1000"), ("x", "042")]
