"""Decoding of study manifests (TOML) on the executors.

Spark has no TOML reader, so each partition of manifest texts is decoded with the
standard library's ``tomllib`` inside ``mapInPandas``; everything after decoding is
ordinary DataFrame work.
"""

from __future__ import annotations

import sys
import tomllib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

S = T.StringType()
TABLE_ENTRY = T.StructType([
    T.StructField("name", S), T.StructField("description", S),
    T.StructField("inline", T.BooleanType()),
])
STAGE = T.StructType([
    T.StructField("stage", S), T.StructField("tables", T.ArrayType(TABLE_ENTRY)),
])
DICT_ENTRY = T.StructType([
    T.StructField("name", S), T.StructField("display", S), T.StructField("description", S),
    T.StructField("type", S),
])
DECODED = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("study_prefix", S),
    T.StructField("description", S),
    T.StructField("study_owner", S),
    T.StructField("stages", T.ArrayType(STAGE)),
    T.StructField("data_dictionary", T.ArrayType(DICT_ENTRY)),
    T.StructField("parse_ok", T.BooleanType()),
])


def _text(value) -> str | None:
    if value is None or isinstance(value, (dict, list)):
        return None
    return str(value)


def _table_entries(node) -> list[dict]:
    """Table entries of one stage: bare strings or inline tables with a name."""
    out: list[dict] = []
    items = node if isinstance(node, list) else [node]
    for item in items:
        if isinstance(item, str):
            out.append({"name": item, "description": None, "inline": False})
        elif isinstance(item, dict):
            if "tables" in item:
                out.extend(_table_entries(item["tables"]))
            elif "name" in item:
                out.append({"name": _text(item.get("name")),
                            "description": _text(item.get("description")),
                            "inline": True})
    return out


def decode_manifest(file_id: int, text: str | None) -> dict:
    try:
        doc = tomllib.loads(text or "")
    except (tomllib.TOMLDecodeError, TypeError, ValueError):
        return {"file_id": file_id, "study_prefix": None, "description": None,
                "study_owner": None, "stages": None, "data_dictionary": None,
                "parse_ok": False}
    stages_node = doc.get("stages")
    stages = []
    if isinstance(stages_node, dict):
        for name, node in stages_node.items():
            stages.append({"stage": str(name), "tables": _table_entries(node)})
    entries = []
    dictionary = doc.get("data_dictionary")
    for entry in dictionary if isinstance(dictionary, list) else []:
        if isinstance(entry, dict):
            entries.append({k: _text(entry.get(k))
                            for k in ("name", "display", "description", "type")})
    return {"file_id": file_id, "study_prefix": _text(doc.get("study_prefix")),
            "description": _text(doc.get("description")),
            "study_owner": _text(doc.get("study_owner")),
            "stages": stages, "data_dictionary": entries, "parse_ok": True}


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [decode_manifest(int(f), t) for f, t in zip(pdf["file_id"], pdf["toml"])]
        yield pd.DataFrame(rows, columns=[f.name for f in DECODED.fields])


def decode(manifest_files: DataFrame) -> DataFrame:
    """``file_id, toml`` rows to decoded manifests, one row each."""
    return manifest_files.select("file_id", "toml").mapInPandas(_decode_batches, DECODED)


# Ship this module's functions to executors by value, so workers need no installed copy
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
