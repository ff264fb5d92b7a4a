"""The Merkle tree against a plain restatement that hashes node by node."""

import hashlib
import zlib

import pytest

from cubeworks.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at int, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root of a list of digests, and each one's siblings, level by level."""
    nodes, members = list(leaves), [[i] for i in range(len(leaves))]
    ways = [[] for _ in leaves]
    while len(nodes) > 1:
        grown, joined = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for k in range(len(run)):
                for i in members[at + k]:
                    ways[i].append((run[:k], run[k + 1:]))
            grown.append(digest(*run))
            joined.append(sum(members[at:at + 8], []))
        nodes, members = grown, joined
    return nodes[0], ways


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], leaf(row, row[1]), row))
    names = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[name] = tree([r[1] for r in groups[name]])
    root, upper = tree([trees[name][0] for name in names])
    found = []
    for name, above in zip(names, upper, strict=True):
        for (doc_id, own, row), way in zip(groups[name], trees[name][1], strict=True):
            way = way + above
            text, lowered = row[1], zlib.crc32(str(doc_id).encode()) % 3 == 0 and doc_id is not None
            if lowered and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(row, text)
            for left, right in way:
                node = digest(*left, node, *right)
            proof = digest(*[d for left, right in way for d in left + right])
            found.append((doc_id, own, trees[name][0], root, proof, node, node == root))
    return sorted(found, key=str)


def found(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, merkle.document_manifest(spark, str(folder)).collect()), key=str)


def test_tree_of_several_levels_and_odd_rows(spark, tmp_path):
    rows = [(i, f"Text {i}" if i % 7 else "no capitals", "en", None, i, 1, "x") for i in range(1200)]
    rows += [(i, "Été" * (i % 40), "fr", "s", None, 1, "x") for i in range(5000, 5065)]
    rows += [(9001, None, None, "s", 0, 1, "x"), (9002, "", "é", "s", 0, 1, "x")]
    rows += [(7, "Twice", "de", "s", 5, 1, "x")] * 2 + [(None, "No id", "de", "s", 5, 1, "x")]
    result = found(spark, tmp_path, rows)
    assert result == expected(rows)
    assert {row[-1] for row in result} == {True, False}


@pytest.mark.parametrize("langs", [1, 9, 70])
def test_roots_of_many_groups(spark, tmp_path, langs):
    rows = [(i, "A", f"l{i % langs}", "s", 1, 1, "x") for i in range(langs + 1)]
    assert found(spark, tmp_path, rows) == expected(rows)


def test_one_row_and_no_row(spark, tmp_path):
    row = (3, "Alone", "en", "s", 5, 1, "x")
    (result,) = found(spark, tmp_path / "one", [row])
    assert result[1] == result[2] == result[3] and result[4] == digest("")
    assert found(spark, tmp_path / "none", []) == []
