"""Merkle manifests against trees built in plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from caseflow.llm.merkle import COLUMNS, verified, write_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place string, id string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(leaves: list[str], arity: int) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings from the bottom to the top."""
    nodes, held, beside = leaves, [[k] for k in range(len(leaves))], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [range(k, min(k + arity, len(nodes))) for k in range(0, len(nodes), arity)]
        for run in runs:
            for k in run:
                for below in held[k]:
                    beside[below] += "".join(nodes[j] for j in run if j != k)
        nodes, held = [sha(*[nodes[k] for k in run]) for run in runs], [sum([held[k] for k in run], []) for run in runs]
    return nodes[0], beside


def by_hand(rows: list[tuple], arity: int) -> dict:
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {n: sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for n in names}
    trees = {n: tree([leaf(r) for r in group], arity) for n, group in groups.items()}
    root, above = tree([trees[n][0] for n in names], arity)
    return {leaf(r): (trees[n][0], root, sha(beside + over)) for n, over in zip(names, above)
            for r, beside in zip(groups[n], trees[n][1])}


def made_up_rows() -> list[tuple]:
    rows = [(k, "hot" if k % 3 else f"s{k % 4}", "en", k, f"text {k}\nand more") for k in range(130)]
    rows += [(900, None, None, None, None), (901, "", "de", 0, ""), (902, "é", "fr", 1, "ß" * 3000), (903, "z", None, 1, "x"),
             (None, "hot", "en", 3, "no id"), (7, "hot", "en", 7, "an id twice")]
    return [(*r, "clash", "clash", "clash") for r in rows]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_equals_plain_python(spark, scratch, arity):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = write_manifest(docs, f"{scratch}/m", arity=arity)
    changed = [(*r[:4], "changed", *r[5:]) if r[0] in (5, 902) else r for r in rows if r[0] != 6]
    got = verified(manifest, spark.createDataFrame(changed, SCHEMA)).collect()
    want = by_hand(rows, arity)
    assert len(got) == len(rows)
    assert {r["leaf"]: (r["subroot"], r["root"], r["proof_sha256"]) for r in got} == want
    for r in got:
        assert r["verified"] == (r["doc_id"] not in (5, 6, 902)) == (r["folded_root"] == r["root"])
        assert (r["folded_root"] is None) == (r["doc_id"] == 6)


def test_one_row_is_its_own_root(spark, scratch):
    docs = spark.createDataFrame([made_up_rows()[0]], SCHEMA)
    (row,) = verified(write_manifest(docs, f"{scratch}/m"), docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof_sha256"] == sha("")


def test_repeated_rows_are_leaves_each(spark, scratch):
    docs = spark.createDataFrame([made_up_rows()[1]] * 4, SCHEMA)
    got = verified(write_manifest(docs, f"{scratch}/m"), docs).collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert got[0]["root"] == tree([leaf(made_up_rows()[1])] * 4, 3)[0]


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    manifest = write_manifest(none, f"{scratch}/m")
    assert manifest.root is None and manifest.columns == COLUMNS
    assert verified(manifest, none).collect() == []
