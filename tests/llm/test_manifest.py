"""Merkle proofs held against a tree built in plain Python; all rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings in order."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, n in zip(proofs, at):
            run = n // fanout * fanout
            proof += level[run:n] + level[n + 1:run + fanout]
        at = [n // fanout for n in at]
        level = [H(*level[i:i + fanout]) for i in range(0, len(level), fanout)]
    return level[0], proofs


def check(got, groups: dict, fanout: int):
    """``groups`` has the digests of each group in order."""
    from colshare.llm.manifest import fold

    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree(groups[g], fanout) for g in order}
    root, tops = tree([subtrees[g][0] for g in order], fanout)
    want = {(leaf, subtrees[g][0], root, "".join(proof + top)) for g, top in zip(order, tops) for leaf, proof in zip(groups[g], subtrees[g][1])}
    rows = got.withColumn("folded", fold(F.col("leaf"), F.col("before"), F.col("after"))).collect()
    assert all(r["folded"] == root for r in rows) and len(rows) == sum(map(len, groups.values()))
    assert {(r["leaf"], r["subroot"], r["root"], "".join(b + a for b, a in zip(r["before"], r["after"]))) for r in rows} == want


@pytest.mark.parametrize(("fanout", "height"), [(2, 1), (3, 1), (2, 2), (8, 4)])
def test_proofs_match_a_plain_tree(spark, fanout, height):
    from colshare.llm.manifest import prove_rows

    sizes = {None: 5, "": 1, "a": 67, "é": 2, "z": 16, "ä": 28}
    groups = {g: [H(str(g), str(i)) for i in range(n)] for g, n in sizes.items()}
    rows = [(i, g, leaf, {"k": "v"}) for g, leaves in groups.items() for i, leaf in enumerate(leaves)]
    df = spark.createDataFrame(rows, "root long, lang string, node string, part map<string,string>").repartition(5)
    check(prove_rows(df, "lang", "root", "node", fanout, height), groups, fanout)


def test_repeated_and_missing_keys_and_no_rows(spark):
    from colshare.llm.manifest import prove_rows

    keys = [(None, "b"), (None, "a"), (1, "c"), (1, "c"), (1, "a")]
    df = spark.createDataFrame([(k, "en", H(x)) for k, x in keys], "key long, lang string, leaf string")
    check(prove_rows(df, "lang", "key", "leaf", 2, 1), {"en": sorted([H("a"), H("b")]) + sorted([H("c"), H("c"), H("a")])}, 2)
    assert prove_rows(df.where("false"), "lang", "key", "leaf").isEmpty()


def test_records_are_digested_by_size_and_value(spark):
    from colshare.llm.manifest import record_digest

    got = spark.createDataFrame([(1, "é\n", None), (None, "", 2.0)], "a long, b string, c double").select(record_digest(["a", "b", "c"]).alias("d")).collect()
    assert [r["d"] for r in got] == [H("1:1", "3:é\n", "-"), H("-", "0:", "3:2.0")]


def test_tampered_documents_fail(spark, sf0001):
    import zlib

    from colshare.llm.queries import dataset_manifest

    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    got = dataset_manifest(spark, sf0001).collect()
    assert len(got) == len(texts) and len({r["root"] for r in got}) == 1
    for r in got:
        same = not any("A" <= c <= "Z" for c in texts[r["doc_id"]])
        assert r["verified"] == (same or zlib.crc32(str(r["doc_id"]).encode()) % 3 != 0)
