"""Vector compression held against plain Python over small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(vectors: dict, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by the definition, with Python's own integers."""
    ints = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(ints.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in ints.items()}
    books = [[list(cut[i][p]) for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, v: min(range(len(books[p])), key=lambda e: (far(v, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for v in cut.values():
                own.setdefault(nearest(p, v[p]), []).append(v[p])
            for e, members in own.items():
                books[p][e] = [sum(x) // len(members) for x in zip(*members)]
    codes = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return codes, {i: sum(far(cut[i][p], books[p][e]) for p, e in enumerate(c)) for i, c in codes.items()}, books


def test_codes_match_plain_python(spark):
    from colshare.llm.vector_codes import compress_vectors, restore_vector

    rng = random.Random(5)
    vectors = {i: [float(np.float32(rng.choice([-0.5, 0.25, rng.gauss(0, 0.3)]))) for _ in range(12)] for i in range(300)}
    vectors[7] = vectors[3]  # equal entries: the lower index wins
    vectors[250] = [9000.0] * 12  # needs wide numbers
    odd = [(900, None, 1, ""), (901, [], 1, ""), (902, [float("nan")] * 12, 1, ""), (903, [None] + [0.0] * 11, 1, ""), (904, [float("-inf")] * 12, 1, "")]
    rows = [(i, v, None if i % 9 == 0 else i % 3, "own") for i, v in vectors.items()]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    coded, books = compress_vectors(df, parts=4, entries=16)
    codes, errors, want = plain(vectors, 4, 16, 2)
    got = {r["row"]["vec_id"]: r for r in coded.collect()}
    assert books.tolist() == want and set(got) == set(vectors)
    assert all((list(r["code"]), r["error"], r["row"]["code"]) == (codes[i], errors[i], "own") for i, r in got.items())
    assert restore_vector(got[5]["code"], books).tolist() == [x / 256 for p, e in enumerate(codes[5]) for x in want[p][e]]


def test_few_repeated_and_no_vectors(spark):
    from colshare.llm.vector_codes import compress_vectors

    rows = [(1, [0.5, -0.5], None, ""), (1, [0.5, -0.5], None, ""), (None, [0.25, 0.0], 2, "")]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=64)
    assert books.shape == (2, 3, 1) and sorted(r["code"] for r in coded.collect()) == [b"\0\0", b"\0\0", b"\2\2"]
    none, books = compress_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert none.isEmpty() and none.columns == coded.columns and books.shape[1] == 0


def test_vectors_that_have_no_equal_parts_are_refused(spark):
    from colshare.llm.vector_codes import compress_vectors

    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 3, 1, "")], SCHEMA), parts=2)


def test_query_covers_the_embeddings(spark, sf0001):
    from colshare.llm.queries import compressed_vectors

    rows = {r["vec_id"]: r for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    codes, errors, _ = plain({i: r["embedding"] for i, r in rows.items()}, 16, 64, 2)
    by_label = {}
    for i, e in errors.items():
        by_label[rows[i]["label"]] = by_label.get(rows[i]["label"], 0) + e
    got = compressed_vectors(spark, sf0001).collect()
    assert {(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in got} == {
        (i, "".join(f"{c:02x}" for c in codes[i]), errors[i], by_label[rows[i]["label"]]) for i in rows}
