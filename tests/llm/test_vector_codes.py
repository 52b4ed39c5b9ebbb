"""Vector codes against a plain computation of the same codebooks."""

import random

import numpy as np

from churnwise.llm import vector_codes
from churnwise.llm.vector_codes import compress_vectors, nearest_entries


def plain(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    numbers = np.floor(np.array([vectors[k] for k in sorted(vectors)], np.float64) * 4096).astype(np.int64)
    numbers = numbers.reshape(len(vectors), parts, -1)
    books = numbers[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((numbers[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]):
            own = numbers[nearest[:, part] == entry, part]
            if len(own) and not last:
                books[part, entry] = own.sum(axis=0) // len(own)
    codes = ["".join(f"{c:02x}" for c in row) for row in nearest]
    return dict(zip(sorted(vectors), zip(codes, apart.min(axis=2).sum(axis=1).tolist(), strict=True), strict=True)), books


def test_trie_walk_equals_all_distances(monkeypatch):
    monkeypatch.setattr(vector_codes, "NODES", 7)
    draw = np.random.default_rng(4)
    for dimensions in (1, 3):
        parts = np.unique(draw.integers(-3, 4, (200, dimensions)), axis=0)
        entries = draw.integers(-3, 4, (5, dimensions))
        apart = ((parts[:, None] - entries) ** 2).sum(axis=2)
        nearest, distance = nearest_entries(parts, entries)
        assert (nearest == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes_equal_plain_computation(spark):
    draw = random.Random(6)
    vectors = {i: [draw.gauss(0, 0.3) for _ in range(16)] for i in range(300)}
    vectors |= {i: vectors[3] for i in range(300, 450)}  # one vector holds a third of all rows
    vectors = {k: np.array(v, np.float32).tolist() for k, v in vectors.items()}
    odd = [None, [], [None] * 16, [float("nan")] * 16, [0.1] * 15 + [float("inf")], [1.0] * 8]
    rows = [(k, v, k % 3, "x") for k, v in vectors.items()] + [(1_000 + i, v, None, "x") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, code string").repartition(5)
    codes, books = compress_vectors(frame)
    expected, expected_books = plain(vectors, 8, 16, 6)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert (books == expected_books).all()


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5, -0.5]), (2, [0.25, 0.0])], "vec_id bigint, embedding array<double>")
    codes, _ = compress_vectors(frame, parts=2)
    assert sorted(map(tuple, codes.collect())) == [(1, "0000", 0), (2, "0101", 0)]
    assert compress_vectors(frame.limit(0))[0].collect() == []
