"""Codes of vectors against Lloyd's rounds written out. All vectors are made up."""

import math

import numpy as np
import pytest

from meterline.llm import vector_codes
from meterline.llm.cover_trees import CoverTrees


def _nearest(part, book):
    distances = [sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in book]
    return distances.index(min(distances)), min(distances)


def _plain_codes(rows, parts, entries, rounds):
    """The codes, errors and codebooks of ``(vec_id, vector)`` rows."""
    rows = [(i, [math.floor(256 * x) for x in vector]) for i, vector in rows]
    width = len(rows[0][1]) // parts
    cut = [(i, [vector[p * width : p * width + width] for p in range(parts)]) for i, vector in rows]
    books = [[vector[p] for _, vector in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, vector in cut:
                members.setdefault(_nearest(vector[p], book)[0], []).append(vector[p])
            for entry, own in members.items():
                book[entry] = [sum(values) // len(own) for values in zip(*own, strict=True)]
    found = {i: [_nearest(vector[p], books[p]) for p in range(parts)] for i, vector in cut}
    return {i: (bytes(e for e, _ in own), sum(d for _, d in own)) for i, own in found.items()}, books


@pytest.mark.parametrize("kind", ["spread", "clusters", "few values", "all equal", "one far away"])
def test_trees_find_the_nearest_entry_of_every_point(kind):
    chance = np.random.default_rng(1)
    points = {
        "spread": lambda: chance.normal(0, 40, (3, 700, 4)), "clusters": lambda: chance.integers(0, 9, (3, 700, 1)) * 100 + chance.normal(0, 3, (3, 700, 4)),
        "few values": lambda: chance.integers(0, 3, (3, 700, 4)), "all equal": lambda: np.full((3, 700, 4), 7),
        "one far away": lambda: np.where(np.arange(700)[:, None] == 5, 1e8, chance.normal(0, 40, (3, 700, 4))),
    }[kind]().astype(np.int64)
    trees = CoverTrees.build(points)
    books = points[:, :20]
    codes, errors = trees.codes(books)
    squared = ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3)
    assert (codes == squared.argmin(axis=2).T).all() and (errors == squared.min(axis=2).sum(axis=0)).all()
    sums = trees.entry_sums(books)
    for p in range(3):
        for entry in range(20):
            own = points[p][codes[:, p] == entry]
            assert sums[p, entry].tolist() == [*own.sum(axis=0).tolist(), len(own)]
    below = [(trees.points[trees.first[i] : trees.last[i]] - trees.points[trees.first[i]]) for i in range(len(trees.first))]
    assert all(np.sqrt((apart**2).sum(axis=1)).max() <= r + 1e-9 for apart, r in zip(below, trees.radius, strict=True))


@pytest.mark.parametrize("count", [300, 5])
def test_codes_match_plain_rounds(spark, count):
    chance = np.random.default_rng(4)
    rows = [(int(i), (chance.integers(0, 4, 8) / 4 + chance.normal(0, 0.05, 8)).tolist()) for i in chance.permutation(count)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = vector_codes.encode_vectors(frame, parts=4, entries=7, rounds=2)
    expected, books = _plain_codes(rows, 4, 7, 2)
    assert found.codebooks.tolist() == books
    assert {row.vec_id: (bytes(row.code), row.error) for row in found.codes.collect()} == expected


def test_codes_of_odd_rows(spark):
    good = [(1, [0.5, 0.25], "a", "x"), (2, [0.0, -0.001], None, "x"), (2, [0.0, -0.001], None, "x"), (None, [3.0, 3.0], "a", None)]
    bad = [(0, None, "a", "x"), (0, [float("nan"), 1.0], "a", "x"), (0, [None, 1.0], "a", "x"), (0, [float("-inf"), 1.0], "a", "x"), (0, [], "a", "x"), (0, [1.0], "a", "x"), (0, [1e30, 1.0], "a", "x")]
    frame = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, label string, code string")  # one column clashes
    found = vector_codes.encode_vectors(frame, parts=2, entries=2, rounds=0, label_column="label")
    assert found.codebooks.tolist() == [[[128], [0]], [[64], [-1]]]
    rows = sorted(((row.vec_id or 0, row.label, bytes(row.code), row.error) for row in found.codes.collect()), key=str)
    assert rows == [(0, "a", b"\0\0", 640**2 + 704**2), (1, "a", b"\0\0", 0), (2, None, b"\1\1", 0), (2, None, b"\1\1", 0)]
    nothing = vector_codes.encode_vectors(frame.limit(0))
    assert nothing.codes.count() == 0 and nothing.codebooks.size == 0


def test_errors_are_summed_by_label(spark, data_root):
    found = vector_codes.run_vector_codes(spark, f"{data_root}/odd").collect()
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").where("embedding is not null").collect()
    rows = [(row.vec_id, row.embedding) for row in table]
    expected, _ = _plain_codes(rows, 16, 64, 2)
    label = {row.vec_id: row.label for row in table}
    totals = {}
    for vec_id, (_, error) in expected.items():
        totals[label[vec_id]] = totals.get(label[vec_id], 0) + error
    assert len(found) == len(rows) and len({row.codebooks_sha256 for row in found}) == 1
    for row in found:
        code, error = expected[row.vec_id]
        assert (row.code, row.error, row.label_error) == (code.hex(), error, totals[label[row.vec_id]])
