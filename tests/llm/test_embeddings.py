"""Links between embeddings and their whitening, against plain versions. All vectors are
made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from adscore.llm import vector_links
from adscore.llm.vector_links import linked, near_vectors
from adscore.llm.whitening import bit_sliced_scatter, whitened

SCHEMA = "vec_id long, embedding array<float>, label int"


def clustered(seed: int, groups: int, size: int, noise: float) -> np.ndarray:
    """``groups`` random directions, each with ``size`` vectors near it."""
    make = np.random.default_rng(seed)
    centres = np.repeat(make.normal(size=(groups, 24)), size, axis=0)
    return (centres + noise * make.normal(size=centres.shape)).astype(np.float32)


def plain_links(rows, least=0.93):
    """Compare all pairs: {id: (links, smallest id of the group)}."""
    usable = {i: np.array(v, dtype=float) for i, v, label in rows if v and label is not None
              and all(c is not None and np.isfinite(c) for c in v) and any(v)}
    label = {i: g for i, _, g in rows}
    near = {i: [j for j in usable if i in usable and j != i and label[i] == label[j] and len(usable[i]) == len(usable[j])
                and usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j]) >= least] for i in label}
    out = {}
    for i in label:
        group, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - group
            group |= new
            todo += new
        out[i] = (len(near[i]), min(group))
    return out


ODD = [(900, None, 1), (901, [], 1), (902, [0.0] * 24, 1), (903, [float("nan")] * 24, 1), (904, [None] * 24, 1),
       (905, [float("inf")] * 24, 1), (906, [1.0] * 24, None), (907, [1.0] * 24, 1), (908, [2.0] * 24, 1),
       (909, [1.0] * 12, 1), (910, [1e-30] * 24, 1), (911, [3e37] * 24, 1)]


@pytest.mark.parametrize("block", [4096, 16])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    vectors = clustered(1, 12, 12, 0.28)  # many cosines lie close to the limit
    vectors[7] = vectors[3]
    rows = [(i, [float(c) for c in v], i % 2) for i, v in enumerate(vectors)] + ODD
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == plain_links(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found) and len(found) == len(rows)


def test_bounds_decide_as_double_precision_does():
    vectors = clustered(2, 30, 20, 0.28).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (linked(unit, unit[:77], 0.93) == (unit @ unit[:77].T >= 0.93)).all()


def test_repeated_rows_ids_and_other_columns(spark):
    rows = [(1, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (1, [0.0, 1.0], 1, "y"), (None, [0.0, 1.0], 1, "y"), (None, None, None, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    found = near_vectors(frame.withColumn("copies", frame.node))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (None, 0, None, True)], key=str)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors(empty).count() == 0
    assert whitened(empty).count() == 0


@pytest.mark.parametrize("top", [2, 1000, 2 ** 40])
def test_scatter_from_bits(top):
    x = np.random.default_rng(3).integers(0, top, size=(131, 5))
    exact = x.astype(object)
    assert (bit_sliced_scatter(x) == exact.T @ exact).all()


def test_whitening_equals_a_plain_one(spark):
    vectors = clustered(4, 40, 8, 0.5)
    rows = [(i, [float(c) for c in v], 0) for i, v in enumerate(vectors)]
    skipped = {900, 901, 903, 904, 905, 909, 911}  # the last one is too large for whole numbers
    plain = rows + [r for r in ODD if r[0] not in skipped]
    found = whitened(spark.createDataFrame(rows + ODD, SCHEMA), components=5).toPandas()
    x = np.floor(np.array([v for _, v, _ in plain], dtype=np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(found) == 5 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for k in range(1, 6):
        part = found[found.component == k].set_index("vec_id").loc[[i for i, _, _ in plain]]
        assert [int(v) for v in part.deviation] == deviation.tolist()
        expected = (x - sums / n) @ axes[:, -k] / np.sqrt(variances[-k])
        assert min(abs(part.whitened - expected).max(), abs(part.whitened + expected).max()) < 1e-9
        assert part.explained.iloc[0] == pytest.approx(variances[-k] / variances.sum())


def test_whitening_far_from_zero_is_exact(spark):
    values = [[1e9, 1.0], [1e9 + 5, 2.0], [-3e9, 4.0]]
    found = whitened(spark.createDataFrame([(i, v, 0) for i, v in enumerate(values)], "vec_id long, embedding array<double>, n int"))
    x = [[int(c * 1024) + 100_000 for c in v] for v in values]
    sums = [sum(c) for c in zip(*x)]
    expected = {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r["vec_id"]: int(r["deviation"]) for r in found.collect()} == expected


def test_equal_vectors_have_no_components(spark):
    assert whitened(spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(4)], SCHEMA)).count() == 0
