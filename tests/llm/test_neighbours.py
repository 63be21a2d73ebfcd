"""Near vectors of two models in one table, over several blocks, against comparing all pairs."""

import numpy as np
import pytest

from lendscope.llm import neighbours


def linked_plainly(x, least=0.9):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    root = np.arange(len(x))
    for _ in x:
        root = np.array([root[row].min() for row in near])
    return near.sum(1) - 1, root


@pytest.mark.parametrize("block", [30, 10_000])
def test_each_length_is_compared_in_full(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    rng = np.random.default_rng(6)
    rows, want = [], {}
    for first, dims in ((0, 24), (1000, 3), (2000, 1)):
        base = rng.normal(size=(40, dims))
        x = np.concatenate([base, base + rng.normal(scale=0.2, size=base.shape), base[:9]])
        links, roots = linked_plainly(x)
        rows += [(first + i, v.tolist(), "a", 0) for i, v in enumerate(x)]
        want |= {first + i: (n, first + r) for i, (n, r) in enumerate(zip(links, roots))}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id string, node int").repartition(3)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_vectors(df).collect()} == want
