"""Vector groups against exact cosines."""

from __future__ import annotations

import numpy as np

from matchlab.llm.vectors import near_vector_groups


def test_groups_match_exact_cosines(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] + rng.normal(size=16) * 0.15).tolist(), k % 2) for k in range(400)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    np.fill_diagonal(linked, False)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_vector_groups(table, shard_rows=100).collect()}
    found = np.array([got[k]["n_links"] for k in range(400)])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.98 * linked.sum()
    root = np.arange(400)
    for _ in range(10):
        root = np.array([min(root[k], *root[linked[k]], 400) for k in range(400)])
    assert np.mean([got[k]["component_id"] == root[k] for k in range(400)]) > 0.98
    assert all(got[k[0]]["n_links"] == 0 and got[k[0]]["kept"] for k in odd)


def test_pairs_beside_a_large_group_are_all_found(spark):
    """Made-up vectors: 1300 near copies of one and 850 pairs, all of one label."""
    rng = np.random.default_rng(1)
    first = rng.normal(size=(850, 64))
    group = rng.normal(size=64) + rng.normal(size=(1300, 64)) * 0.1
    unit = np.concatenate([group, first, first + rng.normal(size=first.shape) * 0.1])
    unit = unit[rng.permutation(len(unit))]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(k, v, 1) for k, v in enumerate(unit.tolist())], "vec_id long, embedding array<double>, label int")
    for shard_rows in (4096, 1000):
        got = near_vector_groups(table, shard_rows=shard_rows).toPandas().sort_values("vec_id")
        assert (got["n_links"].to_numpy() == linked.sum(1)).all()
        assert (got["component_id"].to_numpy() == np.minimum(linked.argmax(1), np.arange(len(unit)))).all()
