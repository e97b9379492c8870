"""Embedding links and groups against a comparison of all pairs."""

import numpy as np
import pytest

from cohortspark.llm import embeddings
from cohortspark.llm.components import components


@pytest.fixture(params=[None, 8])
def cell_rows(request, monkeypatch):
    if request.param:  # so small that a few hundred vectors need many cells
        monkeypatch.setattr(embeddings, "CELL_ROWS", request.param)


def test_links_match_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 6))
    v = centres[rng.integers(0, 40, 300)] + rng.normal(size=(300, 6)) * rng.choice([0, .05, .2, 1], 300)[:, None]
    rows = [(i, x, int(i % 2)) for i, x in enumerate((v * rng.uniform(.1, 9, 300)[:, None]).tolist())]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], 0), (1001, rows[0][1], 0), (1002, rows[0][1], None), (1003, None, 0), (1004, [], 0), (1005, [0.0] * 6, 0),
             (1006, [float("nan")] * 6, 0), (1007, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (1008, rows[0][1][:5], 0), (1009, [float("inf")] * 6, 0)]
    got = embeddings.near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    good = [r[1] is not None and r[2] is not None and len(r[1]) == 6 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) for r in rows]
    u = np.array([np.array(r[1]) / np.linalg.norm(r[1]) if g else [0] * 6 for r, g in zip(rows, good)], float)
    linked = (u @ u.T >= 0.98) & (np.array([r[2] or 0 for r in rows])[:, None] == [r[2] or 0 for r in rows])
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([min([label[i], *label[linked[i]]]) for i in range(len(rows))])
    want = sorted((rows[i][0], int(linked[i].sum()), rows[label[i]][0], rows[i][0] == rows[label[i]][0]) for i in range(len(rows)))
    assert sorted(map(tuple, got)) == want
    assert linked.sum() > 200


def test_a_large_near_group_is_compared_in_bounded_blocks(spark, monkeypatch):
    whole = embeddings.cell_links

    def bounded(v, *more):
        assert len(v) <= 160, "one task holds too much of the group"
        return whole(v, *more)

    monkeypatch.setattr(embeddings, "CELL_ROWS", 100)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 50, raising=False)
    monkeypatch.setattr(embeddings, "cell_links", bounded)
    v = 1 + np.random.default_rng(3).normal(size=(400, 6)) * .01
    rows = spark.createDataFrame([(i, x, 0) for i, x in enumerate(v.tolist())], "vec_id long, embedding array<double>, label int")
    assert {tuple(r) for r in embeddings.near_embeddings(rows).collect()} == {(i, 399, 0, i == 0) for i in range(400)}


def test_cells_are_used_only_where_vectors_cluster():
    rng, reach = np.random.default_rng(4), np.sqrt(2 - 2 * 0.98)
    scattered = embeddings.unit_rows(rng.normal(size=(256, 768)))
    clustered = embeddings.unit_rows(rng.normal(size=(16, 768))[rng.integers(0, 16, 256)] + rng.normal(size=(256, 768)) * .01)
    assert embeddings.visited_share(scattered, reach) > embeddings.WORTHWHILE_SHARE > embeddings.visited_share(clustered, reach)


def test_empty_table(spark):
    assert embeddings.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    ring = [(300 + i, 300 + (i + 1) % 9) for i in range(9)]
    links = spark.createDataFrame(chain + star + ring + [(5, 5)], "x long, y long")
    got = dict(components(links).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {i: 300 for i in range(300, 309)}
