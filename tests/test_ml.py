"""Properties of the tree models and the seeded permutation."""

import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from cohortspark.plans import ml
from cohortspark.plans.patients import split_hash
from cohortspark.sources.cdm import Cdm


def test_tree_probabilities_constant_within_leaf(spark, sf001):
    rows = ml.decision_tree(spark, sf001).collect()
    by_leaf = {}
    for r in rows:
        assert 0.0 <= r["p_died"] <= 1.0
        by_leaf.setdefault(r["leaf"], set()).add(round(r["p_died"], 12))
    assert all(len(v) == 1 for v in by_leaf.values())


def test_forest_rerun_is_identical(spark, sf001):
    a = sorted(tuple(r) for r in ml.random_forest(spark, sf001).collect())
    b = sorted(tuple(r) for r in ml.random_forest(spark, sf001).collect())
    assert a == b
    assert {r[1] for r in a} == {10, 50, 200}


def test_importance_takes_one_pass_through_the_forest(spark, sf001, monkeypatch):
    passes, transform = [], RandomForestClassificationModel.transform
    monkeypatch.setattr(RandomForestClassificationModel, "transform", lambda *args: passes.append(1) or transform(*args))
    ml.feature_importance(spark, sf001)
    assert len(passes) == 1


def test_importance_sums_to_one(spark, sf001):
    rows = ml.feature_importance(spark, sf001).collect()
    assert sum(r["gini"] for r in rows) == pytest.approx(1.0)
    assert all(r["gini"] >= 0 for r in rows)


def test_permutation_keeps_values(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(200)], "patid long, x double")
    p = ml.permuted(df, "x", 3).collect()
    assert sorted(r["x"] for r in p) == sorted(float(i % 7) for i in range(200))
    assert sorted(r["patid"] for r in p) == list(range(200))
    assert sum(1 for r in p if r["x"] != float(r["patid"] % 7)) > 50


def test_split_depends_only_on_id(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "patid long")
    a = {r[0]: r[1] for r in df.select("patid", split_hash(df.patid)).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("patid", split_hash(df.patid)).collect()}
    assert a == b
    assert a[1] == (1 * 40503 + 12345) % 65536


def test_votes_are_those_of_the_single_trees(spark, odd):
    rows = ml.feature_rows(Cdm(spark, odd))
    model = ml._forest(rows, 7)
    got = ml.tree_votes(model, rows).select("features", "p_died").limit(60).collect()
    assert len({r.p_died for r in got}) > 2
    for r in got:
        assert r.p_died == pytest.approx(sum(t.predict(r.features) for t in model.trees) / 7)


def test_forests_remember_nodes_between_levels(spark, odd):
    assert ml._forest(ml.feature_rows(Cdm(spark, odd)), 2).getCacheNodeIds()


def test_comparison_of_models(spark, odd):
    got = ml.model_comparison(spark, odd).toPandas().pivot(index="model", columns="split", values=["auc", "gap", "n"])
    assert set(got.index) == {"logistic", "tree", "forest"} and got.auc.stack().between(0, 1).all()
    assert (got.auc.train - got.auc.test).to_numpy() == pytest.approx(got.gap.train.to_numpy()) == got.gap.test.to_numpy()
    assert got.auc.train["forest"] > got.auc.train["tree"] >= 0.5
