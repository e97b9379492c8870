"""Tree-based death classifiers: decision tree, random forests, importance and model comparison.

Training is MLlib's distributed tree learner (binned split search on the executors). The train/test
split is a hash of the patient id, so it does not change with partitioning or row order. Split
candidates are binned, so trees are close to, not equal to, exhaustive-search trees.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import glm as G
from cohortspark.operators import ranks as R
from cohortspark.operators.tree import grow_tree, prune_tree
from cohortspark.plans import als
from cohortspark.plans.models import DEATH_TERMS, auc_of, death_rows, model_table
from cohortspark.plans.patients import split_label
from cohortspark.session import checkpoint, stage_folder
from cohortspark.sources.cdm import Cdm

FEATURES = ["age", "male", "htn", "t2dm", "mean_sbp", "bmi", "n_visits"]
SEED = 20240501
FOREST_SIZES = (10, 50, 200)


def feature_rows(cdm: Cdm) -> DataFrame:
    """Complete feature rows with the split label and an assembled feature vector."""
    m = model_table(cdm)
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    m = m.filter(ok).select("patid", F.col("died").cast("double").alias("label"),
                            *[F.col(c).cast("double").alias(c) for c in FEATURES])
    m = m.withColumn("split", split_label(F.col("patid")))
    return checkpoint(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(m))


def _tree(train: DataFrame):
    return DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=5, minInstancesPerNode=20,
                                  impurity="gini", leafCol="leaf", seed=SEED).fit(train)


def _forest(train: DataFrame, n: int):
    # Each row's node in every tree is kept from level to level, so that no level walks all trees from the root again.
    return RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=n, featureSubsetStrategy="3",
                                  bootstrap=True, impurity="gini", maxDepth=12, minInstancesPerNode=1,
                                  seed=SEED, leafCol="leaves", cacheNodeIds=True).fit(train)


def tree_votes(model: RandomForestClassificationModel, rows: DataFrame, out: str = "p_died") -> DataFrame:
    """``rows`` with the share of the forest's trees that vote for class 1. Each row's leaf in every tree comes from the
    forest itself; what a leaf votes for is read from the saved model, whose size the forest's settings bound."""
    path = stage_folder(rows.sparkSession)
    model.write().save(path)
    # Leaves are numbered from left to right, which is the order of their ids.
    leaves = rows.sparkSession.read.parquet(f"{path}/data").filter("nodeData.leftChild < 0").select("treeID", "nodeData.id", "nodeData.prediction")
    by_tree = leaves.groupBy("treeID").agg(F.sort_array(F.collect_list(F.struct("id", "prediction"))).alias("leaves")) \
        .select("treeID", "leaves.prediction").collect()
    votes = np.zeros((len(by_tree), max(len(r.prediction) for r in by_tree)))
    for r in by_tree:
        votes[r.treeID, :len(r.prediction)] = r.prediction

    @F.pandas_udf("double")
    def share(found: pd.Series) -> pd.Series:
        at = np.stack(found).astype(int) if len(found) else np.zeros((0, len(votes)), int)
        return pd.Series(votes[np.arange(len(votes)), at].mean(axis=1))

    return model.transform(rows).withColumn(out, share(vector_to_array("leaves")))


def _p_died(df: DataFrame) -> DataFrame:
    return df.withColumn("p_died", vector_to_array("probability")[1])


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree (depth ≤ 5, ≥ 20 rows per leaf) trained on the training split; leaf and class
    probability per test patient."""
    rows = feature_rows(Cdm(spark, data_dir))
    model = _tree(rows.filter(F.col("split") == "train"))
    pred = _p_died(model.transform(rows.filter(F.col("split") == "test")))
    return pred.select("patid", F.col("leaf").cast("int").alias("leaf"), "p_died")


def tree_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree for death within a year of the ALS diagnosis, as grown (cp 0) and pruned at cp 0.01, one row per node."""
    parts = [als.cohort_demographics(spark, data_dir).select("patid", "age_at_dx"), als.riluzole_exposure(spark, data_dir), als.baseline_bmi(spark, data_dir)]
    rows = als.horizon_mortality(spark, data_dir)
    for part in parts:
        rows = rows.join(part, "patid")
    features = ["riluzole_dur", "riluzole_ind", "age_at_dx", "bmi"]
    tree = grow_tree(rows.dropna(subset=["mort_1yr", *features]), "mort_1yr", features)
    nodes = [(cp, t.node, t.feature, t.threshold, t.n, t.events) for cp in (0.0, 0.01) for t in (prune_tree(tree, cp) if cp else tree)]
    return spark.createDataFrame(nodes, "cp double, node long, feature string, threshold double, n long, n_died long")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests of 10, 50 and 200 Gini trees (bootstrap rows, 3 features per split, fixed seed);
    the share of trees that vote for death, per test patient and forest size."""
    rows = feature_rows(Cdm(spark, data_dir))
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    parts = []
    for n in FOREST_SIZES:
        pred = tree_votes(_forest(train, n), test)
        parts.append(pred.select("patid", F.lit(n).alias("n_trees"), "p_died"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def permuted(df: DataFrame, col: str, seed: int) -> DataFrame:
    """Replace ``col`` by a seeded permutation of its values: rows are numbered in id order and in
    hash order (bucketed prefix sums), and each row takes the value at its hash-order position."""
    base = df.withColumn("_one", F.lit(1)).withColumn("_h", F.xxhash64(F.col("patid"), F.lit(seed)))
    by_id = R.prefix_sums(base.select("patid", "_one"), "patid", ["_one"]).select("patid", F.col("_one_before").alias("_pos"))
    by_hash = R.prefix_sums(base.select("patid", "_h", col, "_one"), "_h", ["_one"]) \
        .select(F.col("_one_before").alias("_pos"), F.col(col).alias("_v"))
    mapping = by_id.join(by_hash, "_pos").select("patid", "_v")
    return df.join(mapping, "patid").drop(col).withColumnRenamed("_v", col)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini importance (normalised to sum 1) and permutation accuracy drop on the test split for each
    feature of the 200-tree forest."""
    rows = feature_rows(Cdm(spark, data_dir))
    train = rows.filter(F.col("split") == "train")
    test = checkpoint(rows.filter(F.col("split") == "test").select("patid", "label", *FEATURES))
    model = _forest(train, 200)
    gini = model.featureImportances.toArray()
    total = float(gini.sum()) or 1.0
    # Every task loads the whole forest, so all versions of the rows go through it in one pass, in as many tasks as there are cores.
    versions = [test, *[permuted(test, f, SEED + i) for i, f in enumerate(FEATURES)]]
    rows = reduce(DataFrame.unionByName, [v.withColumn("version", F.lit(i)) for i, v in enumerate(versions)]) \
        .repartition(spark.sparkContext.defaultParallelism)
    pred = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    right = dict(pred.groupBy("version").agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect())
    out = [(f, float(gini[i] / total), float(right[0] - right[i + 1])) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(out, "feature string, gini double, permutation double")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test AUC of the logistic model (refitted on the training split), the tree and the
    200-tree forest, with the overfitting gap per model."""
    cdm = Cdm(spark, data_dir)
    rows = death_rows(cdm).withColumn("split", split_label(F.col("patid")))
    fit = G.fit_glm(rows, "died", DEATH_TERMS, "binomial", where=F.col("split") == "train")
    logit = auc_of(rows.select("split", "died", fit.linear_predictor().alias("s")), "died", "s", ["split"]) \
        .withColumn("model", F.lit("logistic"))
    feats = feature_rows(cdm)
    train = feats.filter(F.col("split") == "train")
    parts = [logit]
    for name, model in (("tree", _tree(train)), ("forest", _forest(train, 200))):
        pred = _p_died(model.transform(feats)).select("split", F.col("label").cast("int").alias("died"),
                                                       F.col("p_died").alias("s"))
        parts.append(auc_of(pred, "died", "s", ["split"]).withColumn("model", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.persist(StorageLevel.DISK_ONLY)
    gaps = out.groupBy("model").agg((F.max(F.when(F.col("split") == "train", F.col("auc")))
                                     - F.max(F.when(F.col("split") == "test", F.col("auc")))).alias("gap"))
    return out.join(gaps, "model").select("model", "split", "n", "auc", "gap")

