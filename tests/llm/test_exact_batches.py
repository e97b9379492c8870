"""Exact deduplication over several batches, and which texts it compares."""

import random

import pytest
from pyspark.sql import functions as F

from cohortspark.llm import exact

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.substring(exact.sha256(text), 1, 1)])
def test_later_batches_find_copies_of_earlier_ones(spark, tmp_path, digest):
    """Also under a digest of one character, where unequal texts of different batches collide."""
    rng = random.Random(5)
    seen, stays = [], {}
    for batch in range(3):
        rows = [(100 * batch + i, rng.choice([None, "", *(f"text {k}" for k in range(40))])) for i in range(30)]
        path = str(tmp_path / f"batch{batch}")
        spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(path)
        got = exact.exact_duplicates(spark.read.parquet(path), digest=digest, from_files=True, state=str(tmp_path / "state")).collect()
        seen += [t or "" for _, t in rows]
        new = {}
        for i, t in rows:
            new[t or ""] = i  # ids rise, so the last is the largest
        stays = new | stays
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == \
            {(i, stays[t or ""], seen.count(t or ""), stays[t or ""] == i) for i, t in rows}
    again = exact.drop_exact_duplicates(spark.read.parquet(path), from_files=True, state=str(tmp_path / "other"))
    assert sorted(r.doc_id for r in again.collect()) == sorted(new.values())


def test_a_batch_given_again_keeps_the_same_rows(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], SCHEMA).write.parquet(str(tmp_path / "docs"))
    docs, state = spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / "state")
    for _ in range(2):
        assert sorted(r.doc_id for r in exact.drop_exact_duplicates(docs, from_files=True, state=state).collect()) == [2, 3]


def test_an_empty_batch_changes_nothing(spark, tmp_path):
    state = str(tmp_path / "state")
    for name, rows in (("none", []), ("one", [(1, "a")]), ("nothing", []), ("two", [(2, "a"), (3, None)])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / name))
        got = exact.drop_exact_duplicates(spark.read.parquet(str(tmp_path / name)), from_files=True, state=state).collect()
        assert [r.doc_id for r in got] == {"one": [1], "two": [3]}.get(name, [])


def test_a_state_needs_documents_in_files(spark, tmp_path):
    with pytest.raises(ValueError):
        exact.exact_duplicates(spark.createDataFrame([(1, "a")], SCHEMA), state=str(tmp_path / "state"))


def test_texts_without_copies_are_not_compared(spark):
    rows = spark.range(20_000).withColumn("digest", F.sha2(F.col("id").cast("string"), 256))
    wanted = rows.filter("id % 100 = 0").select("digest")
    left = {r.id for r in exact.possibly_in(rows, F.col("digest"), wanted, F.col("digest")).collect()}
    assert left >= set(range(0, 20_000, 100)) and len(left) < 210
