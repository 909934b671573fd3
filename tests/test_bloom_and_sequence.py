"""The Bloom filter of keys and the bucketed neighbour search, against brute force."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.oracle import data_dir
from tidemark.operators.bloom import build_filter, might_contain, sizing, surely_absent
from tidemark.operators.sequence import exclusive_max, with_previous, with_running_max
from tidemark.plans.backup_reports import backup_missing_rows, backup_missing_rows_approx


def test_bloom_filter_has_no_false_negatives_and_a_bounded_false_positive_rate():
    present, absent = np.arange(0, 200_000, 3), np.arange(1, 200_000, 3)
    m, k = sizing(len(present), 0.01)
    words = build_filter(present, m, k)
    assert might_contain(words, present, m, k).all()
    assert might_contain(words, absent, m, k).mean() < 0.02


def test_keys_surely_absent_are_found_in_every_bucket(spark):
    asked, held = spark.range(0, 50_000), spark.range(0, 50_000, 2)
    for buckets in (1, 7):
        found = {r.id for r in surely_absent(asked, held, "id", 0.001, buckets).collect()}
        assert found <= set(range(1, 50_000, 2))
        assert len(found) >= 25_000 * 0.99


def test_approximate_missing_rows_are_a_subset_of_the_exact_ones(spark):
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        exact = backup_missing_rows(spark, root)
        approx = backup_missing_rows_approx(spark, root)
        n_exact, n_approx = exact.count(), approx.count()
        assert approx.exceptAll(exact).count() == 0
        assert n_approx >= n_exact * 0.99


def test_previous_key_and_running_max_across_buckets(spark):
    rng = np.random.default_rng(5)
    keys = np.unique(np.concatenate([rng.integers(0, 1 << 40, 3000), rng.integers(0, 1 << 18, 3000)]))
    values = rng.integers(-1000, 1000, len(keys))
    df = spark.createDataFrame(pd.DataFrame({"k": keys, "v": values}))
    got = with_running_max(with_previous(df, "k", ("v",)), "k", F.col("v"), "top").toPandas().sort_values("k")
    want_prev = np.concatenate([[np.nan], keys[:-1]])
    assert np.array_equal(got["prev_k"].to_numpy(dtype=float), want_prev.astype(float), equal_nan=True)
    assert np.array_equal(got["top"].to_numpy(), np.maximum.accumulate(values))


def test_more_keys_are_dealt_out_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.operators.sequence.ROWS_PER_TASK", 10)
    keys = spark.range(0, 1_000_000, 1000)
    linked = exclusive_max(keys, "id", F.col("id"), "before")
    assert linked.rdd.getNumPartitions() == 100
    assert all(r.before == (r.id - 1000 if r.id else None) for r in linked.collect())
