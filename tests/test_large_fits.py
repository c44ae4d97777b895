"""Tests for the large-dataset training path, checked on small tables against Spark ML and brute force."""

import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import col, explode, lit, sequence, when

from larder.ml import forest, gini, packing, training
from larder.ml.classifiers import decision_tree, random_forest, scoring_forest
from larder.ml.prediction import get_blocks, truncate_forest, predict
from larder.ml.training import TrainingSet
from larder.operators.labels import labeled_demand
from larder.plans.scoring import save_and_verify
from larder.schemas import CATEGORICAL_FEATURES
from larder.sources.tables import read_star, read_table
from tests.comparison import assert_same_table


@pytest.fixture(scope="module")
def train(spark, learnable_dir) -> TrainingSet:
    return TrainingSet.of_all(
        labeled_demand(*read_star(spark, learnable_dir)), standardize=False
    )


def treat_as_large(monkeypatch) -> None:
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(forest, "fits_broadcast", lambda n_rows, n_bytes: False)


def test_forest_on_large_dataset_trains_without_feature_vectors(train, monkeypatch):
    large_df = train.rows.drop("ticket").withColumn(
        "id", explode(sequence(lit(0), lit(120_000 // train.n_rows)))
    )
    monkeypatch.setattr(
        JavaEstimator,
        "_fit",
        lambda *_: pytest.fail("The rows were fitted as vectors."),
    )
    model = TrainingSet.of_all(large_df).fit(scoring_forest())
    (block,) = get_blocks(model)
    assert (block.getNumTrees, block.getMaxDepth()) == (100, 10)
    result = predict(model, train.rows).toPandas()
    assert (result.prediction == result.waste_label).mean() > 0.9


def test_forest_is_independent_of_partitioning(train, monkeypatch):
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    broadcast_model = train.fit(random_forest(7, 5, 2, smaller_sizes=[5]))
    treat_as_large(monkeypatch)
    monkeypatch.setattr(packing, "_ROWS_PER_TASK", train.n_rows // 11)
    monkeypatch.setattr(gini, "_MAX_LOOKUP_SIZE", 0)
    partitioned_model = TrainingSet(train.rows.repartition(3), standardize=False).fit(
        random_forest(5, 5, 2)
    )
    assert_same_table(
        predict(truncate_forest(broadcast_model, 5), train.rows),
        predict(partitioned_model, train.rows),
    )


def test_reloaded_forest_produces_identical_scores(
    spark, train, learnable_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    model = train.fit(random_forest(20, 6, 5, smaller_sizes=[8]))
    scores = save_and_verify(
        model, str(tmp_path), read_table(spark, learnable_dir, "score_requests")
    ).toPandas()
    assert scores.p_high.between(0, 1).all() and scores.p_high.nunique() > 20
    assert scores.p_high.equals(scores.p_reloaded)


def test_trees_fit_with_single_class_and_all_null_categoricals(train, monkeypatch):
    treat_as_large(monkeypatch)
    null_categoricals = {
        name: when(lit(False), col(name)) for name in CATEGORICAL_FEATURES
    }
    low_waste_train = TrainingSet(
        train.rows.where("waste_label = 0").withColumns(null_categoricals)
    )
    for classifier in (decision_tree(), random_forest(3, 3)):
        assert predict(low_waste_train.fit(classifier), train.rows).select(
            "p_high"
        ).distinct().collect() == [(0.0,)]


def test_task_code_unpickles_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        (gini.Sapling, gini.Sample, forest.ForestModel.probabilities)
    )
    script = "import pickle, sys; sys.modules['larder'] = None; pickle.load(sys.stdin.buffer)"
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, env=env, check=True
    )


def test_packing_scans_once_and_spreads_hot_key_across_partitions(spark, train):
    hot_df = (
        train.rows.orderBy("ticket")
        .limit(1)
        .withColumn("ticket", explode(sequence(lit(1), lit(40_000))))
    )
    df = train.rows.union(hot_df)
    n_rows = train.n_rows + 40_000
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    counted_df = df.mapInArrow(count_rows, df.schema)
    preprocessing = PipelineModel(train.preprocessing)
    with packing.packed(counted_df, n_rows, preprocessing, keep_tickets=True) as packs:
        sampling_keys = [
            np.concatenate([fields[1] for fields in partition])
            for partition in packs.glom().collect()
        ]
    assert n_read.value == n_rows
    assert max(map(len, sampling_keys)) < 1.5 * n_rows / len(sampling_keys)
    assert sorted(np.concatenate(sampling_keys).view(np.int64)) == sorted(
        df.toArrow()["ticket"].to_pylist()
    )


def test_broadcast_trees_omit_counts_from_previous_levels(spark, train, monkeypatch):
    treat_as_large(monkeypatch)
    broadcast_trees = []
    broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        broadcast_trees.extend(map(gini.Sapling.from_plain, value.values()))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    (block,) = get_blocks(train.fit(decision_tree(3)))
    assert len(broadcast_trees) == 3 and all(
        partial_tree.tree.counts is None for partial_tree in broadcast_trees
    )
    assert block.arrays["counts"][0].sum() == train.n_rows


def test_each_tree_level_is_aggregated_with_one_partition_per_core(
    spark, train, monkeypatch
):
    treat_as_large(monkeypatch)
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    next_level = forest._next_level

    def spy_next_level(packs, partial_trees, settings):
        partition_counts.append(packs.getNumPartitions())
        return next_level(packs, partial_trees, settings)

    monkeypatch.setattr(forest, "_next_level", spy_next_level)
    monkeypatch.setattr(packing, "_ROWS_PER_TASK", train.n_rows / (2.5 * n_cores))
    (block,) = get_blocks(train.fit(decision_tree(2)))
    assert partition_counts == [n_cores, n_cores]
    assert block.arrays["counts"][0].sum() == train.n_rows
