"""Tests for bundling model inputs into a few array columns for transfer to Python workers."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from larder.ml import packing, training
from larder.ml.bundling import bundle_columns, unbundle_columns
from larder.ml.classifiers import random_forest
from larder.ml.prediction import predict
from larder.ml.training import TrainingSet
from larder.operators.labels import labeled_demand
from larder.sources.tables import read_star


@pytest.fixture(scope="module")
def train(spark, learnable_dir) -> TrainingSet:
    return TrainingSet.of_all(labeled_demand(*read_star(spark, learnable_dir)))


@pytest.mark.parametrize("first_row", [0, 1, 3])
def test_bundling_round_trip_preserves_values_and_order(frame, first_row):
    rows = [
        (1, "", 0.1, 2**63 - 1, "Thai", -1e308),
        (None,) * 6,
        (-7, "crème", None, -(2**63), None, float("inf")),
    ]
    df = frame("a int, b string, c double, d long, e string, f double", rows)
    bundles, positions = bundle_columns(df, [*map(col, df.columns)])
    batch = [
        column.combine_chunks()[first_row:]
        for column in df.select(*bundles).toArrow().columns
    ]
    assert len(batch) == 3
    assert (
        list(
            zip(*(column.to_pylist() for column in unbundle_columns(batch, positions)))
        )
        == rows[first_row:]
    )


def test_packing_receives_three_bundled_columns(train, monkeypatch):
    column_counts = []
    map_in_arrow = type(train.rows).mapInArrow

    def spy_map_in_arrow(df, *args):
        column_counts.append(len(df.columns))
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(train.rows), "mapInArrow", spy_map_in_arrow)
    with packing.packed(
        train.rows, train.n_rows, PipelineModel(train.preprocessing), keep_tickets=True
    ) as packs:
        assert (
            sum(packing.Pack(*fields).sizes().sum() for fields in packs.collect())
            == train.n_rows
        )
    assert column_counts == [3]


def test_scoring_udf_receives_three_bundled_columns(train, monkeypatch):
    column_counts, arrow_udf = [], F.arrow_udf

    def spy_arrow_udf(score_fn):
        def apply(*columns):
            column_counts.append(len(columns))
            return arrow_udf("double")(score_fn)(*columns)

        return apply

    monkeypatch.setattr(training, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(F, "arrow_udf", lambda return_type: spy_arrow_udf)
    scored_df = predict(train.fit(random_forest(3, 3, smaller_sizes=[2])), train.rows)
    assert column_counts == [3, 3]
    assert scored_df.where(col("p_high").between(0, 1)).count() == train.n_rows


def test_rows_are_encoded_one_batch_at_a_time(spark, train, monkeypatch):
    batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    encode = packing.Encoder.encode
    n_oversized_batches = spark.sparkContext.accumulator(0)
    n_copies = 3 * batch_size // train.n_rows

    def spy_encode(encoder, inputs):
        n_oversized_batches.add(int(len(inputs[0]) > batch_size))
        return encode(encoder, inputs)

    monkeypatch.setattr(packing.Encoder, "encode", spy_encode)
    df = train.rows.coalesce(1).withColumn(
        "id", explode(sequence(lit(1), lit(n_copies)))
    )
    with packing.packed(
        df, n_copies * train.n_rows, PipelineModel(train.preprocessing)
    ) as packs:
        assert (
            sum(packing.Pack(*fields).sizes().sum() for fields in packs.collect())
            == n_copies * train.n_rows
        )
    assert n_oversized_batches.value == 0
