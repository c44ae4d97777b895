"""Model inference. These transformations do not shuffle, so they support both batch and streaming DataFrames."""

from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, inline, lit, struct, when

from larder.functions.waste import is_usable, predicted_class
from larder.ml.array_model import ArrayModel
from larder.ml.forest import ForestModel
from larder.operators.features import with_discount

FittedBlock = (
    ProbabilisticClassificationModel | RandomForestRegressionModel | ArrayModel
)
_Forest = RandomForestClassificationModel | RandomForestRegressionModel | ForestModel


def get_blocks(model: PipelineModel) -> list[FittedBlock]:
    """Return the model's classifier stages: a single stage, or one per block for a forest."""
    return [stage for stage in model.stages if isinstance(stage, FittedBlock)]


def n_votes(block: FittedBlock) -> int:
    """Return the block's ensemble weight: its tree count for a forest, otherwise 1."""
    return block.getNumTrees if isinstance(block, _Forest) else 1


def block_probability(block: FittedBlock) -> Column:
    """Return the high-waste probability from the block's output, or 0 if that class was absent in training."""
    if isinstance(block, ArrayModel):
        return col(block.output_column)
    if isinstance(block, RandomForestRegressionModel):
        return col(block.getPredictionCol())
    return coalesce(get(vector_to_array(block.getProbabilityCol()), 1), lit(0.0))


def truncate_forest(model: PipelineModel, n_trees: int) -> PipelineModel:
    """Truncate a forest to its first ``n_trees`` trees. ``n_trees`` must fall on a block boundary."""
    blocks = get_blocks(model)
    n_blocks = list(accumulate(map(n_votes, blocks))).index(n_trees) + 1
    return PipelineModel([*model.stages[: -len(blocks)], *blocks[:n_blocks]])


def _p_high(model: PipelineModel) -> Column:
    blocks = get_blocks(model)
    if len(blocks) == 1:
        p_high = block_probability(blocks[0])
    else:
        p_high = sum(
            block_probability(block) * n_votes(block) for block in blocks
        ) / sum(map(n_votes, blocks))
    return when(is_usable(), p_high)


def predict_proba(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``p_low`` and ``p_high`` to a DataFrame with the thirteen input columns. Unusable rows get nulls."""
    scored = model.transform(with_discount(df)).withColumn("p_high", _p_high(model))
    return scored.select(*df.columns, (1 - col("p_high")).alias("p_low"), "p_high")


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``p_high`` and ``prediction``, which is 1 when high waste is the more likely class."""
    return (
        predict_proba(model, df)
        .drop("p_low")
        .withColumn("prediction", predicted_class(col("p_high")))
    )


def predict_by_size(
    forests: Mapping[int, PipelineModel], df: DataFrame, tree_counts: Collection[int]
) -> DataFrame:
    """Return a ``prediction`` per input row, ``max_depth`` and ``n_trees``, using ``truncate_forest``.

    ``forests`` is keyed by maximum depth. All combinations are scored in a single pass.
    """
    scored = df
    for max_depth, model in forests.items():
        prediction_structs = (
            struct(
                lit(n_trees).alias("n_trees"),
                lit(max_depth).alias("max_depth"),
                predicted_class(_p_high(truncate_forest(model, n_trees))).alias(
                    "prediction"
                ),
            ).alias(f"_forest_{n_trees}_{max_depth}")
            for n_trees in sorted(set(tree_counts))
        )
        scored = model.transform(with_discount(scored)).select(
            *scored.columns, *prediction_structs
        )
    return scored.select(*df.columns, inline(array(*scored.columns[len(df.columns) :])))
