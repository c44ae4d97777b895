"""Fitted scaling and one-hot encoding as built-in Spark ML stages, so they are saved with the classifier."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, struct

from larder.operators.encoding import Scaling
from larder.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

FEATURES = "features"


class Slot(NamedTuple):
    """A feature vector slot: its source column and feature name, such as ``cuisine_Thai``."""

    column_name: str
    feature: str


def preprocessing_stages(
    scaling: Scaling | None, one_hot_features: Sequence[str]
) -> list[Transformer]:
    """Build stages that append the ``features`` vector: optionally scaled numeric features, then one-hot features.

    Categorical values are formatted as ``<column>_<value>`` to match the feature names and encoded in one lookup.
    Null and unseen values match no slot, so they are encoded as zeros.
    """
    derived_exprs = {
        f"_number_{name}": _number(name, scaling) for name in NUMERIC_FEATURES
    }
    assembler_inputs = list(derived_exprs)
    encoders = []
    if one_hot_features:
        category_sql = ", ".join(
            f"concat('{name}_', {name})" for name in CATEGORICAL_FEATURES
        )
        derived_exprs["_categories"] = f"array({category_sql})"
        encoders.append(
            CountVectorizerModel.from_vocabulary(
                list(one_hot_features), "_categories", "_one_hot"
            )
        )
        assembler_inputs.append("_one_hot")

    projection = ", ".join(
        f"{expression} AS {name}" for name, expression in derived_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        *encoders,
        VectorAssembler(
            inputCols=assembler_inputs, outputCol=FEATURES, handleInvalid="keep"
        ),
    ]


def _number(name: str, scaling: Scaling | None) -> str:
    """Build the SQL expression for a numeric feature.

    The discount ratio and scaling statistics are rounded to twelve decimals to remove floating-point noise.
    This keeps equal discounts on different prices on the same side of any split threshold, and makes a mean
    almost always independent of the order in which its partial sums were merged.
    """
    value = (
        f"rint({name} * 1e12) / 1e12" if name == "discount_ratio" else f"double({name})"
    )
    return (
        f"({value} - {scaling.means[name]:.12e}) / {scaling.deviations[name]:.12e}"
        if scaling
        else value
    )


def get_slots(model: PipelineModel) -> list[Slot]:
    """Return the feature vector slots of a fitted or loaded model, in order."""
    vocabulary = next(
        (
            stage.vocabulary
            for stage in model.stages
            if isinstance(stage, CountVectorizerModel)
        ),
        [],
    )
    slots = [Slot(name, name) for name in NUMERIC_FEATURES]
    for name in CATEGORICAL_FEATURES:
        slots += [
            Slot(name, feature)
            for feature in vocabulary
            if feature.startswith(f"{name}_")
        ]
    return slots


def encoded_inputs(
    model: PipelineModel, df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and source ``column_name``, with its encoded ``feature`` and ``value``.

    For categorical columns, ``feature`` is null for null values and matches no slot for unseen values.
    """
    entries = [(name, lit(name), col(f"_number_{name}")) for name in NUMERIC_FEATURES]
    entries += [
        (name, get("_categories", index), lit(1.0))
        for index, name in enumerate(CATEGORICAL_FEATURES)
    ]
    feature_structs = [
        struct(
            lit(name).alias("column_name"),
            feature.alias("feature"),
            value.alias("value"),
        )
        for name, feature, value in entries
    ]
    return (
        model.stages[0]
        .transform(df)
        .select(*passthrough_cols, inline(array(*feature_structs)))
    )
