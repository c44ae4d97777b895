"""Base class for pipeline stages whose fitted parameters are a few NumPy arrays."""

import io
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from larder.ml.bundling import bundle_columns, unbundle_columns
from larder.ml.packing import input_columns
from larder.runtime.small_data import collect_bounded, create_local_dataframe

Arrays = Mapping[str, np.ndarray]


class ArrayModel(Model, MLReadable, MLWritable):
    """Appends the probability of label 1 as ``output_column``, scoring in batches without a shuffle.

    Args:
        settings: JSON-serializable model settings.
        arrays: Fitted parameters, broadcast once and reused across transforms.
    """

    def __init__(self, settings: dict, arrays: Arrays):
        super().__init__()
        self.settings = settings
        self.arrays = arrays

    @property
    def output_column(self) -> str:
        """Output column name, unique per stage so that a pipeline can contain several models."""
        return f"p_{self.uid}"

    def scoring_form(self) -> Mapping:
        """Return the fitted parameters in the format ``probabilities`` expects."""
        return self.arrays

    @staticmethod
    @abstractmethod
    def probabilities(
        settings: dict, fitted_params: Mapping, inputs: Sequence[pa.Array]
    ) -> np.ndarray:
        """Return the probability of label 1 for a batch of rows, given their ``input_columns``."""

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(
            (self.settings, self.scoring_form())
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_state = self._shared
        predict_proba = self.probabilities
        bundles, positions = bundle_columns(dataset, input_columns(dataset))

        @arrow_udf("double")
        def score_batch(*batch: pa.Array) -> pa.Array:
            return pa.array(
                predict_proba(
                    *broadcast_state.value, unbundle_columns(batch, positions)
                )
            )

        return dataset.withColumn(self.output_column, score_batch(*bundles))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, model: ArrayModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        metadata = {
            "settings": self._model.settings,
            "n_arrays": len(self._model.arrays),
        }
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession, metadata)
        rows = []
        for name, array in self._model.arrays.items():
            np.save(buffer := io.BytesIO(), array, allow_pickle=False)
            rows.append((name, buffer.getvalue()))
        create_local_dataframe(
            self.sparkSession, rows, "name string, content binary"
        ).write.parquet(f"{path}/data")


class _Reader(MLReader):
    def __init__(self, model_class: type[ArrayModel]):
        super().__init__()
        self._kind = model_class

    def load(self, path: str) -> ArrayModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = collect_bounded(
            self.sparkSession.read.parquet(f"{path}/data"),
            metadata["n_arrays"],
            "arrays",
        )
        return self._kind(
            metadata["settings"],
            {name: np.load(io.BytesIO(content)) for name, content in rows},
        )
