"""Save and load fitted classifiers so that later batches are scored by the same model."""

from __future__ import annotations

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a `LanguageModel` or `GradientBoostedTrees` to a new Parquet directory, one row per field."""
    rows = []
    for field in fields(model):
        buffer = io.BytesIO()
        np.save(buffer, getattr(model, field.name), allow_pickle=False)
        rows.append({"field": field.name, "npy": buffer.getvalue()})
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by `save_model`. Pickle is disabled, so the file cannot execute code."""

    def deserialize(data: bytes) -> object:
        array = np.load(io.BytesIO(data), allow_pickle=False)
        if array.ndim == 0:
            return array.item()
        return tuple(array.tolist()) if array.ndim == 1 else array

    return model_class(
        **{
            row.field: deserialize(row.npy)
            for row in spark.read.parquet(path).collect()
        }
    )
