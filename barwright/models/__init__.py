"""Statistical models fitted to price bars, using Spark for the passes over the data."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class EvaluationResult(NamedTuple):
    """A model's held-out predictions and metrics comparing them with a naive baseline.

    ``quality`` has one row per metric: ``measure``, ``model``, ``baseline`` and ``row_count``.
    """

    predictions: DataFrame
    quality: DataFrame
