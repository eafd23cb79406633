"""Persist model evaluation metrics computed on held-out data."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barwright.models import EvaluationResult
from barwright.operators.bars import with_updated_timestamp
from barwright.sources import catalog
from barwright.sources.store import Store

log = logging.getLogger(__name__)


def report_model_metrics(
    store: Store, name: str, evaluation: EvaluationResult, run_time: datetime
) -> DataFrame:
    """Store and log a model's holdout and baseline metrics, and return its predictions."""
    metrics = with_updated_timestamp(
        evaluation.quality.select(lit(name).alias("name"), "*"), run_time
    )
    write_result = store.append(catalog.MODEL_QUALITY, metrics)
    for row in write_result.rows.collect():
        log.info(
            "%s: %s is %s, baseline %s", name, row.measure, row.model, row.baseline
        )
    return evaluation.predictions
