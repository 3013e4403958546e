"""Model predictions and their evaluation metrics on held-out data."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.sources.scratch import materialize_and_measure, new_scratch_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    predictions: DataFrame
    metrics: dict[str, Any]

    @classmethod
    def of(
        cls, predictions_df: DataFrame, columns: list[str], **metrics: Column
    ) -> "Evaluation":
        """Materialize the predictions, compute metrics in the same pass and select ``columns``."""
        materialized_df, metric_values = materialize_and_measure(
            predictions_df, **metrics
        )
        return cls(materialized_df.select(*columns), metric_values)

    def report(self, model_name: str, folder: str | None = None) -> DataFrame:
        """Log the metrics, append them as a JSON line to ``folder``, and return the predictions."""
        spark = self.predictions.sparkSession
        logger.info("%s: %s", model_name, self.metrics)
        record = {"model": model_name, **self.metrics}
        metrics_df = spark.range(0, 1, 1, 1).select(
            *(F.lit(v).alias(k) for k, v in record.items())
        )
        metrics_df.write.json(
            folder or new_scratch_path(spark, "accuracy"), mode="append"
        )
        return self.predictions
