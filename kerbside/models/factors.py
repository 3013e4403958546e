"""A multiplicative duration model: a baseline duration times one factor per feature group.

The model is fitted by median polish on log durations. Medians minimise absolute error and are
robust to outliers such as breakdowns and truncated trips. Each factor is a lookup table, fitted
with one aggregation and applied with one join, so the model scales to any number of directions
or links. Fitting is deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.quantiles import lower_median, quantile
from kerbside.sources.scratch import materialize

# Log values are stored as integer thousandths, which keeps exact medians cheap to compute.
_LOG_SCALE = 1000


@dataclass(frozen=True)
class Factor:
    """A multiplicative effect estimated for each combination of ``keys``.

    ``caution`` is the shrinkage strength: each estimate is shrunk towards 1 as if that many
    additional rows had shown no effect.
    """

    keys: Sequence[str]
    caution: float = 0.0


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. With no training rows, ``level`` is None and predictions are null."""

    level: int | None
    effects: Sequence[tuple[Factor, DataFrame]] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, duration_col: str, factors: Sequence[Factor]
    ) -> "FactorModel":
        """Fit the factors sequentially, each on the residuals of the previous ones."""
        log_durations = df.select(_log(duration_col).alias("log"))
        model = cls(level=log_durations.agg(lower_median("log")).first()[0])
        for factor in factors:
            weight = F.count("*") / (F.count("*") + factor.caution)
            effect = (
                F.rint(weight * lower_median("residual")).cast("long").alias("_effect")
            )
            effect_df = (
                model._residuals(df, duration_col).groupBy(*factor.keys).agg(effect)
            )
            model = cls(model.level, [*model.effects, (factor, materialize(effect_df))])
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted duration in seconds. Unseen key combinations get a factor of 1."""
        return (
            self._with_log(df)
            .withColumn(output_col, F.exp(F.col("_log") / _LOG_SCALE))
            .drop("_log")
        )

    def overrun(self, df: DataFrame, duration_col: str, coverage: float) -> float:
        """Return the smallest forecast multiplier, at least 1, that reaches ``coverage`` on ``df``."""
        ratio = F.exp(F.greatest(quantile("residual", coverage), F.lit(0)) / _LOG_SCALE)
        return self._residuals(df, duration_col).agg(ratio).first()[0]

    def _with_log(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("_log", F.lit(self.level).cast("long"))
        for factor, effect_df in self.effects:
            df = df.join(effect_df, list(factor.keys), "left")
            df = df.withColumn("_log", F.col("_log") + F.zeroifnull("_effect")).drop(
                "_effect"
            )
        return df

    def _residuals(self, df: DataFrame, duration_col: str) -> DataFrame:
        return self._with_log(df).withColumn(
            "residual", _log(duration_col) - F.col("_log")
        )


def _log(duration_col: str) -> Column:
    return F.rint(_LOG_SCALE * F.log(F.greatest(duration_col, F.lit(1)))).cast("long")
