"""Quantile aggregates whose state does not grow with the number of rows in a group."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 1000


def quantiles(column: str, probabilities: list[float]) -> Column:
    """Compute exact quantiles: the ceil(p * n)-th smallest of n integers for each probability p.

    Each task pre-aggregates its rows to a count per distinct value before the shuffle, so a
    group's state is bounded by its value range, regardless of row count.
    """
    probabilities_sql = ", ".join(f"{probability:f}D" for probability in probabilities)
    percentile_sql = f"percentile_disc(array({probabilities_sql})) WITHIN GROUP (ORDER BY `{column}`)"
    return F.expr(percentile_sql).cast("array<long>")


def quantile(column: str, probability: float) -> Column:
    """Compute a single exact quantile. See ``quantiles``."""
    return quantiles(column, [probability])[0]


def lower_median(column: str) -> Column:
    """Compute the median, taking the lower of the two middle values when the count is even."""
    return quantile(column, 0.5)


def approximate_quantiles(column: str, probabilities: list[float]) -> Column:
    """Compute approximate quantiles as an array of observed values with at most 0.1% rank error."""
    return F.percentile_approx(column, probabilities, _ACCURACY)
