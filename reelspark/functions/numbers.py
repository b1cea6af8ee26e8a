"""Numeric helpers shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, rint

# Scores are compared at six decimal places so that summation order cannot affect ranking. The small
# epsilon rounds exact halves away from zero, whereas ``rint`` alone would round them to even.
SCORE_SCALE = 1e6 * (1 + 1e-15)


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, infinite or NaN (which Spark orders above infinity)."""
    return F.abs(value) < float("inf")


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def score_desc(score_col: str) -> Column:
    """Return a descending sort expression for a score rounded to six decimal places.

    ``rint`` stays in floating point, whereas ``round`` would build a decimal for every comparison.
    """
    return rint(col(score_col) * SCORE_SCALE).desc()
