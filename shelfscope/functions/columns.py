"""Column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def helpful_ratio(helpful: str | Column = "helpful", votes: str | Column = "votes") -> Column:
    """helpful / votes as a double; NULL when votes is 0 or either side is NULL."""
    h = F.col(helpful) if isinstance(helpful, str) else helpful
    v = F.col(votes) if isinstance(votes, str) else votes
    return F.when(v != 0, h.cast("double") / v.cast("double"))


def ratio_parts(prefix: str = "") -> list[Column]:
    """Sum and count of the non-NULL helpful ratios: a mean that merges exactly.

    Keeping (sum, count) instead of a mean lets reports pre-aggregate reviews
    per product before a join and still produce the mean over reviews.
    """
    r = helpful_ratio()
    return [F.sum(r).alias(prefix + "ratio_sum"), F.count(r).alias(prefix + "ratio_n")]


def rating_parts(prefix: str = "") -> list[Column]:
    """Sum and count of the non-NULL ratings."""
    return [F.sum(F.col("rating").cast("long")).alias(prefix + "rating_sum"),
            F.count("rating").alias(prefix + "rating_n")]


def mean_of(sum_col: str, n_col: str) -> Column:
    """sum / n as a double, NULL when nothing was counted."""
    return F.when(F.col(n_col) > 0, F.col(sum_col).cast("double") / F.col(n_col))


def month_start(date_col: str = "data") -> Column:
    """First day of the date's calendar month."""
    return F.trunc(F.col(date_col), "month")
