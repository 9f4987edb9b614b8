"""Significance classes and label matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW, MODERATE, HIGH = "Low", "Moderate", "High"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sig_class(sig: Column | str, low: float = 100, high: float = 500, closed: str = "lower") -> Column:
    """Class of a significance value.

    ``closed="lower"`` (the daily jobs): ``sig < low`` Low, ``sig < high`` Moderate, everything
    else High - so an unknown significance is High.
    ``closed="upper"``: ``sig <= low`` Low, ``sig <= high`` Moderate, above High; null stays null.
    """
    s = _col(sig)
    if closed == "lower":
        return F.when(s < low, LOW).when(s < high, MODERATE).otherwise(HIGH)
    if closed == "upper":
        return F.when(s <= low, LOW).when(s <= high, MODERATE).when(s > high, HIGH)
    raise ValueError(f"closed must be 'lower' or 'upper', not {closed!r}")


def class_match(label: Column | str) -> Column:
    """Normalise a stored class label: 'low', 'medium' (also for 'moderate') or 'high', ignoring
    case but not white space; anything else is null."""
    lab = F.lower(_col(label))
    return (
        F.when(lab == "low", "low")
        .when(lab.isin("medium", "moderate"), "medium")
        .when(lab == "high", "high")
    )
