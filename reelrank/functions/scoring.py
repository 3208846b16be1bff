"""The Bayesian weighted rating used by every chart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_rating(v: Column, r: Column, m: Column, c: Column) -> Column:
    """``v/(v+m)*R + m/(v+m)*C``: shrinks a rating R with v votes toward the mean C.

    With ``v + m = 0`` the result is null instead of NaN or an ANSI error.
    """
    total = v + m
    return F.try_divide(v, total) * r + F.try_divide(m, total) * c


def votes_or_zero(c: Column | str) -> Column:
    """Vote counts with null read as 0, as the charts count them."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast("long"))
