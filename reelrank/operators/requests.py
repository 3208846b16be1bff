"""Answering tables of genre requests against shared charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; repeated deliveries of a request are exact copies."""
    return requests.dropDuplicates([key])


def answer_tag_requests(requests: DataFrame, charts: DataFrame) -> DataFrame:
    """Joins each request's tag, exactly as typed, to the per-tag charts.

    Null tags never equal anything, so they get no rows; so do unknown and
    wrongly cased tags.
    """
    reqs = distinct_requests(requests).select("request_id", "tag")
    return reqs.join(charts, "tag").select(
        "request_id", "rank", "row_id", *[c for c in charts.columns if c not in ("tag", "rank", "row_id")]
    )


def unknown_tag_requests(requests: DataFrame, qualified: DataFrame) -> DataFrame:
    """Requests whose tag matches no qualified row, with the reason."""
    reqs = distinct_requests(requests).select("request_id", "tag")
    known = qualified.select(F.explode(F.array_distinct("genres")).alias("tag")).distinct()
    missing = reqs.join(known, "tag", "left_anti")
    reason = (
        F.when(F.col("tag").isNull(), F.lit("null"))
        .when(F.length("tag") == 0, F.lit("empty"))
        .otherwise(F.lit("no_match"))
    )
    return missing.select("request_id", "tag", reason.alias("reason"))
