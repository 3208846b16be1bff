"""Exact neighbours of every row through bounds, against scores of all pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reelrank.plans import similar
from reelrank.sources.sinks import materialize
from reelrank.sources.tables import read_raw_catalog
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def documents(spark, sf001):
    """All catalog rows, with equal, empty and one-word descriptions among them."""
    texts = read_raw_catalog(spark, sf001).select("row_id", F.coalesce("overview", F.lit("")).alias("description"))
    return texts.unionByName(spark.range(5000, 5060).select(F.col("id").alias("row_id"), F.lit("quiet harbor").alias("description"))).cache()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_equal_those_of_all_pairs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(
        rows_of(similar.similar_for_every_item_top_terms(spark, data_dir)), rows_of(similar.similar_for_every_item(spark, data_dir))
    )
