"""The report on a mix, against sums worked out from the tables and by hand."""

from __future__ import annotations

import collections

import pytest

from reelrank.llm import mixing_report
from reelrank.sources.tables import read_table

DOCS = "doc_id long, source string, language string, topic string, tokens long"
TARGETS = "dimension string, target_id long, value string, weight double"


@pytest.mark.parametrize("size", [1.0, mixing_report.PASSES])
def test_mix_meets_its_targets(spark, sf001, size):
    rows = mixing_report.mixed_corpus_report(spark, sf001, size).collect()
    before, weights = collections.Counter(), collections.Counter()
    for doc in read_table(spark, sf001, "measured_documents").collect():
        for dimension in mixing_report.DIMENSIONS:
            before[dimension, doc[dimension]] += doc["tokens"]
    for target in read_table(spark, sf001, "mix_targets").collect():
        weights[target["dimension"], target["value"]] += target["weight"]
    assert {(r.dimension, r.value): r.tokens_before for r in rows} == {k: before[k] for k in before.keys() | weights.keys()}
    for dimension in mixing_report.DIMENSIONS:
        own = [r for r in rows if r.dimension == dimension]
        whole = sum(w for (d, _), w in weights.items() if d == dimension)
        assert all(r.target_share == pytest.approx(weights[dimension, r.value] / whole) for r in own)
        assert sum(abs(r.share_after - r.target_share) for r in own) <= 0.05
        assert sum(r.tokens_after for r in own) == pytest.approx(size * sum(r.tokens_before for r in own), rel=0.05)
    assert len({sum(r.tokens_after for r in rows if r.dimension == d) for d in mixing_report.DIMENSIONS}) == 1


def report(spark, docs, targets):
    weights = mixing_report.target_weights(spark.createDataFrame(targets, TARGETS))
    table = spark.createDataFrame(docs, DOCS)
    cells = table.groupBy(*mixing_report.DIMENSIONS).sum("tokens").withColumnRenamed("sum(tokens)", "tokens")
    drawn = mixing_report.draw_evenly(table, mixing_report.copies_of_cells(cells, weights, 1.0), block_rows=50)
    return {(r.dimension, r.value): r for r in mixing_report.report_shares(drawn, weights).collect()}


def test_rare_texts_repeat_and_unwanted_ones_go(spark):
    """A tenth of the texts is to be half of the mix; nulls, a source without a target and an unknown one have no part."""
    docs = [(i, "rare" if i % 10 == 0 else "usual", "en", "a", 10) for i in range(200)]
    docs += [(200, None, "en", "a", 10), (201, "other", "en", "a", 10), (202, "rare", None, "a", 0)]
    targets = [("source", 1, "rare", 1.0), ("source", 2, "usual", 0.5), ("source", 3, "usual", 0.5), ("source", 4, "unknown", 2.0), ("mood", 5, "x", 1.0)]
    found = report(spark, docs, targets)
    assert found["source", "rare"].tokens_after == pytest.approx(1010, abs=40)
    assert found["source", "usual"].tokens_after == pytest.approx(1010, abs=40)
    assert [found["source", v].tokens_after for v in (None, "other", "unknown")] == [0, 0, 0]
    assert found["source", "unknown"].target_share == 0.5 and found["language", None].tokens_before == 0
    assert {d for d, _ in found} == set(mixing_report.DIMENSIONS)


def test_without_targets_or_documents(spark):
    found = report(spark, [(1, "a", "en", None, 10)], [])
    assert found["source", "a"].tokens_after == 10 and found["source", "a"].target_share == 0
    found = report(spark, [], [("source", 1, "a", 2.0)])
    assert [(k, r.tokens_after, r.share_after, r.target_share) for k, r in found.items()] == [(("source", "a"), 0, 0.0, 1.0)]
