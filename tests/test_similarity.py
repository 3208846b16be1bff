"""TF-IDF weights, cosine neighbours and title search, against hand-worked values and brute force."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelrank.operators import similarity as sim
from reelrank.operators import tfidf
from reelrank.plans.similar import CorpusInputs

CORPUS_SCHEMA = "row_id long, id long, title string, description string, year int, vote_count long, vote_average double"


@pytest.fixture()
def text_corpus(spark):
    descriptions = ["The red fox", "Red and a dog", "red fox", "", "Blue whale."]
    rows = [(i, i, f"Title {i}", d, 2000, 10 * i, 5.0 + i) for i, d in enumerate(descriptions)]
    return spark.createDataFrame(rows, CORPUS_SCHEMA)


def test_idf_and_cosine_on_hand_worked_text(spark, text_corpus):
    counts = tfidf.term_counts(tfidf.description_tokens(text_corpus))
    idf = {r["term"]: r["idf"] for r in tfidf.term_idf(counts, tfidf.document_count(text_corpus)).collect()}
    assert idf["red"] == pytest.approx(1.405465, abs=1e-6)
    assert idf["fox"] == pytest.approx(1.693147, abs=1e-6)
    assert idf["red fox"] == pytest.approx(1.693147, abs=1e-6)
    assert idf["blue whale"] == pytest.approx(2.098612, abs=1e-6)
    postings = tfidf.corpus_postings(text_corpus)
    pairs = {(r["row_a"], r["row_b"]): r["score"] for r in sim.all_pair_scores(postings).collect()}
    assert pairs[(0, 2)] == pytest.approx(1.0)
    assert pairs[(0, 1)] == pytest.approx(0.216652, abs=1e-6)
    assert pairs[(1, 2)] == pytest.approx(pairs[(2, 1)])
    assert (0, 4) not in pairs and (3, 3) not in pairs


@pytest.mark.parametrize("seed,expected", [(0, [2, 1, 3, 4]), (2, [2, 1, 3, 4]), (3, [1, 2, 3, 4])])
def test_neighbours_drop_the_first_position(spark, text_corpus, seed, expected):
    postings = tfidf.corpus_postings(text_corpus)
    seeds = spark.createDataFrame([(seed,)], "seed_row_id long")
    scores = sim.seed_scores(seeds, postings)
    near = sim.nearest_neighbours(seeds, scores, text_corpus).orderBy("neighbour_rank").collect()
    assert [r["row_id"] for r in near] == expected
    assert [r["neighbour_rank"] for r in near] == [1, 2, 3, 4]


def test_excluding_the_seed_keeps_identical_rows(spark, text_corpus):
    postings = tfidf.corpus_postings(text_corpus)
    seeds = spark.createDataFrame([(2,)], "seed_row_id long")
    near = sim.nearest_neighbours(seeds, sim.seed_scores(seeds, postings), text_corpus, exclude="seed")
    assert [r["row_id"] for r in near.orderBy("neighbour_rank").collect()] == [0, 1, 3, 4]


def _dense(postings_rows):
    vec = defaultdict(dict)
    for r in postings_rows:
        vec[r["row_id"]][r["term"]] = r["weight"]
    return vec


def _cos(a, b):
    return sum(w * b.get(t, 0.0) for t, w in a.items())


@pytest.fixture(scope="module")
def real(spark, sf001):
    inp = CorpusInputs(spark, sf001)
    return inp


def test_vectors_have_unit_length_and_cosine_is_symmetric(spark, real):
    vec = _dense(real.postings.collect())
    for terms in vec.values():
        assert math.isclose(sum(w * w for w in terms.values()), 1.0, rel_tol=1e-9)
    pairs = {(r["row_a"], r["row_b"]): r["score"] for r in sim.all_pair_scores(real.postings).collect()}
    for (a, b), s in pairs.items():
        assert s <= 1 + 1e-9 and math.isclose(s, pairs[(b, a)], rel_tol=1e-9)


def test_neighbours_match_brute_force(spark, real):
    vec = _dense(real.postings.collect())
    corpus_ids = sorted(r["row_id"] for r in real.corpus_table.select("row_id").collect())
    near = real.neighbours().collect()
    by_seed = defaultdict(list)
    for r in near:
        by_seed[r["seed_row_id"]].append((r["neighbour_rank"], r["row_id"], r["score"]))
    assert by_seed
    for seed, got in by_seed.items():
        scored = sorted(corpus_ids, key=lambda i: (-round(_cos(vec.get(seed, {}), vec.get(i, {})), 9), i))
        expected = scored[1:31]
        assert [row for _, row, _ in sorted(got)] == expected


def test_title_search_matches_python_regex(spark, real):
    reqs = real.title_requests.select("request_id", "pattern").distinct().collect()
    titles = [(r["row_id"], r["title"]) for r in real.corpus_table.select("row_id", "title").collect()]
    got = {(r["request_id"], r["row_id"]) for r in sim.title_search(real.title_requests, real.corpus_table).collect()}
    expected = set()
    for r in reqs:
        if r["pattern"] is None:
            continue
        try:
            rx = re.compile(r["pattern"], re.IGNORECASE)
        except re.error:
            continue
        expected |= {(r["request_id"], i) for i, t in titles if t is not None and rx.search(t)}
    assert got == expected


def test_unmatched_reasons(spark, text_corpus):
    reqs = spark.createDataFrame(
        [(1, "[redux"), (2, "*"), (3, None), (4, "zebra"), (5, "TITLE 1"), (5, "TITLE 1"), (6, "")],
        "request_id long, pattern string",
    )
    seeds = sim.resolve_seeds(reqs, text_corpus)
    assert {(r["request_id"], r["seed_row_id"]) for r in seeds.collect()} == {(5, 1), (6, 0)}
    reasons = {r["request_id"]: r["reason"] for r in sim.unmatched_requests(reqs, seeds).collect()}
    assert reasons == {1: "invalid", 2: "invalid", 3: "null", 4: "no_match"}


def test_case_is_ignored_by_unicode_rules(spark):
    corpus = spark.createDataFrame([(0, 0, "AMÉLIE", "", 2000, 0, 1.0), (1, 1, None, "", 2000, 0, 1.0)], CORPUS_SCHEMA)
    reqs = spark.createDataFrame([(1, "amélie"), (2, "ÉLIE$")], "request_id long, pattern string")
    assert {(r["request_id"], r["row_id"]) for r in sim.title_search(reqs, corpus).collect()} == {(1, 0), (2, 0)}


def test_approximate_neighbours_recall(spark, real):
    exact = real.neighbours(exclude="seed").where(F.col("score") > 0).collect()
    approx = sim.approximate_neighbours(real.seed_ids, real.postings).collect()
    want, have = defaultdict(set), defaultdict(dict)
    for r in exact:
        want[r["seed_row_id"]].add(r["row_id"])
    for r in approx:
        have[r["seed_row_id"]][r["row_id"]] = r["score"]
    vec = _dense(real.postings.collect())
    recalls = []
    for seed, rows in want.items():
        recalls.append(len(rows & set(have[seed])) / len(rows))
    for seed, rows in have.items():
        assert len(rows) <= 30 and seed not in rows
        for row, score in rows.items():
            assert score == pytest.approx(_cos(vec[seed], vec[row]), rel=1e-9)
    assert sum(recalls) / len(recalls) >= 0.8


@pytest.mark.parametrize("block_rows", [3, 10_000])
def test_all_pairs_match_brute_force_however_terms_are_split(spark, real, monkeypatch, block_rows):
    monkeypatch.setattr(sim, "TERM_BLOCK_ROWS", block_rows)
    vec = _dense(real.postings.collect())
    expected = {(a, b): s for a in vec for b in vec if (s := _cos(vec[a], vec[b])) > 0}
    found = {(r["row_a"], r["row_b"]): r["score"] for r in sim.all_pair_scores(real.postings).collect()}
    assert found == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("priors", ["global", "local"])
def test_answers_match_plain_calculation(spark, real, priors):
    """Neighbours with enough votes, ordered by the weighted rating of truncated ratings."""
    m, c = real.priors.first()
    near = defaultdict(list)
    for r in real.neighbours().collect():
        near[r["seed_row_id"]].append(r)
    expected = set()
    for request in real.seeds.collect():
        rows = near[request["seed_row_id"]]
        votes = sorted(r["vote_count"] for r in rows if r["vote_count"] is not None)
        at = 0.6 * (len(votes) - 1)
        low = votes[int(at)] + (at - int(at)) * (votes[min(int(at) + 1, len(votes) - 1)] - votes[int(at)])
        rated = [int(r["vote_average"]) for r in rows if r["vote_average"] is not None]
        prior_m, prior_c = (m, c) if priors == "global" else (low, sum(rated) / len(rated))
        scored = []
        for r in rows:
            if r["vote_average"] is not None and (v := r["vote_count"]) >= low:
                score = v / (v + prior_m) * int(r["vote_average"]) + prior_m / (v + prior_m) * prior_c if v + prior_m else None
                scored.append((-score, r["row_id"]))
        expected |= {(request["request_id"], i + 1, row) for i, (_, row) in enumerate(sorted(scored)[:10])}
    assert {(r["request_id"], r["rank"], r["row_id"]) for r in real.answers(priors=priors).collect()} == expected


def test_scores_are_joined_once(spark, real):
    """The plan of a similar-title answer meets the postings of a term in one join only."""
    plan = real.answers()._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Join Inner, .*_block", plan)) == 1


def test_answers_from_written_tables(spark, sf001, out_dir):
    from reelrank.plans import catalog, similar

    catalog.catalog_ingest(spark, sf001, f"{out_dir}/ingest")
    similar.tfidf_vectors(spark, sf001, f"{out_dir}/weights")
    similar.write_title_index(spark, sf001, f"{out_dir}/titles")
    stored = similar.recommend_similar_batch(
        spark, sf001, f"{out_dir}/a", f"{out_dir}/ingest/catalog", f"{out_dir}/weights", f"{out_dir}/titles"
    )
    assert sorted(stored.collect()) == sorted(similar.recommend_similar_batch(spark, sf001, f"{out_dir}/b").collect())


def test_credit_features_match_plain_counts(spark):
    from reelrank.plans.similar import credit_features

    corpus = spark.createDataFrame([(0, 10), (1, 11), (2, 12)], "row_id long, id long")
    catalog = spark.createDataFrame([(0, ["X", "X"]), (1, ["X"]), (2, []), (3, ["X"])], "row_id long, genres array<string>")
    person = "array<struct<name:string,character:string>>"
    credits = spark.createDataFrame(
        [(10, [("A", "x"), ("A", None)], [("A", "Director"), (None, "Writer")]), (11, [("A", "y")], None), (10, [("B", "z")], [])],
        f"tmdbId long, cast {person}, crew array<struct<name:string,job:string>>",
    )
    keywords = spark.createDataFrame([(11, ["A", None]), (99, ["A"])], "tmdbId long, keywords array<string>")
    features = credit_features(catalog, corpus, credits, keywords)
    found = {(r["row_id"], r["term"]): r["df"] for r in features.collect()}
    assert found == {
        (0, "genre:X"): 2, (0, "cast:A"): 2, (0, "crew:A"): 1, (0, "cast:B"): 1, (1, "genre:X"): 2, (1, "cast:A"): 2, (1, "keyword:A"): 1
    }
    pairs = {(r["row_a"], r["row_b"]): r["score"] for r in sim.all_pair_scores(features).collect()}
    assert pairs[(0, 1)] == pytest.approx(2 / math.sqrt(4 * 3))


def test_vocabulary_is_not_broadcast(spark):
    counts = spark.sql("SELECT * FROM VALUES (0L, 'a', 1L), (1L, 'a', 2L), (1L, 'b', 1L) AS counts(row_id, term, count)")
    postings = tfidf.tfidf_vectors(counts, tfidf.term_idf(counts, F.lit(2)))
    assert postings.count() == 3
    assert "BroadcastHashJoin" not in postings._jdf.queryExecution().executedPlan().toString()
