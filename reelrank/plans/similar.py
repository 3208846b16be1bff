"""Similar-title jobs: corpus, TF-IDF postings, seeds, neighbours and answers.

Each job builds the corpus (catalog rows linked by the cross-reference) and
its postings once, checkpointed to the shared folder, and reuses them for
every request.  Requests are answered per distinct seed, so many requests
for the same title cost one neighbour search.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.text import WORD_PATTERN, english_stop_words, unigrams_and_bigrams
from reelrank.operators import similarity as sim
from reelrank.operators import tfidf, typos
from reelrank.operators.opinions import opinions_by_rank
from reelrank.operators.ratings import current_ratings
from reelrank.operators.title_index import TitleIndex, add_titles, index_titles, read_title_index
from reelrank.operators.top_neighbours import best_pair_scores
from reelrank.plans.inputs import CatalogInputs, with_catalog
from reelrank.sources import sinks, tables

ANSWER_COLUMNS = (
    "request_id", "rank", "row_id", "title", "vote_count", "vote_average", "year", "weighted_rating"
)


class CorpusInputs(CatalogInputs):
    """Catalog inputs plus the materialised corpus, postings and title requests."""

    @cached_property
    def corpus_table(self) -> DataFrame:
        return sinks.materialize(self.corpus)

    @cached_property
    def counts(self) -> DataFrame:
        return tfidf.term_counts(tfidf.description_tokens(self.corpus_table))

    @cached_property
    def idf(self) -> DataFrame:
        return tfidf.term_idf(self.counts, tfidf.document_count(self.corpus_table))

    @cached_property
    def postings(self) -> DataFrame:
        if self.weights_path:
            return sinks.read_written(self.spark, self.weights_path)
        return sinks.materialize(tfidf.tfidf_vectors(self.counts, self.idf))

    @cached_property
    def title_requests(self) -> DataFrame:
        return tables.read_title_requests(self.spark, self.data_dir)

    @cached_property
    def title_index(self) -> TitleIndex:
        return read_title_index(self.spark, self.titles_path) if self.titles_path else index_titles(self.corpus_table)

    @cached_property
    def seeds(self) -> DataFrame:
        return sinks.materialize(sim.resolve_seeds(self.title_requests, self.corpus_table, self.title_index))

    @cached_property
    def seed_ids(self) -> DataFrame:
        return self.seeds.select("seed_row_id").distinct()

    def neighbours(self, exclude: str = "first") -> DataFrame:
        scores = sim.seed_scores(self.seed_ids, self.postings, best=31)
        near = sim.nearest_neighbours(self.seed_ids, scores, self.corpus_table, exclude=exclude)
        return sim.with_attributes(near, self.corpus_table)

    def answers(self, exclude: str = "first", priors: str = "global") -> DataFrame:
        m, c = self.prior_values
        per_seed = sim.rerank(self.neighbours(exclude), m, c, priors=priors)
        return self.seeds.select("request_id", "seed_row_id").join(per_seed, "seed_row_id").select(
            *ANSWER_COLUMNS
        )


def restrict_to_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: catalog rows whose id the cross-reference links to."""
    return CatalogInputs(spark, data_dir).corpus


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each corpus description, all numerals included, stop words removed."""
    return tfidf.description_tokens(CatalogInputs(spark, data_dir).corpus, pattern=WORD_PATTERN)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every unigram and bigram in each corpus description."""
    return tfidf.term_counts(tfidf.description_tokens(CatalogInputs(spark, data_dir).corpus))


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed inverse document frequency of every corpus term."""
    inp = CatalogInputs(spark, data_dir)
    counts = tfidf.term_counts(tfidf.description_tokens(inp.corpus))
    return tfidf.term_idf(counts, tfidf.document_count(inp.corpus))


def tfidf_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the unit-length TF-IDF postings once, clustered by row, and reads them back."""
    inp = CatalogInputs(spark, data_dir)
    postings = tfidf.corpus_postings(inp.corpus)
    path = sinks.output_dir(spark, "tfidf_vectors", out_dir)
    written = sinks.write_parquet(postings.repartition("row_id").sortWithinPartitions("row_id", "term"), path)
    return written.select("row_id", "term", "weight")


def tfidf_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and distinct terms of the term-weight matrix."""
    inp = CatalogInputs(spark, data_dir)
    counts = tfidf.term_counts(tfidf.description_tokens(inp.corpus))
    terms = counts.select("term").distinct().agg(F.count(F.lit(1))).scalar()
    return inp.corpus.agg(F.count(F.lit(1)).alias("documents")).select(
        "documents", terms.alias("terms")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Corpus size and an HLL sketch estimate of the vocabulary (no distinct shuffle)."""
    inp = CatalogInputs(spark, data_dir)
    tokens = tfidf.description_tokens(inp.corpus)
    terms = tokens.select(F.explode(F.array_distinct(unigrams_and_bigrams("tokens"))).alias("term"))
    estimate = terms.agg(F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_k))).scalar()
    return inp.corpus.agg(F.count(F.lit(1)).alias("documents")).select(
        "documents", estimate.alias("terms_approx")
    )


def cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every ordered pair of corpus rows sharing a term, diagonal included."""
    inp = CorpusInputs(spark, data_dir)
    return sim.all_pair_scores(inp.postings)


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus title each title request's pattern matches."""
    inp = CatalogInputs(spark, data_dir)
    return sim.title_search(tables.read_title_requests(spark, data_dir), inp.corpus)


def title_search_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matches of ``title_search``, found through an index of the titles' letter triples."""
    return sim.title_search_indexed(tables.read_title_requests(spark, data_dir), index_titles(CatalogInputs(spark, data_dir).corpus))


def title_search_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus titles that hold a request's text but for one or two typing errors."""
    return typos.title_search_typos(tables.read_title_requests(spark, data_dir), CatalogInputs(spark, data_dir).corpus)


def write_title_index(spark: SparkSession, data_dir: str, path: str) -> TitleIndex:
    """Stores an index of the corpus titles, which ``resolve_seed`` and the jobs that answer title requests can read."""
    add_titles(CatalogInputs(spark, data_dir).corpus, path)
    return read_title_index(spark, path)


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows whose title equals a request's text exactly."""
    inp = CatalogInputs(spark, data_dir)
    return sim.title_lookup(tables.read_title_requests(spark, data_dir), inp.corpus)


def resolve_seed(spark: SparkSession, data_dir: str, titles_path: str | None = None) -> DataFrame:
    """The first matching corpus title of each title request."""
    inp = CorpusInputs(spark, data_dir, titles_path=titles_path)
    return sim.resolve_seeds(inp.title_requests, inp.corpus_table, inp.title_index)


def unmatched_title_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title requests without a seed, and why."""
    inp = CorpusInputs(spark, data_dir)
    return sim.unmatched_requests(inp.title_requests, inp.seeds)


def cosine_to_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive cosine of every corpus row to each request's seed."""
    inp = CorpusInputs(spark, data_dir)
    scores = sim.seed_scores(inp.seed_ids, inp.postings)
    # The few request ids go to the scores, which are too many to be shuffled.
    return scores.join(F.broadcast(inp.seeds.select("request_id", "seed_row_id")), "seed_row_id").select(
        "request_id", "row_id", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions 2 to 31 of each request's seed ordering by cosine."""
    inp = CorpusInputs(spark, data_dir)
    return inp.seeds.select("request_id", "seed_row_id").join(inp.neighbours(), "seed_row_id").select(
        "request_id", "neighbour_rank", "row_id", "score", "title", "vote_count", "vote_average", "year"
    )


def neighbour_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's local vote threshold and mean truncated rating over its neighbours."""
    inp = CorpusInputs(spark, data_dir)
    local = sim.neighbour_priors(inp.neighbours())
    return inp.seeds.select("request_id", "seed_row_id").join(local, "seed_row_id").select(
        "request_id", "m_local", "c_local"
    )


def recommend_similar_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    catalog_path: str | None = None, weights_path: str | None = None, titles_path: str | None = None,
) -> DataFrame:
    """Answers every title request with ten similar, well-rated titles.

    Writes the answers (clustered by request id) and, beside them, the
    requests that got no seed with the reason; returns the answers.  Given the written
    catalog, term weights and title index, it parses, tokenises and indexes nothing anew.
    """
    inp = CorpusInputs(spark, data_dir, catalog_path, weights_path, titles_path)
    path = sinks.output_dir(spark, "recommend_similar_batch", out_dir)
    sinks.write_parquet(sim.unmatched_requests(inp.title_requests, inp.seeds), f"{path}/unmatched")
    answers = inp.answers().repartition("request_id").sortWithinPartitions("request_id", "rank")
    return sinks.write_parquet(answers, f"{path}/answers")


def credit_features(catalog: DataFrame, corpus: DataFrame, credits: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(row_id, term, weight, df)``: the distinct genres, people and keywords of each corpus row.

    Each of a row's n features weighs one over the root of n, so that the products
    of two rows' weights add up to their cosine.  A name in two of the lists is two features.
    """
    ids = corpus.select("row_id", F.col("id").alias("tmdbId"))
    named = lambda df, kind, names: df.select(
        "row_id", F.explode(F.transform(F.filter(names, lambda n: n.isNotNull()), lambda n: F.concat(F.lit(f"{kind}:"), n))).alias("term")
    )
    people, words = ids.join(credits, "tmdbId"), ids.join(keywords, "tmdbId")
    features = (
        named(catalog.join(ids, "row_id", "left_semi"), "genre", F.col("genres"))
        .unionByName(named(people, "cast", F.col("cast.name"))).unionByName(named(people, "crew", F.col("crew.name")))
        .unionByName(named(words, "keyword", F.col("keywords"))).distinct()
    )
    frequency = features.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    size = F.count(F.lit(1)).over(Window.partitionBy("row_id"))
    return features.join(frequency, "term").select("row_id", "term", (1 / F.sqrt(size)).alias("weight"), "df")


def _by_credits(spark: SparkSession, data_dir: str) -> CorpusInputs:
    """Inputs whose postings are genres, people and keywords instead of weighted terms."""
    inp = CorpusInputs(spark, data_dir)
    credits, keywords = (tables.read_table(spark, data_dir, t) for t in ("credits", "keywords"))
    inp.postings = sinks.materialize(credit_features(inp.catalog, inp.corpus_table, credits, keywords))
    return inp


def recommend_by_credits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers every title request with ten well-rated titles that share genres, people and keywords with the seed."""
    inp = _by_credits(spark, data_dir)
    answers = inp.answers().repartition("request_id").sortWithinPartitions("request_id", "rank")
    return sinks.write_parquet(answers, sinks.output_dir(spark, "recommend_by_credits", out_dir))


def recommend_similar(spark: SparkSession, data_dir: str, pattern: str = "copper fox") -> DataFrame:
    """Ten similar, well-rated titles for one typed pattern."""
    inp = CorpusInputs(spark, data_dir)
    inp.title_requests = spark.createDataFrame(
        [(0, pattern)], "request_id long, pattern string"
    )
    return inp.answers().drop("request_id")


def recommend_similar_local_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar-title answers scored with each request's local threshold and mean."""
    return CorpusInputs(spark, data_dir).answers(priors="local")


def recommend_similar_excluding_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar-title answers whose neighbours leave out the seed row itself."""
    return CorpusInputs(spark, data_dir).answers(exclude="seed")


def similar_for_every_item(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ten recommendations for every corpus row as seed, written keyed by seed."""
    inp = CorpusInputs(spark, data_dir)
    pairs = sim.all_pair_scores(inp.postings, best=31).select(
        F.col("row_a").alias("seed_row_id"), F.col("row_b").alias("row_id"), "score"
    )
    return _write_for_every_item(inp, pairs, sinks.output_dir(spark, "similar_for_every_item", out_dir))


def _write_for_every_item(inp: CorpusInputs, scores: DataFrame, path: str) -> DataFrame:
    """Ranks the ten best neighbours of every corpus row and writes them keyed by seed."""
    m, c = inp.prior_values
    seed_ids = inp.corpus_table.select(F.col("row_id").alias("seed_row_id"))
    near = sim.nearest_neighbours(seed_ids, scores, inp.corpus_table)
    recs = sim.rerank(sim.with_attributes(near, inp.corpus_table), m, c).select(
        "seed_row_id", "rank", "row_id", "vote_count", "vote_average", "weighted_rating"
    )
    return sinks.write_parquet(recs.repartition("seed_row_id").sortWithinPartitions("seed_row_id", "rank"), path)


def similar_for_every_item_top_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, weights_path: str | None = None
) -> DataFrame:
    """The result of ``similar_for_every_item``, at a cost that stays bearable as the corpus grows.

    Reads the term weights that ``tfidf_vectors`` has written to ``weights_path``, and writes them first without one.
    """
    path = sinks.output_dir(spark, "similar_for_every_item_top_terms", out_dir)
    if weights_path is None:
        weights_path = f"{path}/weights"
        tfidf_vectors(spark, data_dir, weights_path)
    inp = CorpusInputs(spark, data_dir, weights_path=weights_path)
    return _write_for_every_item(inp, best_pair_scores(inp.postings, k=31), f"{path}/recommendations")


def credits_for_every_item(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten recommendations for every corpus row as seed, by shared genres, people and keywords, written keyed by seed."""
    inp = _by_credits(spark, data_dir)
    return _write_for_every_item(inp, best_pair_scores(inp.postings, k=31), sinks.output_dir(spark, "credits_for_every_item", out_dir))


def compare_similar_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tells which similar titles please users more: those by description or those by credits.

    For each method and rank it looks at users who like the seed and have rated the recommended title.  A ``lift``
    above 1 says that they like it more often than what else they have rated.
    """
    path = sinks.output_dir(spark, "compare_similar_titles", out_dir)
    methods = {
        "description": similar_for_every_item_top_terms(spark, data_dir, f"{path}/description"),
        "credits": credits_for_every_item(spark, data_dir, f"{path}/credits"),
    }
    found = [recs.select(F.lit(method).alias("method"), "rank", "seed_row_id", "row_id") for method, recs in methods.items()]
    inp = CorpusInputs(spark, data_dir)
    ids = inp.corpus_table.select("row_id", "id")
    seeds = ids.select(F.col("row_id").alias("seed_row_id"), F.col("id").alias("seed_id"))
    recommended = found[0].unionByName(found[1]).join(ids, "row_id").join(seeds, "seed_row_id")
    return opinions_by_rank(recommended, inp.links, current_ratings(tables.read_ratings(spark, data_dir)))


def approx_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 30 positive neighbours per request, looked for on the seed's heaviest terms."""
    inp = CorpusInputs(spark, data_dir)
    near = sim.approximate_neighbours(inp.seed_ids, inp.postings)
    return inp.seeds.select("request_id", "seed_row_id").join(near, "seed_row_id").select(
        "request_id", "row_id", "score"
    )


def _stop_list_sql() -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in english_stop_words()) + "]"


# Equivalent SQL (DuckDB) of the corpus and TF-IDF queries, over the tables as views.
_TEXT_SQL = f"""
docs AS (
  SELECT row_id,
         list_filter(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{Nd}}_]{{2,}}'),
                     lambda t: NOT list_contains({_stop_list_sql()}, t)) AS tokens
  FROM corpus
),
terms AS (
  SELECT row_id, unnest(list_concat(tokens,
           list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS term
  FROM docs
),
counts AS (SELECT row_id, term, count(*) AS count FROM terms GROUP BY row_id, term),
idf AS (
  SELECT term, count(*) AS df,
         ln((1 + (SELECT count(*) FROM corpus)) / (1 + count(*))) + 1 AS idf
  FROM counts GROUP BY term
),
raw_weights AS (SELECT c.row_id, c.term, c.count * i.idf AS w FROM counts c JOIN idf i USING (term)),
weights AS (
  SELECT row_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY row_id)) AS weight FROM raw_weights
)
"""
RESTRICT_TO_LINKS_SQL = with_catalog(
    "SELECT row_id, id, title, description, year, vote_count, vote_average FROM corpus"
)
DESCRIPTION_TOKENS_SQL = with_catalog(
    f", {_TEXT_SQL.strip()}\nSELECT row_id, tokens FROM docs".replace("\\p{Nd}", "\\p{N}")
)
TERM_COUNTS_SQL = with_catalog(f", {_TEXT_SQL.strip()}\nSELECT row_id, term, count FROM counts")
TERM_IDF_SQL = with_catalog(f", {_TEXT_SQL.strip()}\nSELECT term, df, idf FROM idf")
TFIDF_VECTORS_SQL = with_catalog(f", {_TEXT_SQL.strip()}\nSELECT row_id, term, weight FROM weights")
TFIDF_SHAPE_SQL = with_catalog(
    f", {_TEXT_SQL.strip()}\nSELECT (SELECT count(*) FROM corpus) AS documents, (SELECT count(*) FROM idf) AS terms"
)
COSINE_PAIRS_SQL = with_catalog(f"""
, {_TEXT_SQL.strip()}
SELECT a.row_id AS row_a, b.row_id AS row_b, sum(a.weight * b.weight) AS score
FROM weights a JOIN weights b USING (term) GROUP BY a.row_id, b.row_id
""")
TITLE_LOOKUP_SQL = with_catalog("""
, reqs AS (SELECT DISTINCT request_id, pattern FROM title_requests)
SELECT r.request_id, c.row_id FROM reqs r JOIN corpus c ON r.pattern = c.title
""")
