"""URL filter: rules found by their rarest literal token, judged by regular expression.

Testing every rule on every URL doesn't scale.  Here each rule is filed under
the one of its words that occurs in the fewest URLs.  A URL's words fetch the
rules filed under them, and only these are tried.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import small_if_counted
from reelrank.sources.sinks import materialize
from reelrank.sources.tables import read_table

#: Verdict, host and path beginning of the rules for parts of the web.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Words that mark unwanted hosts: a host with one of them, alone or between hyphens, is blocked if no site rule fits.
UNWANTED_WORDS = (
    "ads", "adult", "bet", "betting", "casino", "gambling", "malware", "phishing", "pills", "poker", "porn", "sex", "spam",
    "torrent", "viagra", "warez", "xxx",
)
TOKEN = "[^0-9A-Za-z]+"
RULE_SCHEMA = "rule string, verdict string, host_pattern string, path_start string, words array<string>, priority int, general boolean"


def site_rule(verdict: str, host: str, path: str) -> tuple:
    """A rule for a host, its subdomains and the paths that begin with ``path``; the longest one that fits wins."""
    return host + path, verdict, rf"(?s)^(?:.*\.)?{re.escape(host)}\z", path, _words(host), len(host + path), False


def word_rule(word: str) -> tuple:
    """A rule that blocks hosts with a word in their name, whatever the path; any site rule goes before it."""
    return word, "block", rf"(?s)^(?:.*[.-])?{re.escape(word)}(?:[.-].*)?\z", "", _words(word), 0, True


def _words(text: str) -> list[str]:
    return sorted({w for w in re.split(TOKEN, text) if w})


def default_rules() -> list[tuple]:
    return [site_rule(*r) for r in SITE_RULES] + [word_rule(w) for w in UNWANTED_WORDS]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_hosts_and_paths(places: DataFrame, rules: Iterable[tuple]) -> DataFrame:
    """Verdicts for the distinct ``host`` and ``path`` pairs of ``places`` that a rule fits.

    Words are counted over ``places`` first, to file each rule under its rarest one.
    """
    spark = places.sparkSession
    listed = spark.createDataFrame(list(rules), RULE_SCHEMA)
    words = places.select("host", "path", F.explode(F.array_distinct(F.split("host", TOKEN))).alias("word"))
    literals = listed.select("rule", F.explode("words").alias("word"))
    known = small_if_counted(literals.select("word").distinct())
    seen = words.join(known, "word").groupBy("word").agg(F.count(F.lit(1)).alias("urls"))
    rarest = (
        literals.join(seen, "word", "left").groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word")).alias("rarest"))
        .select("rule", F.col("rarest.word").alias("word"))
    )
    filed = small_if_counted(materialize(listed.drop("words").join(rarest, "rule")))
    fitting = words.join(filed, "word").where(F.expr("startswith(path, path_start) and host rlike host_pattern"))
    best = F.max(F.struct("priority", "rule", "verdict", "general")).alias("best")
    return fitting.groupBy("host", "path").agg(best).select(
        "host", "path",
        F.when(~F.col("best.general"), F.col("best.rule")).alias("rule"),
        F.col("best.verdict").alias("verdict"),
        F.when(F.col("best.general"), F.col("best.rule")).alias("unwanted_word"),
    )


def judge_urls(pages: DataFrame, rules: Iterable[tuple] | None = None) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the site ``rule`` that decides and the ``verdict``.

    Without a site rule, hosts named by an unwanted word are blocked and all others allowed.
    A URL that is null or has no ``://`` has an empty host and path and is allowed.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judge_hosts_and_paths(placed.select("host", "path").distinct(), default_rules() if rules is None else rules)
    return placed.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"), "unwanted_word"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
