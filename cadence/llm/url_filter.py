"""URL filtering with pattern rules that are indexed by their rarest literal token.

Every rule holds some literal text. Of its whole tokens, the one that the fewest
URLs contain becomes the rule's index entry. A URL's tokens fetch the rules
entered under them, and only those run their regular expression. Everything is
DataFrame functions. Rules are rows of a table, so lists of any length can be
read from wherever they are kept; they are counted before they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: More rules than this are joined by a shuffle instead of being sent to every task.
BROADCAST_RULES = 200_000

#: Rules for known sites: verdict, host (with all its subdomains), start of the path.
SITE_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]

#: Words that mark advertising, gambling, adult and spam hosts wherever they stand between separators.
UNWANTED_WORDS = ["ads", "track", "spam", "casino", "pills", "adult", "porn", "xxx", "viagra", "bets", "betting", "poker"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def site_rules(rules: DataFrame) -> DataFrame:
    """Rules from rows of verdict, host and path: for the host and its subdomains, if the URL's path starts with ``path``.

    A rule has a ``name``, a ``pattern`` for host and path, and a ``literal``: text
    that every match contains as whole tokens. ``named`` rules are reported by name
    and win over the others; among equals the longer name wins, then the longer host.
    """
    name = F.concat("host", "path")
    return rules.select(
        name.alias("name"), "verdict", F.concat(F.lit(r"^(?:[^/]*\.)?"), _quoted(name)).alias("pattern"),
        F.concat("host", F.regexp_replace("path", r"[A-Za-z0-9]+\z", "")).alias("literal"),
        F.lit(True).alias("named"), F.length("host").alias("host_length"))


def word_rules(words: DataFrame) -> DataFrame:
    """Rules from rows of verdict and word: for URLs whose host holds the word between separators."""
    word = F.col("word")
    return words.select(
        word.alias("name"), "verdict",
        F.concat(F.lit("^(?:[^/]*[^a-z0-9/])?"), _quoted(word), F.lit("(?:[^a-z0-9]|$)")).alias("pattern"),
        word.alias("literal"), F.lit(False).alias("named"), F.lit(0).alias("host_length"))


def default_rules(spark: SparkSession) -> DataFrame:
    """The standing rules for sites and unwanted words."""
    sites = _rows(spark, ["verdict", "host", "path"], SITE_RULES)
    return site_rules(sites).union(word_rules(_rows(spark, ["verdict", "word"], [(BLOCK, word) for word in UNWANTED_WORDS])))


def _rows(spark: SparkSession, names: list[str], rows: list[tuple[str, ...]]) -> DataFrame:
    structs = [F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row, strict=True)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _quoted(text: Column) -> Column:
    return F.regexp_replace(text, "([^A-Za-z0-9/])", r"\\$1")


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end; empty for a URL without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != ""))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Give every rule its ``token``: the one of its literal tokens that the fewest ``urls`` contain."""
    no_token = F.raise_error(F.concat(F.lit("rule without a literal token: "), "name"))
    tokens = _tokens(F.col("literal"))
    entries = rules.select("name", "pattern", F.explode(F.when(F.size(tokens) > 0, tokens).otherwise(no_token)).alias("token"))
    counts = (urls.select(F.explode(_tokens(F.concat("host", "path"))).alias("token"))
              .join(entries.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    rarest = (entries.join(counts, "token", "left").groupBy("name", "pattern")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token")))
    return rules.drop("literal").join(rarest, ["name", "pattern"])


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, url, host, path, rule, verdict.

    ``rules`` come from ``site_rules`` and ``word_rules``; repeated ones count
    once, and of equal rules with different verdicts the blocking one holds.
    ``rule`` is the deciding site rule, else null; then the unwanted-word rules
    decide, and ``default`` where none matches. Null URLs and URLs without
    ``://`` have an empty host and path and so match no rule. Repeated rows
    stay repeated, null ids stay null, other columns are left out, an empty
    table gives an empty one.
    """
    urls = pages.select("page_id", "url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
                        F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"))
    index = index_rules(rules.distinct(), urls)
    if rules.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES:  # the index has a row per rule
        index = F.broadcast(index)
    # The empty token matches no rule, so each row of pages has exactly one row with it: the count of copies.
    tokens = F.array_union(F.array(F.lit("")), _tokens(F.concat("host", "path")))
    fetched = urls.withColumn("url_token", F.explode(tokens)).join(
        index, (F.col("url_token") == F.col("token"))
        & F.rlike(F.concat("host", "path"), F.col("pattern")), "left")
    best = F.max(F.when(F.col("name").isNotNull(), F.struct(
        "named", F.length("name").alias("length"), "host_length", "name", "verdict")))
    judged = (fetched.groupBy("page_id", "url", "host", "path")
              .agg(best.alias("best"), F.count_if(F.col("url_token") == "").alias("copies")))
    return judged.select(
        "page_id", "url", "host", "path",
        F.when(F.col("best.named"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, with the standing site rules and unwanted words."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return filter_urls(pages, default_rules(spark)).select("page_id", "host", "path", "rule", "verdict", "url")
