"""Judge URLs by pattern rules that are indexed by their rarest token.

A rule is written ``host/path`` (the host and all its subdomains, paths that
start like this) or as text with ``*`` for anything and ``^`` for a separator
or either end.  Every rule is filed under the token of its literal text that
occurs in the fewest URLs.  A URL looks up its own tokens, and only the rules
found this way run their regular expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOST_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Words in host names that mark adult, gambling and spam pages.
SPAM_PATTERNS = (
    ("^adult^", "block"),
    ("^cheap^pills^", "block"),
    ("^casino^", "block"),
    ("^free^money^", "block"),
    ("^porn^", "block"),
    ("^xxx^", "block"),
    ("^warez^", "block"),
)

_TOKEN = "[a-z0-9]+"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark, host_rules=HOST_RULES, patterns=SPAM_PATTERNS) -> DataFrame:
    """``rule``, ``verdict``, ``by_host`` and ``regex`` of each rule.  A URL is
    matched as host, path and a line break in between."""
    rows = spark.createDataFrame(
        [(r, v, True) for r, v in host_rules] + [(r, v, False) for r, v in patterns], "rule string, verdict string, by_host boolean"
    ).dropDuplicates(["rule", "by_host"])
    quoted = F.regexp_replace("rule", r"([\\.\[\]{}()+?$|])", r"\\$1")
    by_host = F.concat(F.lit(r"(?s)^([^\n]*\.)?"), F.regexp_replace(quoted, "^([^/]*)/", "$1\n/"))
    by_text = F.concat(F.lit("(?s)"), F.regexp_replace(F.regexp_replace(quoted, r"\*", ".*"), r"\^", "(^|[^a-z0-9]|\\$)"))
    return rows.withColumn("regex", F.when(F.col("by_host"), by_host).otherwise(by_text))


def _whole_tokens(rules: DataFrame) -> DataFrame:
    """The tokens of each rule that a matching URL must hold as whole tokens:
    those with a separator or a fixed end on both sides."""
    text = F.when(F.col("by_host"), F.concat(F.lit("^"), F.regexp_replace("rule", "[^/]*$", ""))).otherwise(F.col("rule"))
    tokens = F.regexp_extract_all(text, F.lit(f"(?<=[^a-z0-9*])({_TOKEN})(?=[^a-z0-9*])"), F.lit(1))
    return rules.withColumn("token", F.explode_outer(F.array_distinct(tokens)))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` with ``rule`` and ``verdict`` of the longest host rule that fits
    it (null without one), and ``by_pattern``: the verdict of the longest other
    rule.  ``urls`` has different values of ``url``."""
    parts = urls.select("url", F.concat_ws("\n", host_of(F.col("url")), path_of(F.col("url"))).alias("target"))
    # The empty token finds rules that have no whole token.
    tokens = parts.withColumn("token", F.explode(F.array_distinct(F.array_append(F.regexp_extract_all(F.lower("target"), F.lit(_TOKEN), F.lit(0)), ""))))
    wanted = _whole_tokens(rules)
    counts = tokens.join(wanted.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("uses"))
    index = (
        wanted.join(counts, "token", "left")
        .groupBy("rule", "by_host", "verdict", "regex")
        .agg(F.coalesce(F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")), F.lit("")).alias("token"))
    )
    best = lambda column, by_host: F.max(F.when(F.col("by_host") == by_host, F.struct(F.length("rule").alias("size"), "rule", "verdict"))).getField(column)
    return (
        tokens.join(index, "token")
        .filter(F.expr("target rlike regex"))
        .groupBy("url")
        .agg(best("rule", True).alias("rule"), best("verdict", True).alias("verdict"), best("verdict", False).alias("by_pattern"))
    )


def judge_urls(pages: DataFrame, url: str = "url", rules: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest host rule decides, then the longest text pattern, and a URL
    that no rule fits is allowed.  A null URL or one without ``://`` has an
    empty host and path.  Rows and other columns come back unchanged, repeated
    rows too; columns named like the new ones are replaced.  Each different
    URL is matched once, however many pages have it."""
    results = ("host", "path", "rule", "verdict")
    rules = rule_table(pages.sparkSession) if rules is None else rules
    found = match_rules(pages.select(F.col(url).alias("url")).filter("url is not null").distinct(), rules)
    # Joined on another form of the URL than the one grouped by, so that a very frequent URL can be split.
    keyed = found.select(F.concat(F.lit("="), "url").alias("_url_key"), F.struct("rule", "verdict", "by_pattern").alias("_found"))
    rows = pages.withColumn("_url_key", F.concat(F.lit("="), F.col(url))).join(keyed, "_url_key", "left")
    return rows.select(
        *[f"`{c}`" for c in pages.columns if c not in results],
        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", "_found.by_pattern", F.lit("allow")).alias("verdict"),
    )
