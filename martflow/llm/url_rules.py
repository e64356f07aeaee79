"""URL filtering with many pattern rules, of which few run on each URL.

Every rule is filed under its rarest literal token, as counted over the URLs.  A
URL is cut into tokens too; they fetch the rules filed under them, and only those
run their regular expressions.  All of it is DataFrame operations.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.plans.staging import stage

_SPLIT = "[^0-9A-Za-z]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path in one.  ``tokens`` are literal tokens of every URL that it fits.

    A rule with ``rank`` 0 or more decides by itself, the highest rank first.
    One without, -1, is a hint: its verdict holds if no ranked rule fits.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = -1


def site_rule(name: str, verdict: str) -> UrlRule:
    """Rule for a host with its subdomains and the beginning of a path, such as ``example.org/es/``; longer ones go first."""
    host, slash, path = name.partition("/")
    tokens = re.split(_SPLIT, host) + re.split(_SPLIT, slash + path)[:-1]  # the path may go on within its last token
    return UrlRule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(name)}", tuple(t for t in tokens if t), len(name))


def host_word_rule(word: str, verdict: str = "block") -> UrlRule:
    """Hint for hosts that have ``word`` between dots and hyphens."""
    return UrlRule(word, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", tuple(t for t in re.split(_SPLIT, word) if t))


#: Words of hosts that serve advertising, gambling, pills or pornography.
UNWANTED_HOSTS = tuple(map(host_word_rule, ("ads", "adserver", "doubleclick", "tracker", "bet", "bets", "betting", "casino", "poker", "pills", "viagra", "escort", "porn", "spam", "xxx")))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; empty if the URL is null or has no ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def _rules_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    kind = "array<struct<name:string,verdict:string,pattern:string,tokens:array<string>,rank:int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), kind)))


def file_rules(urls: DataFrame, rules: list[UrlRule], target: str = "target") -> DataFrame:
    """The rules with their rarest ``token``; ties go to the first by name.  A rule without tokens is filed under the empty one."""
    table = _rules_table(urls.sparkSession, rules)
    wanted = table.select(F.explode("tokens").alias("token")).distinct()
    seen = urls.select(F.explode(F.array_distinct(F.split(target, _SPLIT))).alias("token")).join(wanted, "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    tokens = table.select("*", F.explode_outer("tokens").alias("token")).join(seen, "token", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("token", F.lit("")).alias("token"))).alias("rarest")
    return tokens.groupBy("name", "verdict", "pattern", "rank").agg(rarest).select("name", "verdict", "pattern", "rank", "rarest.token")


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``row, host, path, rule, verdict`` of each row; ``row`` holds the columns of ``pages``.

    The columns are shuffled once, so leave out those that aren't needed.

    ``rule`` is the ranked rule that decided, else null.  Without one the first
    hint by name decides, else ``default``.  A null URL, or one without ``://``,
    has an empty host and path, which fit no site rule.
    """
    host, path = host_and_path(pages[url])
    rows = pages.select(F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("target", F.concat("host", "path"))
    filed = stage(pages.sparkSession, file_rules(rows, rules), "filed-rules")  # its size is known then, so a small table goes to all tasks
    tokens = F.array_distinct(F.concat(F.split("target", _SPLIT), F.array(F.lit(""))))
    found = rows.withColumn("token", F.explode(tokens)).join(filed, "token", "left")
    fits = F.expr("pattern is not null and target rlike pattern")
    ranked = F.max(F.when(fits & (F.col("rank") >= 0), F.struct("rank", "name", "verdict"))).alias("ranked")
    hint = F.min(F.when(fits & (F.col("rank") < 0), F.struct("name", "verdict"))).alias("hint")
    judged = found.groupBy("at").agg(F.first(F.struct("row", "host", "path")).alias("page"), ranked, hint)
    return judged.select("page.*", F.col("ranked.name").alias("rule"), F.coalesce("ranked.verdict", "hint.verdict", F.lit(default)).alias("verdict"))
