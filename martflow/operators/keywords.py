"""Search-text segmentation into keywords, as a Spark generator plus a dictionary join.

Latin letters and digits form tokens on their own.  A run of Han
characters has no spaces, so words may begin at each of its characters.  A table
of how words begin tells how long they can be from there on; only
substrings of these lengths are looked up.  A run in which no word occurs is kept whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import sized_broadcast

LATIN_RUN = "[a-z0-9]+"
HAN_RUN = "\\p{IsHan}+"


def search_events(pages: DataFrame) -> DataFrame:
    """Page records that come from a search: last page 'search' and a search text."""
    return (pages.where((F.col("last_page_id") == "search") & F.col("item").isNotNull())
            .select("log_id", "ts", F.col("item").alias("text")))


def keyword_tokens(searches: DataFrame, dictionary: DataFrame, keys: tuple[str, ...] = ("log_id", "ts")) -> DataFrame:
    """One row per keyword occurrence in ``text``: the keys, which tell texts apart, and ``keyword``."""
    s = searches.select(*keys, F.lower("text").alias("_t"))
    latin = s.select(*keys, F.explode(F.regexp_extract_all("_t", F.lit(LATIN_RUN), 0))
                     .alias("keyword"))
    runs = s.select(*keys, F.posexplode(F.regexp_extract_all("_t", F.lit(HAN_RUN), 0))
                    .alias("_run_no", "_run"))
    words = dictionary.select(F.col("word").alias("_cand")).where(F.length("_cand") > 0).distinct()
    beginnings = words.groupBy(F.substring("_cand", 1, 2).alias("_head")).agg(F.collect_set(F.length("_cand")).alias("_lengths"))
    starts = runs.select(*keys, "_run_no", "_run", F.explode(F.sequence(F.lit(1), F.length("_run"))).alias("_start"))
    heads = F.array_distinct(F.array(*(F.expr(f"substring(_run, _start, {n})") for n in (1, 2))))
    cands = (starts.withColumn("_head", F.explode(heads)).join(sized_broadcast(beginnings), "_head")
             .withColumn("_len", F.explode("_lengths")).where(F.col("_start") + F.col("_len") - 1 <= F.length("_run"))
             .select(*keys, "_run_no", F.expr("substring(_run, _start, _len)").alias("_cand")))
    hits = cands.join(sized_broadcast(words), "_cand")
    whole = runs.join(hits.select(keys[0], "_run_no").distinct(), [keys[0], "_run_no"], "left_anti")
    return (latin
            .unionByName(hits.select(*keys, F.col("_cand").alias("keyword")))
            .unionByName(whole.select(*keys, F.col("_run").alias("keyword"))))


def search_keywords(tokens: DataFrame) -> DataFrame:
    """Occurrences per (search, keyword)."""
    return tokens.groupBy("log_id", "keyword").agg(F.count(F.lit(1)).alias("n"))


def product_keyword_stats(stats: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Keyword counts from the names of clicked, carted and ordered products, per window.

    Each different name is cut once; a keyword counts once for a name.
    """
    sources = {"CLICK": "click_ct", "CART": "cart_ct", "ORDER": "order_ct"}
    counts = stats.where(F.col("spu_name").isNotNull()).groupBy("stt", "edt", "spu_name").agg(*[F.sum(c).alias(c) for c in sources.values()])
    names = stats.where(F.col("spu_name").isNotNull()).select("spu_name", F.col("spu_name").alias("text")).distinct()
    words = keyword_tokens(names, dictionary, ("spu_name",)).distinct()
    each = F.array(*[F.struct(F.lit(s).alias("source"), F.col(c).cast("long").alias("n")) for s, c in sources.items()])
    found = (counts.select("stt", "edt", "spu_name", F.inline(each)).where("n > 0").join(words, "spu_name")
             .groupBy("keyword", "source", "stt", "edt").agg(F.sum("n").alias("ct")))
    return found.select("keyword", "ct", "source", "stt", "edt", F.unix_millis(F.current_timestamp()).alias("ts"))


def review_keywords(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """In how many reviews of each product a keyword occurs, and in how many good ones.

    ``reviews`` has ``review``, which tells them apart, ``spu_id``, ``good`` and ``text``.
    """
    words = keyword_tokens(reviews, dictionary, ("review", "spu_id", "good")).distinct()
    return words.groupBy("spu_id", "keyword").agg(F.count("*").alias("review_ct"), F.count_if("good").alias("good_ct"))
