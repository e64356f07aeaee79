"""The operators applied to the corpus tables of a folder, one function for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import archive, exact_duplicates, fingerprints, language, lexical_search, mixture, near_duplicates, packing, surrogates, tokens, toxicity, url_rules
from martflow.plans.staging import stage
from martflow.session import run_dir
from martflow.sources.tables import read_table

#: Sites whose pages are allowed or blocked; the longest name that fits decides.
SITE_RULES = [
    url_rules.site_rule("org/", "allow"),
    url_rules.site_rule("example.org/es/", "block"),
    url_rules.site_rule("example.org/en/1", "block"),
    url_rules.site_rule("com/fr/", "allow"),
    url_rules.site_rule("com/de/", "block"),
]
#: Whoever publishes a corpus sets a key of their own, else its surrogates could be recomputed.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "not secret")


def _fold(doc_id: str, folds: int):
    """Which of ``folds`` parts a document falls into, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.encode_documents(read_table(spark, sf_dir, "documents"), path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each document and of a half-replaced copy, with their likeness."""
    return fingerprints.compare_edits(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learnt from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.learn_languages(docs.where(_fold("doc_id", 3) != 1))
    found = language.identify_language(docs, model)
    return found.select("doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "known")


def exact_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the equal one that stays."""
    found = exact_duplicates.find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document its class of similar ones, named by the one that stays."""
    return near_duplicates.find_near_duplicates(read_table(spark, sf_dir, "documents")).select("doc_id", "class_id", "kept")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes; sources weigh 3, 1, 2 in turn and share half as many words again as there are."""
    plan = mixture.plan_mix(read_table(spark, sf_dir, "documents"), turn_weight, share=1.5)
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"))


def turn_weight(place: int, source: str | None) -> float:
    return (3.0, 1.0, 2.0)[place % 3]


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page as it comes back from the archives written of all pages."""
    path = run_dir(spark, "web-archive")
    archive.write_archive(read_table(spark, sf_dir, "pages"), path)
    return archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of them."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.learn_toxicity(docs.where(_fold("doc_id", 5) != 0), labels.where(_fold("doc_id", 5) != 0))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    docs = read_table(spark, sf_dir, "documents")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).select("doc_id", "text", "n_replaced")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the site rule that says so."""
    found = url_rules.judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), [*SITE_RULES, *url_rules.UNWANTED_HOSTS])
    return found.select("row.page_id", "host", "path", "rule", "verdict")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence of 1024 tokens, and the place in it, that each piece of a document gets."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents"), path).drop("ids")
    return packing.pack_pieces(stage(spark, pieces, "token-pieces")).drop("place")
