"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes the documents that the one before kept and hands on documents
with the same columns; the last gives their tokens.  Between stages the documents
are written as Parquet, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martflow.llm import exact_duplicates, language, mixture, near_duplicates, tokens
from martflow.llm.queries import turn_weight
from martflow.plans.staging import stage
from martflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those in none of the languages that the labelled documents have."""
    return language.keep_known_languages(docs, language.learn_languages(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the documents that differ in white space at most."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each class of similar documents."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that the sources get their weights; some come twice, as a second pass, and some not at all."""
    return mixture.mixed_rows(mixture.plan_mix(docs, turn_weight, share=1.5))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.encode_documents(docs, path).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
