"""Language identification with a Bloom filter that answers for all languages at once.

The filter is bit-sliced: each of its positions holds one bit for every language.
A three-letter sequence is looked up at a few positions, and the bits that all of
them share name the languages in whose typical sequences it occurs.  For a text,
each language's hits are counted, corrected for the hits its slice would give by
chance, and the language with the most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.frames import whole_texts
from martflow.llm.kernels import code_points, is_letter, mix, offsets, packed, window_hashes

UNKNOWN = "und"
GRAM = 3
POSITIONS = 1 << 18
HASHES = 3


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's letter sequences, and where each text's begin and end.

    Letters are lower-cased and everything else counts as a gap; a sequence has two letters at least.
    """
    codes = code_points("\n".join(texts).lower() + "\n") if texts else np.zeros(0, np.uint32)
    # Lower case can be longer than the text it came from.
    lengths = np.fromiter((len(t) if t.isascii() else len(t.lower()) for t in texts), np.int64, len(texts)) + 1
    letters = is_letter(codes)
    hashes = window_hashes(np.where(letters, codes, 0), GRAM)
    count = letters.astype(np.int8)
    count[:-1] += letters[1:]
    count[:-2] += letters[2:]
    real = count >= 2
    return hashes[real], offsets(real)[offsets(lengths)]


@dataclass
class LanguageFilter:
    """``slices``: for each position and 64 languages a word of bits.  ``chance``: how often a language's bits agree by accident."""

    languages: list[str]
    slices: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, members: np.ndarray) -> LanguageFilter:
        """``members``: the index of the language in which each hash is typical."""
        slices = np.zeros((POSITIONS, max(1, -(-len(languages) // 64))), np.uint64)
        for at in cls.positions(hashes):
            np.bitwise_or.at(slices, (at, members // 64), np.uint64(1) << (members % 64).astype(np.uint64))
        full = np.array([((slices[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, slices, full**HASHES)

    @staticmethod
    def positions(hashes: np.ndarray) -> list[np.ndarray]:
        return [(hashes >> np.uint64(18 * i) & np.uint64(POSITIONS - 1)).astype(np.int64) for i in range(HASHES)]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, share of the evidence that speaks for it, and share of the text's sequences that it knows."""
        best, score, known = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
        for a, b in packed(texts) if self.languages else ():
            hashes, limits = grams(texts[a:b])
            total = np.maximum(1, np.diff(limits))
            first, *rest = self.positions(hashes)
            masks = self.slices[first]
            for at in rest:
                masks &= self.slices[at]
            hits = np.stack([np.diff(offsets((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1))[limits]) for i in range(len(self.languages))], axis=1)
            real = np.maximum(0, (hits - total[:, None] * self.chance) / (1 - self.chance))
            top = real.argmax(axis=1)
            most = real[np.arange(b - a), top]
            best[a:b], score[a:b], known[a:b] = top, most / np.maximum(real.sum(axis=1), 1e-9), np.minimum(1, most / total)
        lettered = [any(map(str.isalpha, t)) for t in texts]
        return [self.languages[i] if i >= 0 and ok else UNKNOWN for i, ok in zip(best, lettered)], np.where(lettered, score, 0.0), np.where(lettered, known, 0.0)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 20_000, typical: int = 20_000, rival: float = 4.0) -> LanguageFilter:
    """Build the filter from rows whose language is given.

    ``sample`` bounds about how many documents of each language are learnt from,
    chosen by a hash of their text.  A rare language is learnt from all it has, and
    every one from the text with the least hash at least.  A sequence is typical of a language if its share there is at
    least 1/``rival`` of its share in any other; each language keeps its
    ``typical`` most frequent ones, which bounds what reaches the driver.
    """
    rows = docs.select(F.coalesce(docs[text], F.lit("")).alias("text"), docs[lang].cast("string").alias("lang")).where("lang is not null")
    rows = rows.withColumn("spot", F.pmod(F.xxhash64("text"), F.lit(1_000_000)))
    bounds = rows.groupBy("lang").agg(F.greatest(F.min("spot"), F.ceil(sample * 1_000_000 / F.count("*")) - 1).alias("last"))
    rows = rows.join(F.broadcast(bounds), "lang").where("spot <= last").select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = np.array(batch["lang"].to_pylist(), object), batch["text"].to_pylist()
            for name in sorted(set(names)):
                own = [t for t, n in zip(texts, names) if n == name]
                found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(grams(own[a:b])[0] for a, b in packed(own))]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    counts = rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    top = shares.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).where(F.col("share") * rival >= F.col("most"))
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= typical)
    found = top.select("lang", "gram").toPandas()
    languages = sorted(found["lang"].unique())
    return LanguageFilter.build(languages, found["gram"].to_numpy(np.int64).view(np.uint64), found["lang"].map({n: i for i, n in enumerate(languages)}).to_numpy(np.int64))


def identify_language(docs: DataFrame, model: LanguageFilter, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_key, lang_pred, score, known`` of each row.

    A text that is null or has no letter gets ``und``, as does every text if no
    language was learnt.  Ties go to the first language by name.  ``text_key``
    tells apart rows that share an id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, known = model.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(names, pa.string()), pa.array(score), pa.array(known)], ["doc_id", "text_key", "lang_pred", "score", "known"])

    rows = whole_texts(docs, doc_id, text).withColumn("text_key", F.xxhash64("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, lang_pred string, score double, known double")


def keep_known_languages(docs: DataFrame, model: LanguageFilter, text: str = "text", least_known: float = 0.1) -> DataFrame:
    """The rows, all columns, whose language is identified and knows at least ``least_known`` of the text's letter sequences."""
    @F.pandas_udf("boolean")
    def known(texts):
        import pandas as pd

        names, _, share = model.predict(texts.tolist())
        return pd.Series([n != UNKNOWN and s >= least_known for n, s in zip(names, share)])

    return docs.where(known(F.coalesce(docs[text].cast("string"), F.lit(""))))
