"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

No text is known to be harmless, so the loss on negatives is estimated: that of
all texts, less the part that the toxic ones among them contribute by the class
prior.  Where this difference turns negative the model has begun to fit the
sample, and the step goes the other way (non-negative positive-unlabelled
learning).  The classifier is linear in the presence of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import whole_texts
from martflow.llm.kernels import is_letter, packed, word_hashes


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([t.lower() for t in texts], is_letter)


@dataclass
class ToxicityModel:
    """Weights of the words, given by their sorted hashes, and the bias."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -10.0

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text and a word of the model that it has, each once."""
        pairs = [np.zeros(0, np.int64)]
        for a, b in packed(texts) if len(self.words) else ():
            found, limits = _words(texts[a:b])
            at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == found)
            pairs.append(np.unique((a + np.searchsorted(limits, hit, side="right") - 1) * len(self.words) + at[hit]))
        return np.divmod(np.concatenate(pairs), max(1, len(self.words)))

    def score(self, texts: list[str]) -> np.ndarray:
        text, word = self.present(texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(text, self.weights[word], len(texts)), -30, 30)))


def fit(toxic: np.ndarray, every: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, by Adam; the rows of both samples say which words a text has."""
    toxic, every = (np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float32) for x in (toxic, every))
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = toxic @ weights, every @ weights
        # Logistic loss: log(1 + exp(-z)) if taken as toxic, log(1 + exp(z)) if taken as harmless.
        harmless = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        slope = sigmoid(u) @ every / len(every) - prior * (sigmoid(p) @ toxic) / len(toxic)
        slope = -slope if harmless < 0 else slope - prior * (sigmoid(-p) @ toxic) / len(toxic)
        slope[:-1] += decay * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1].astype(float), float(weights[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic", sample: int = 6_000, words: int = 1_000) -> ToxicityModel:
    """Fit the classifier.

    Only labels of 1 name examples; the share of 1 among all labels is the class
    prior.  ``sample`` bounds the toxic texts and the unlabelled ones, chosen by
    hashes of id and text; the ``words`` that differ most in frequency between both
    are its features.  These bounds also limit what reaches the driver.  Without a
    label of 1 every score is near 0.
    """
    marks = labels.where(labels[toxic].isNotNull()).select(labels[doc_id].alias("doc_id"), labels[toxic].cast("int").alias("toxic")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = whole_texts(docs, doc_id, text)
    known = marks.join(texts.select("doc_id"), "doc_id").agg(F.count("*"), F.sum("toxic")).first()
    if not known[1]:
        return ToxicityModel()
    prior = min(0.9, known[1] / known[0])
    chance = lambda n, *by: F.pmod(F.xxhash64(*by, F.lit(1)), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(1, n))
    some = texts.where(chance(texts.count(), "doc_id", "text")).select("text", F.lit(0).alias("toxic"))
    # About ``sample`` ids at most, so they can go to all tasks.
    examples = F.broadcast(marks.where("toxic = 1").where(chance(known[1], "doc_id")).select("doc_id"))
    bad = texts.join(examples, "doc_id").select("text", F.lit(1).alias("toxic"))
    chosen = bad.union(some)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kind = batch["text"].to_pylist(), np.array(batch["toxic"].to_pylist())
            for k in (0, 1):
                sets = [np.zeros(0, np.uint64)]
                for t in (t for t, x in zip(found, kind) if x == k):
                    sets.append(np.unique(_words([t])[0]))
                word, n = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n * k, pa.int64()), pa.array(n * (1 - k), pa.int64())], ["word", "bad", "some"])

    sizes = dict(chosen.groupBy("toxic").count().collect())
    n_bad, n_some = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    share = (F.col("some") + 1) / (n_some + 2)
    counts = chosen.mapInArrow(count, "word long, bad long, some long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("some").alias("some"))
    top = counts.where("bad + some >= 3").select("word", ((F.col("bad") / n_bad - share) / F.sqrt(share * (1 - share) / n_bad)).alias("gap"))
    features = np.sort(np.array([r[0] for r in top.orderBy(F.desc(F.abs("gap")), "word").limit(words).collect()], np.int64).view(np.uint64))
    model = ToxicityModel(features, np.zeros(len(features)))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((batch.num_rows, len(features)), bool)
            bits[model.present(batch["text"].to_pylist())] = True
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())], ["toxic", "bits"])

    found = chosen.mapInArrow(presence, "toxic int, bits binary").toPandas().sort_values(["toxic", "bits"])
    rows = {k: np.unpackbits(np.frombuffer(b"".join(g["bits"]), np.uint8).reshape(len(g), -1), axis=1, count=len(features)) for k, g in found.groupby("toxic")}
    if len(rows) < 2:
        return ToxicityModel()
    model.weights, model.bias = fit(rows[1], rows[0], prior)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` of each row; null and empty texts get the score of a text without known words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(batch["text"].to_pylist()))], ["doc_id", "score"])

    return whole_texts(docs, doc_id, text).mapInArrow(run, "doc_id long, score double")
