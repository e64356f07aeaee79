"""Packing, ranked search and hard negatives against brute force on small made-up rows."""

import itertools
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martflow.llm import hard_negatives, lexical_search, packing

WORDS = "the river runs past old mills and quiet fields where herons wait for fish in cold clear water".split()


def prose(seed, n=120):
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(9) or ''}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids and texts, empty and long texts, ties, repeated rows; other columns clash with inner names."""
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(2, 1500)), (4, "<|endoftext|> River"), (5, prose(3)), (5, prose(3)), (6, None), (7, ""), (8, " \t"), (None, prose(4)), (None, None),
             (9, "x" * 5000), (10, prose(5, 30_000)), (11, "RIVER river ÄÄ \u3000é"), *((i, prose(i, i % 90)) for i in range(20, 320))]
    return spark.createDataFrame([(i, t, "x", 1, 0) for i, t in texts], "doc_id long, text string, ids string, place int, n int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_are_whole_and_fit(docs, spark, tmp_path, tokenizer):
    packing.token_pieces(docs, tokenizer).write.parquet(str(tmp_path / "pieces"))
    pieces = spark.read.parquet(str(tmp_path / "pieces"))
    packed = packing.pack_pieces(pieces)
    whole = Tokenizer.from_file(tokenizer)
    expected = Counter()
    for r in docs.collect():
        ids = [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]
        at = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected.update((r.doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(itertools.pairwise(at)))
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1] and sum(n for _, n in parts) <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 1024 + 1
    made = packing.packed_sequences(pieces, packed).collect()
    assert len(made) == len(sequences) and all(len(s.ids) == 4 * s.n_tokens for s in made)
    assert all(zlib.crc32(s.ids[4 * p.offset:4 * (p.offset + p.length)]) in {e[4] for e in expected} for s in made for p in s.pieces)


def test_fast_and_plain_encoders_agree(tokenizer, tmp_path):
    (tmp_path / "alone.json").write_text(open(tokenizer, encoding="utf-8").read(), encoding="utf-8")
    fast, plain = packing.encoder(tokenizer), packing.encoder(str(tmp_path / "alone.json"))
    for text in ["", "it's  a <|endoftext|>\n\n x", "語 é\u0301 \U0001f600 \x1c\x85 \u3000", " " * 3000, "ab" * 9000, prose(7)]:
        assert fast(text).tolist() == plain(text).tolist()


def test_fullest_sequence_closes_first():
    assert packing.best_fit([6, 5, 4, 4], 10, most_open=1) == ([0, 1, 1, 2], [0, 0, 5, 0])
    assert packing.best_fit([6, 5, 4, 4], 10) == ([0, 1, 0, 1], [0, 0, 6, 5])
    assert packing.best_fit([6, 5, 5, 4], 10, most_open=2) == ([0, 1, 1, 0], [0, 0, 5, 6])


def best_by_formula(docs, items, top=10):
    """The ranking straight from its formula."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(split(t))) for i, t in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    n_docs, n_words = len(held), sum(n for _, _, n in held)
    having = Counter(w for _, c, _ in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in held:
            m = 10 + 90 * n * n_docs // n_words
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(split(text)) if w in c)
            if s > 0:
                scores.append((-s, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]
    return out


def test_search_equals_its_formula(docs, spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 700)
    monkeypatch.setattr(lexical_search, "_PART", 1000)
    items = [(1, prose(1, 60)), (2, "RIVER, ÄÄ"), (3, None), (4, "nowhere"), (5, "  "), (6, prose(30) + prose(99, 400)), (None, "mills9 mills8")]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.search(docs, asked).collect()
    expected = best_by_formula([(r.doc_id, r.text) for r in docs.collect()], items)
    assert len(expected) >= 40 and Counter(map(tuple, found)) == Counter(expected)


def negatives_by_formula(rows, positives=5, negatives=3):
    rows = [(i, label, np.floor(256 * np.array(v, float))) for i, label, v in rows if label is not None and v is not None and None not in v and np.isfinite(v).all()]
    width = max(len(v) for *_, v in rows)
    held = np.array([np.pad(v, (0, width - len(v))) for *_, v in rows])
    out = []
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % 50:
            continue
        scores = (held @ held[a]).astype(int).tolist()
        ranked = sorted((-s, r[0], i) for i, (s, r) in enumerate(zip(scores, rows)))
        for p, name, _ in [x for x in ranked if rows[x[2]][1] == label and x[2] != a][:positives]:
            hard = [(n, i) for n, i, at in ranked if rows[at][1] != label and -50 * p <= -100 * n <= -95 * p][:negatives]
            out += [(anchor, name, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)]
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 9))
    rows = [(i, int(rng.integers(3)), (centres[i % 12] + spread * rng.normal(size=9)).tolist()) for i in range(1000)]
    rows[100] = (100, 1, [0.0] * 9)
    rows[200:206] = [(200, None, rows[0][2]), (201, 1, None), (202, 1, [None] * 9), (203, 1, [float("nan")] * 9), (204, 1, [float("inf")] * 9), (205, 2, [0.5, 3.0])]
    rows += [rows[50], rows[51], (50, 2, rows[7][2])]  # repeated rows and a repeated id
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, row int")
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()
    expected = negatives_by_formula(rows)
    assert len(expected) > 100 and Counter(map(tuple, found)) == Counter(expected)


def test_close_clusters_are_searched_in_part():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 16)) * 256
    vectors = np.floor(centres[np.arange(4000) % 8] + rng.normal(size=(4000, 16)))
    books = hard_negatives.learn_codes(vectors[:, :8]), hard_negatives.learn_codes(vectors[:, 8:])
    cells = hard_negatives.Cells(vectors, books)
    seen = 0
    for at, scores, limit in cells.visit(vectors[0]):
        seen += len(at)
        if limit < np.sort(scores)[-5]:
            break
    assert seen < 2000


def test_empty_tables(docs, spark, tokenizer):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert packing.pack_pieces(packing.token_pieces(none, tokenizer)).count() == 0
    assert lexical_search.search(none, items).count() == lexical_search.search(docs, items.where("false")).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0).count() == 0
