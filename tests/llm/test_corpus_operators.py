"""The corpus operators on small made-up rows, against plain versions of the same task."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.llm import archive, exact_duplicates, fingerprints, frames, kernels, language, mixture, near_duplicates, surrogates, tokens, toxicity, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, row string, kept int"
WORDS = "the river runs past old mills and quiet fields where herons wait for fish in cold clear water near stone bridges".split()


def prose(seed, n=120):
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(50)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids and texts, empty and long texts, repeated rows, equal and similar texts; ``row`` and ``kept`` clash with inner names."""
    near = prose(1).split()
    near[60] = "changed"
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(1).replace(" ", "\n ")), (4, " ".join(near)), (5, prose(2)), (5, prose(2)), (6, None), (7, ""), (8, " \t"),
             (None, prose(3)), (None, None), (9, "x" * 5000), (10, prose(4, 60_000)), (11, "two words"), (12, "12 34 !"), (13, "é\U0001f600 ß")]
    return spark.createDataFrame([(i, t, None if i == 5 else "en", None if i == 4 else f"s{(i or 0) % 3}", "r", 1) for i, t in texts], SCHEMA).repartition(3)


def test_tokens_equal_those_of_whole_texts(docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokens.ChunkEncoder(path).tokenizer
    found = tokens.encode_documents(docs, path).collect()
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    expected = sorted((str(i), whole.encode(t, add_special_tokens=False).ids) for i, t in texts)
    assert len(found) == docs.count()
    assert sorted({(str(r.doc_id), tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found}) == [(i, tuple(x)) for i, x in expected]
    assert all(r.decoded == whole.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False) for r in found)


def test_chunk_joins_are_exact():
    coder = tokens.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_words=50, max_chunks=2)
    odd = ["İİ. é. ́.", "<|endoftext|> x<|startoftext|>y", "\x1c\x85\xa0 x", "a., b.. 's. d's," * 900, "語。 " * 4000, prose(5, 9000)]
    for text in odd * 2:
        assert coder.encode([text])[0] == np.array(coder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_word_hashes_do_not_depend_on_place_or_slices():
    texts = [prose(6, 50_000), "", prose(7, 10), "a\tb"]
    hashes, limits = kernels.word_hashes(texts)
    words = [w for t in texts for w in t.split()]
    assert np.diff(limits).tolist() == [len(t.split()) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_fingerprints_estimate_similarity():
    a, b = prose(8, 400), prose(9, 400)
    half = a[: len(a) // 2] + b[len(b) // 2:]
    sets = [{t[i:i + 9] for i in range(len(t) - 8)} for t in (a, half)]
    got = fingerprints.fingerprints([a, half, a, "", "", "x"])
    assert abs(fingerprints.likeness(got[:1], got[1:2])[0] - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.12
    assert fingerprints.likeness(got[[0, 3, 3]], got[[2, 4, 5]]).tolist() == [1, 1, 0]


def test_edits_take_the_next_text(docs, spark):
    rows = docs.where("doc_id is not null and doc_id != 5")
    texts = sorted(((r.doc_id, r.text or "") for r in rows.collect()), reverse=True)
    expected = {}
    for (i, t), (_, after) in zip(texts, texts[1:] + texts[:1]):
        expected[i] = hashlib.sha256((t[: len(t) - len(t) // 2] + after[: len(t) // 2]).encode()).hexdigest()
    assert {r.doc_id: r.edited_sha256 for r in fingerprints.compare_edits(rows).collect()} == expected
    assert fingerprints.compare_edits(docs).count() == docs.count()


def test_language_of_unseen_texts(spark):
    makers = {"aa": "ka to mi ra su".split(), "bb": "wex qul jof dyp zun".split()}
    make = lambda lang, seed: " ".join("".join(np.random.default_rng((seed, k)).choice(makers[lang], 3)) for k in range(30))
    rows = [(i, make(lang, i), lang) for i in range(40) for lang in makers]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    names, score, known = model.predict([make("aa", 99), make("bb", 98), "", "12 !"])
    assert names == ["aa", "bb", "und", "und"] and score[:2].min() > 0.9 and known[:2].min() > 0.9


def test_rare_languages_are_learnt_from_large_tables(spark):
    rows = [(f"kato mira suka {i}", "aa") for i in range(2000)] + [("жук летит домой", "bb"), ("γάτα στο σπίτι", "cc"), ("חתול בבית", "dd")]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert model.languages == ["aa", "bb", "cc", "dd"]
    assert model.predict([text for text, _ in rows[-4:]])[0] == model.languages


def test_archives_come_back_whole(spark, tmp_path):
    html = {1: "a" * 300_000, 2: "é\r\n\r\nWARC/1.1\r\n" * 9, 3: None, 4: "", 5: "same", 6: "same", 7: "é" * 70_000}
    pages = spark.createDataFrame([(i, f"http://x.org/{i}", h, 0) for i, h in html.items()] + [(None, None, "same", 0)], "page_id long, url string, html string, keeper int")
    archive.write_archive(pages, str(tmp_path / "a"), segment=50_000)
    found = {r.page_id: r for r in archive.read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(found) == 8 and all(r.complete for r in found.values())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 4, 5: 6, None: 6}
    for i, h in html.items():
        raw = (h or "").encode()
        assert found[i].payload_bytes == len(raw) and found[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert found[i].record_type == "revisit" or bytes(found[i].payload) == raw


def test_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows = [(i, prose(i + 100, 40) + (" Vilewordum!" if i % 5 == 0 else "")) for i in range(400)]  # a made-up insult
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in rng.permutation(300).tolist()], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(texts.where("doc_id < 300"), labels)
    scores = model.score([t for _, t in rows[300:]] + ["", "vilewordum"])
    assert [s >= 0.5 for s in scores] == [i % 5 == 0 for i in range(300, 400)] + [False, True]
    assert toxicity.learn_toxicity(texts, labels.where("toxic = 0")).score(["a"])[0] < 0.01


def test_mixture_meets_targets(docs, spark):
    assert mixture.targets([10, 100, 100], [3, 1, 2], 1.0, 2.0) == pytest.approx([20, 190 / 3, 380 / 3])
    rows = spark.createDataFrame([(i, prose(i, 20), "abc"[min(2, i % 5)]) for i in range(3000)], "doc_id long, text string, source string")
    plan = mixture.plan_mix(rows, lambda i, _: (3, 1, 2)[i], share=1.5)
    got = plan.selectExpr("row.source", "target", "size * size(draws) taken", "size(draws) n").groupBy("source").agg({"target": "max", "taken": "sum", "n": "max"}).collect()
    assert all(abs(r["sum(taken)"] - r["max(target)"]) <= 20 and r["max(n)"] <= 2 for r in got)
    mixed = mixture.mixed_rows(plan)
    assert mixed.columns == rows.columns and sorted(mixed.collect()) == sorted(mixture.mixed_rows(plan).collect())
    quotas = np.array([50, 7, 0])
    assert (mixture.split_quotas(quotas, 5, np.random.default_rng(0)).sum(axis=0) == quotas).all()
    assert mixture.mixed_rows(mixture.plan_mix(docs, lambda i, _: 1, share=1.5)).columns == docs.columns


def test_exact_duplicates(docs, spark):
    bare = lambda t: re.sub(r"[\x20\x09-\x0d]", "", t or "")
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(bare(r.text), []).append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0, r.doc_id))
    for r in exact_duplicates.find_exact_duplicates(docs).collect():
        own = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (min(own)[3], len(own))
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and sorted(bare(r.text) for r in left.collect()) == sorted(groups)


def test_polynomial_fingerprints_compose():
    data = prose(11, 5000).encode()
    for cut in (0, 1, 4096, 9999, len(data)):
        first, second = exact_duplicates.fingerprint(data[:cut]), exact_duplicates.fingerprint(data[cut:])
        assert exact_duplicates.combine(first, cut, second) == exact_duplicates.fingerprint(data)


def plain_classes(texts):
    """Smallest id of each text's class, from the similarity of all pairs."""
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else {()} for i, w in texts.items()}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and label[a] != label[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_near_duplicates_equal_brute_force(docs, spark):
    base = [prose(s, 80).split() for s in range(6)]
    rows = [(1000 + 50 * s + k, " ".join(w if j != 3 * k else "edit" for j, w in enumerate(b))) for s, b in enumerate(base) for k in range(20)]
    extra = spark.createDataFrame(rows, "doc_id long, text string")
    every = docs.select("doc_id", "text").where("doc_id is not null").union(extra)
    label = plain_classes({r.doc_id: (r.text or "").split() for r in every.collect()})
    assert {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(every).collect()} == label
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id in (1, 2, 3, 4)").count() == left.where("doc_id = 5").count() == 1


def test_labels_cross_a_long_chain_in_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(near_duplicates, "stage", lambda spark, df, name: written.append(name) or frames.stage(spark, df, name))
    nodes = np.random.default_rng(3).permutation(300).tolist()
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(1000, 1001)], "a long, b long")
    found = {r["node"]: r["class"] for r in near_duplicates._spread_least(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}
    assert written.count("classes") < 15


def test_similarity_does_not_depend_on_shares(monkeypatch):
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(-200, 200, n)) for n in (0, 5, 100, 300, 300)]
    whole = near_duplicates.similarities(sets)
    monkeypatch.setattr(near_duplicates, "ELEMENTS", 50)
    assert np.array_equal(near_duplicates.similarities(sets), whole)
    assert whole[3, 4] == len(set(sets[3]) & set(sets[4])) / len(set(sets[3]) | set(sets[4]))


def test_texts_like_a_single_member_of_a_large_group_join_it(spark):
    base, texts = prose(7).split(), {}
    for k in range(480):  # one changed word each; every eighth has a follower with two more
        texts[k] = [f"new{k}" if j == k % 120 else w for j, w in enumerate(base)]
        if k % 8 == 0:
            texts[1000 + k] = [f"more{k}" if j in ((k + 40) % 120, (k + 80) % 120) else w for j, w in enumerate(texts[k])]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(rows).collect()} == plain_classes(texts)


def test_a_text_with_one_similar_text_among_many_nearly_similar_joins_it(spark):
    base = [f"word{i}" for i in range(204)]
    edited = lambda places, name: [f"{name}{i}" if i in places else w for i, w in enumerate(base)]
    # An edit changes five shingles, at the very end three; so 23 of 200 differ from the outlier, one too many, but 22 in text 99.
    texts = {k: edited({10 + k}, f"new{k}x") for k in range(99)} | {99: edited({134}, "new99x"), 200: edited({130, 150, 170, 201}, "other")}
    label = plain_classes(texts)
    assert label[200] == 0 and plain_classes({k: w for k, w in texts.items() if k != 99})[200] == 200
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(rows).collect()} == label


def test_a_text_refuted_by_its_leader_meets_those_that_others_joined_to_it(spark):
    one = np.arange(near_duplicates.COORDINATES).astype("<u2")
    two = np.where(one < 20, 9999, one).astype("<u2")
    judged = spark.createDataFrame([(5, 1, 0, 0.82), (5, 2, 0, 0.75)], "bucket long, node long, leader long, likeness double")
    classes = spark.createDataFrame([(0, 0), (2, 0)], "node long, class long")
    known = spark.createDataFrame([(1, bytearray(one.tobytes())), (2, bytearray(two.tobytes()))], "node long, one binary")
    links, _ = near_duplicates._links_to_taken(judged, classes, known, 0.8)
    assert [{r.node, r.leader} for r in links.collect()] == [{1, 2}]


def test_repeated_passages_do_not_change_estimates():
    text, passage = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("word", 104), ("more", 16)))
    one, other = near_duplicates.sketch([text, f"{text} {' '.join([passage] * 64)}"])
    sets = [set(s.tolist()) for s in near_duplicates.shingle_sets([text, f"{text} {' '.join([passage] * 64)}"])]
    assert abs((one == other).mean() - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.07


def test_refuted_links_have_others_to_spare():
    one = np.arange(near_duplicates.COORDINATES)
    two, three = one.copy(), one.copy()
    two[:40], three[20:70] = -1, -2
    links = near_duplicates.strongest_links(np.array([one, two, three]), 0.7, 0.9)
    assert {frozenset(link[:2]) for link in links} == {frozenset(p) for p in ((0, 1), (0, 2), (1, 2))}


def test_strongest_links_span_each_group():
    rng = np.random.default_rng(5)
    one, two = rng.integers(0, 9999, (2, near_duplicates.COORDINATES))
    found = np.array([one, one, two, one, two])
    assert sorted(len({i, j} & {0, 1, 3}) for i, j, _ in near_duplicates.strongest_links(found, 0.7, 0.9)) == [0, 2, 2]


def test_surrogates(spark):
    # Every person, address and number here is made up.
    text = "Mrs. Anna Smith and Mr. Smith wrote from an.na7@mail.example.org, AN.NA7@MAIL.EXAMPLE.ORG, +1 (555) 555-0100, 10.0.0.1, 4000 0000 0000 0002."
    rows = spark.createDataFrame([(1, text, 1), (2, "nothing here, 12 of 3.5", 2), (None, None, 3), (3, "", 4), (1, text, 1)], "doc_id long, text string, redrawn int")
    got = surrogates.replace_personal_data(rows, "key").collect()
    new = [r.text for r in got if r.redrawn == 1]
    assert new[0] == new[1] and sorted(r.text or "" for r in got if r.redrawn != 1) == ["", "", "nothing here, 12 of 3.5"]
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", t)))
    mail = re.findall(r"\S+@\S+(?=,)", new[0])
    assert mail[0].upper() == mail[1] and mail[0].endswith(".org") and shape(mail[0]) == shape("an.na7@mail.example.org")
    first, last, again = re.match(r"Mrs\. (\w+) (\w+) and Mr\. (\w+) wrote", new[0]).groups()
    assert first in surrogates.FIRST_NAMES["female", "latin"] and last == again != "Smith"
    assert not re.search("555-0100|10.0.0.1|4000 0000", new[0])


def test_surrogates_never_run_out_and_keep_surnames_together(spark):
    # Every person and address here is made up.
    letters = [chr(97 + i) for i in range(26)]
    mails = [f"{a}@{b}.de" for a in letters for b in letters][:400]
    people = [(f"Mrs. Ada {n} met Mr. {n}.", n) for n in (f"X{a}{b}{c}" for a in letters for b in letters for c in letters[:4])]
    crowd = [f"Mr. {a.upper()}{b} Smith" for a in letters for b in letters[:3]]
    rows = spark.createDataFrame([(i, t, 9) for i, t in enumerate([*mails, *(t for t, _ in people), *crowd])], "doc_id long, text string, n_replaced int")
    made = surrogates.replace_personal_data(rows, "key")
    assert made.columns == ["doc_id", "text", "n_replaced"]
    new = [r.text for r in made.orderBy("doc_id").collect()]
    assert len(set(new[:400])) == 400 and not set(new[:400]) & set(mails)
    met = [re.fullmatch(r"Mrs\. [\w-]+ (\w+) met Mr\. (\w+)\.", t).groups() for t in new[400:400 + len(people)]]
    assert all(a == b for a, b in met) and len(set(met)) == len(people)
    assert len(set(new[-len(crowd):])) == len(crowd) and len({t.split()[-1] for t in new[-len(crowd):]}) == 1


def test_telephone_numbers_without_brackets(spark):
    # These numbers are made up.
    text = "Call 415-555-0132, 415.555.0133 or 415 555 0134, not 12-555-0132."
    found = spark.createDataFrame([(text,)], "text string").select(surrogates.entities(F.col("text"))).first()[0]
    assert found == ["415-555-0132", "415.555.0133", "415 555 0134"]


def test_url_rules_equal_trying_all(spark):
    rules = [url_rules.site_rule(n, v) for n, v in (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"))] + list(url_rules.UNWANTED_HOSTS)
    urls = ["http://a.Example.ORG/es/x", "http://example.org/en/12?q=/es/", "http://badexample.org/es/", "https://x.org", "http://free-bets.com/a", "http://alphabets.com/", None, "no url", "http://example.org/en/1", "ftp://É.org/"]
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls * 2)], "page_id long, url string, target string")
    for r in url_rules.judge_urls(pages, rules).collect():
        fits = [x for x in rules if re.search(x.pattern, r.host + r.path)]
        best = max((x for x in fits if x.rank >= 0), key=lambda x: x.rank, default=None)
        assert r.rule == (best.name if best else None)
        assert r.verdict == (best.verdict if best else "block" if fits else "allow")


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    model = language.learn_languages(none)
    assert model.predict(["abc"])[0] == ["und"]
    assert language.keep_known_languages(docs, model).count() == 0
    for made in (exact_duplicates.drop_exact_duplicates(none), near_duplicates.drop_near_duplicates(none), fingerprints.compare_edits(none),
                 mixture.mixed_rows(mixture.plan_mix(none, lambda i, _: 1)), surrogates.replace_personal_data(none, "k"), toxicity.score_toxicity(none, toxicity.ToxicityModel())):
        assert made.count() == 0
    assert frames.whole_texts(none).columns == ["doc_id", "text"]
