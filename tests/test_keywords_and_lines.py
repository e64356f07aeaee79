"""Search segmentation and the demo line streams (made-up texts and lines)."""

import random
import re

from builders import T0
from martflow.operators import demo_joins, keywords
from martflow.sources import lines


def _tokens(spark, texts, words):
    searches = spark.createDataFrame([(i, T0, t) for i, t in enumerate(texts, start=1)],
                                     "log_id bigint, ts bigint, text string")
    dictionary = spark.createDataFrame([(w,) for w in words], "word string")
    return keywords.search_keywords(keywords.keyword_tokens(searches, dictionary))


def test_segmentation_rules(spark):
    texts = ["Mi 手机壳 PRO　pro", "小米手机", "猫狗", "!!! ☺", "ab12-cd"]
    got = {}
    for r in _tokens(spark, texts, ["小米", "手机", "米手", "手机壳"]).collect():
        got.setdefault(r.log_id, {})[r.keyword] = r.n
    assert got[1] == {"mi": 1, "手机": 1, "手机壳": 1, "pro": 2}
    assert got[2] == {"小米": 1, "米手": 1, "手机": 1}
    assert got[3] == {"猫狗": 1}
    assert 4 not in got
    assert got[5] == {"ab12": 1, "cd": 1}


def test_repeated_word_in_one_run(spark):
    got = {r.keyword: r.n for r in _tokens(spark, ["手机手机"], ["手机"]).collect()}
    assert got == {"手机": 2}


def test_sensor_parsing(spark):
    df = spark.createDataFrame([(1, "s1,1000,2.5"), (2, ""), (3, "s2,x,1"), (4, "s3,5,NaN,extra"),
                                (5, ",7,1"), (6, "s4,8")], "line_id bigint, line string")
    got = {r.line_id: (r.sensor_id, r.ts, r.vc) for r in lines.parse_sensor_lines(df).collect()}
    assert got[1] == ("s1", 1000, 2.5) and got[2] == (None, None, None)
    assert got[3] == ("s2", None, 1.0) and got[4][2] != got[4][2]
    assert got[5] == (None, 7, 1.0) and got[6] == ("s4", 8, None)
    sums = demo_joins.windowed_sum(demo_joins.valid_readings(lines.parse_sensor_lines(df))).collect()
    assert [(r.sensor_id, r.vc_sum) for r in sums] == [("s1", 2.5)]


def _beans(spark, rows):
    import datetime as dt
    at = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(i, side, at, line) for i, (side, line) in enumerate(rows, start=1)],
                               "line_id bigint, side string, arrived_at timestamp, line string")
    return lines.bean_sides(df)


def test_bean_validity_and_outer_joins(spark):
    left, right = _beans(spark, [("left", "a,n1,10"), ("left", "b,n2,20"), ("left", "a,bad, 30"),
                                 ("left", "c,n3"), ("right", "a,F,12"), ("right", "z,M,1")])
    assert left.count() == 2 and right.count() == 2
    full = {(r.left_line_id, r.right_line_id, r.id) for r in
            demo_joins.keyed_join(left, right, "full").collect()}
    assert full == {(1, 5, "a"), (2, None, "b"), (None, 6, "z")}
    inner = [(r.left_line_id, r.right_line_id) for r in demo_joins.keyed_join(left, right).collect()]
    assert inner == [(1, 5)]


def test_keyed_joins_equal_pandas_merge(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["left", "right"]), f"{rnd.choice('hhhab')},{rnd.choice('xy')},{rnd.randrange(100)}")
            for _ in range(120)]
    left, right = _beans(spark, rows)
    lp, rp = left.toPandas(), right.toPandas()
    for how, pd_how in (("inner", "inner"), ("left", "left"), ("right", "right"), ("full", "outer")):
        want = lp.merge(rp, on="id", how=pd_how)
        got = demo_joins.keyed_join(left, right, how).count()
        assert got == len(want), how


def test_bean_interval_pairs(spark):
    left, right = _beans(spark, [("left", "a,n,100"), ("right", "a,F,95"), ("right", "a,F,105"),
                                 ("right", "a,F,106"), ("right", "b,F,100")])
    got = sorted(r.right_ts for r in demo_joins.bean_interval_join(left, right).collect())
    assert got == [95, 105]


def test_only_lengths_that_words_have_are_looked_up(spark):
    """Words of one character, long words, and words that begin alike."""
    words = ["茶", "茶叶", "茶叶蛋", "手机", "手机充电器套装大", "a手", ""]
    texts = ["茶叶蛋手机充电器套装大茶", "手", "机茶 X1手机a手", "叶蛋"]
    dictionary = spark.createDataFrame([(w,) for w in words + words[:2]], "word string")
    searches = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "log_id long, ts long, text string")
    found = sorted((r.log_id, r.keyword) for r in keywords.keyword_tokens(searches, dictionary).collect())
    expected = []
    for i, t in enumerate(texts):
        expected += [(i, w) for w in re.findall("[a-z0-9]+", t.lower())]
        for run in re.findall("[\u4e00-\u9fff]+", t):
            hits = [w for w in words if w for at in range(len(run)) if run.startswith(w, at)]
            expected += [(i, w) for w in hits or [run]]
    assert found == sorted(expected)
