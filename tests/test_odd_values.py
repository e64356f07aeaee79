"""Values that look almost right.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from martflow.functions.json import is_json_object, variant_text
from martflow.operators.summaries import product_measure_frame
from martflow.sources.lines import parse_sensor_lines


def test_json_object_has_nothing_after_it(spark):
    texts = ['{"a":1}', '{"a":1} xyz', '{"a":1},{"b":2}', "[1]", "", None, "{}"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(is_json_object("t")).collect()
    assert [r[0] for r in got] == [True, False, False, False, False, False, True]


def test_only_numbers_lose_zeros(spark):
    row = spark.sql("""select parse_json('{"a":"http://x.y/img100","b":"Ends here.","c":602.20,"d":"1.50"}') v""")
    got = row.select(*(variant_text(F.variant_get("v", f"$.{k}", "variant")) for k in "abcd")).first()
    assert list(got) == ["http://x.y/img100", "Ends here.", "602.2", "1.50"]


def test_sensor_fields_are_taken_as_they_are(spark):
    rows = [(1, "s, 1000,2.5"), (2, "s,1000,2.5d"), (3, "s,1000, 2"), (4, "s,1000,1e2")]
    got = parse_sensor_lines(spark.createDataFrame(rows, "line_id long, line string")).orderBy("line_id").collect()
    assert [(r.ts, r.vc) for r in got] == [(None, 2.5), (1000, None), (1000, None), (1000, 100.0)]


def test_missing_amount_counts_as_zero(spark):
    rows = spark.createDataFrame([(0, 7, None)], "ts long, sku long, amount string")
    assert product_measure_frame(rows, "ts", "sku", {"refund_amount": "amount"}).first().refund_amount == 0
