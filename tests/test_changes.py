"""Change capture, routing and dimension upserts on hand-built records (made up for the tests)."""

import datetime as dt
import json

from builders import EPOCH, change, changes
from martflow.operators import routing
from martflow.sources import changes as chg


def _rules(spark, rows):
    return spark.createDataFrame(rows, "rule_seq bigint, op string, ts timestamp, source_table string, "
                                       "operate_type string, sink_type string, sink_table string, "
                                       "sink_columns string, sink_pk string, sink_extend string")


T_RULE = EPOCH - dt.timedelta(days=1)


def test_envelope_and_quarantine(spark):
    raw = changes(spark, [
        change(1, "order_info", "c", after={"id": 1, "total_amount": 10.5}),
        change(1, "order_info", "c", after={"id": 1, "total_amount": 10.5}),
        change(2, "order_info", "r", after={"id": 2}),
        change(3, "order_info", "d", before={"id": 2}),
        (4, "mysql_binlog_source.shopdb.order_info", EPOCH, None),
        (5, "mysql_binlog_source.shopdb.order_info", EPOCH, '{"before":null,"after":{"id"'),
    ])
    env = {r.change_id: r for r in chg.capture_changes(raw).collect()}
    assert sorted(env) == [1, 2, 3]
    assert env[1].type == "insert" and env[2].type == "insert" and env[3].type == "delete"
    assert env[1].database == "shopdb" and env[1].table_name == "order_info"
    assert json.loads(env[1].after) == {"id": 1, "total_amount": 10.5} and env[1].before == "{}"
    assert env[3].after == "{}"
    assert [r.change_id for r in chg.quarantine_bad_changes(raw).collect()] == [5]


def test_routing_by_rule_in_force(spark):
    t1 = EPOCH + dt.timedelta(seconds=100)
    rules = _rules(spark, [
        (1, "r", T_RULE, "cart_info", "insert", "kafka", "dwd_cart", "id,sku_id", None, None),
        (2, "u", t1, "cart_info", "insert", "kafka", "dwd_cart", "id, sku_id,extra", None, None),
        (3, "r", T_RULE, "log", "insert", "clickhouse", "log", "id", None, None),
        (4, "r", T_RULE, "user_info", "insert", "hbase", "dim_user", "id,name,age", None, None),
        (5, "d", t1, "user_info", "insert", "hbase", "dim_user", "id,name,age", None, None),
    ])
    raw = changes(spark, [
        change(1, "cart_info", "c", after={"id": 1, "sku_id": 7, "x": 1}),
        change(200, "cart_info", "c", after={"id": 2, "sku_id": 7, "extra": None}),
        change(3, "log", "c", after={"id": 3}),
        change(4, "nothing", "c", after={"id": 4}),
        change(5, "user_info", "c", after={"id": 5, "name": "n"}),
        change(300, "user_info", "c", after={"id": 6, "name": "m"}),
        change(6, "cart_info", "d", before={"id": 1}),
    ])
    env = chg.normalize_changes(raw)
    routed = {r.change_id: r for r in routing.route_changes(env, rules).collect()}
    assert sorted(routed) == [1, 5, 200]
    assert json.loads(routed[1].data) == {"id": 1, "sku_id": 7}
    # ' sku_id' names nothing; a present null is kept
    assert json.loads(routed[200].data) == {"id": 2, "extra": None}
    assert routed[5].sink_type == "hbase" and routed[5].sink_table == "dim_user"
    un = {r.change_id: r.reason for r in routing.unrouted_changes(env, rules).collect()}
    assert un == {3: "other_sink", 4: "no_rule", 300: "no_rule"}


def test_current_rules_and_ddl(spark):
    t1 = EPOCH
    rules = _rules(spark, [
        (1, "r", T_RULE, "a", "insert", "hbase", "dim_a", "id,x", None, None),
        (2, "u", t1, "a", "insert", "hbase", "dim_a", "id,x,y", "x", " SALT"),
        (3, "r", T_RULE, "b", "insert", "kafka", "dwd_b", "id", None, None),
        (4, "d", t1, "b", "insert", "kafka", "dwd_b", "id", None, None),
    ])
    cur = {(r.source_table, r.operate_type): r for r in routing.current_rules(rules).collect()}
    assert list(cur) == [("a", "insert")] and cur[("a", "insert")].sink_columns == "id,x,y"
    kept = {(r.source_table, r.operate_type) for r in
            routing.current_rules(rules, honor_deletes=False).collect()}
    assert kept == {("a", "insert"), ("b", "insert")}
    ddl = routing.dimension_ddl(rules).collect()
    assert [(r.sink_table, list(r.columns), r.pk, r.extend) for r in ddl] == \
        [("dim_a", ["id", "x"], "id", "")]


def test_upsert_keeps_old_values_and_ignores_deletes(spark):
    rules = _rules(spark, [
        (1, "r", T_RULE, "t", "insert", "hbase", "dim_t", "id,a,b", None, None),
        (2, "r", T_RULE, "t", "update", "hbase", "dim_t", "id,a,b", None, None),
        (3, "r", T_RULE, "t", "delete", "hbase", "dim_t", "id,a,b", None, None),
    ])
    raw = changes(spark, [
        change(1, "t", "c", after={"id": 1, "a": "x", "b": "y"}),
        change(2, "t", "u", after={"id": 1, "a": "z"}, before={"id": 1, "a": "x", "b": "y"}),
        change(3, "t", "d", before={"id": 1, "a": "z", "b": "y"}),
        change(4, "t", "c", after={"id": 2, "a": 602.20, "b": 99.0}),
    ])
    env = chg.normalize_changes(raw)
    ddl = routing.dimension_ddl(rules)
    snap = spark.createDataFrame([(3, "s", None)], "id bigint, a string, b string")
    start = routing.snapshot_cells("dim_t", snap, ["id", "a", "b"])
    got = {(r.id, r.column_name): r.value for r in
           routing.upsert_dimension(start, routing.routed_changes(env, rules), ddl).collect()}
    assert got == {("1", "id"): "1", ("1", "a"): "z", ("1", "b"): "y", ("2", "id"): "2",
                   ("2", "a"): "602.2", ("2", "b"): "99", ("3", "id"): "3", ("3", "a"): "s"}


def test_changelog_table_applies_deletes(spark):
    raw = changes(spark, [
        change(1, "base_trademark", "c", after={"id": 9, "tm_name": "n"}),
        change(2, "base_trademark", "u", after={"id": 1, "tm_name": "new"}),
        change(3, "base_trademark", "d", before={"id": 9, "tm_name": "n"}),
    ])
    start = spark.createDataFrame([(1, "old", "u"), (2, "two", None)], "id bigint, tm_name string, logo_url string")
    live = routing.changelog_table(start, chg.normalize_changes(raw), "id",
                                   ["id", "tm_name", "logo_url"], "id bigint, tm_name string, logo_url string")
    assert sorted(tuple(r) for r in live.collect()) == [(1, "new", None), (2, "two", None)]


def test_change_feed_startup_modes(spark):
    raw = changes(spark, [change(1, "order_info", "r", after={"id": 1}),
                          change(2, "order_info", "c", after={"id": 2}),
                          change(3, "other", "c", after={"id": 3}),
                          change(4, "order_info", "c", after={"id": 4}, db="audit")])
    env = chg.normalize_changes(raw)
    init = chg.change_feed(env, ["shopdb"], ["order_info"], "initial").collect()
    assert sorted((r.change_id, r.is_snapshot) for r in init) == [(1, True), (2, False)]
    latest = chg.change_feed(env, ["shopdb"], ["order_info"], "latest").collect()
    assert [r.change_id for r in latest] == [2]


def test_dimension_tables_are_created_once(spark, tmp_path):
    rules = _rules(spark, [(1, "r", T_RULE, "a", "insert", "hbase", "dim_a", "id,x", None, " SALT")])
    ddl = routing.dimension_ddl(rules)
    root = str(tmp_path / "dims")
    assert routing.ensure_dimension_tables(ddl, root) == ["dim_a"]
    spark.createDataFrame([("1", "v")], "id string, x string").write.mode("overwrite").parquet(f"{root}/dim_a")
    routing.ensure_dimension_tables(ddl, root)
    t = spark.read.parquet(f"{root}/dim_a")
    assert t.columns == ["id", "x"] and t.count() == 1


def test_records_of_a_table_are_told_by_their_topic(spark):
    rows = [(1, "source.shopdb.order_info"), (2, "source.shopdb.order_detail"), (3, "source.other.order_info"), (4, "order_info"), (5, None)]
    raw = spark.createDataFrame(rows, "change_id long, topic string")
    assert [r["change_id"] for r in chg.records_of_table(raw, "shopdb", "order_info").collect()] == [1]
