"""Hand-worked small cases: daily aggregates with late data, history, hashes and dirty input."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultmart.functions import binary_key, hex_key
from vaultmart.operators import history, incremental, marts, staging, vault
from vaultmart.sources.raw_tables import RAW_SCHEMA


def raw(spark, records, dataset="orders"):
    rows = []
    for load_ts, rec in records:
        rows.append((f"{dataset}/{load_ts:%Y/%m/%d}/batch.json", rec if isinstance(rec, str) else json.dumps(rec), load_ts))
    return spark.createDataFrame(rows, RAW_SCHEMA)


B1 = dt.datetime(2026, 5, 10, 13, 0)
B2 = dt.datetime(2026, 5, 12, 9, 0)
ORDERS = [
    (B1, {"order_id": "o1", "customer_id": "c1", "amount": 100.00, "status": "delivered", "order_time": "2026-05-08T09:00:00"}),
    (B1, {"order_id": "o2", "customer_id": "c2", "amount": 50.00, "status": "placed", "order_time": "2026-05-08T15:00:00"}),
    (B1, {"order_id": "o3", "customer_id": "c1", "amount": 30.00, "status": "shipped", "order_time": "2026-05-09T00:30:00"}),
    (B1, {"order_id": "o4", "customer_id": "c2", "amount": 20.00, "status": "delivered", "order_time": "2026-05-10T12:00:00"}),
    (B2, {"order_id": "o5", "customer_id": "c1", "amount": 40.00, "status": "cancelled", "order_time": "2026-05-11T08:00:00"}),
    (B2, {"order_id": "o6", "customer_id": "c3", "amount": 10.00, "status": "delivered", "order_time": "2026-05-09T18:00:00"}),
    (B2, {"order_id": "o7", "customer_id": "c3", "amount": 70.00, "status": "placed", "order_time": "2026-05-07T10:00:00"}),
]


def by_date(df, col):
    return {r["report_date"].isoformat(): r[col] for r in df.collect() if r["report_date"] is not None}


def test_full_build_daily_aggregates(spark):
    stg = staging.stg_orders(raw(spark, ORDERS))
    rev = by_date(marts.daily_revenue(stg), "daily_revenue")
    assert rev == {"2026-05-07": Decimal("70.00"), "2026-05-08": Decimal("150.00"), "2026-05-09": Decimal("40.00"),
                   "2026-05-10": Decimal("20.00"), "2026-05-11": Decimal("40.00")}
    rate = by_date(marts.revenue_realization(stg), "revenue_realization_rate")
    assert rate == {"2026-05-07": Decimal("0.0000"), "2026-05-08": Decimal("0.6667"), "2026-05-09": Decimal("0.2500"),
                    "2026-05-10": Decimal("1.0000"), "2026-05-11": Decimal("0.0000")}
    share = by_date(marts.repeat_purchase_share(stg), "repeat_revenue_share")
    assert share == {"2026-05-07": Decimal("0.0000"), "2026-05-08": Decimal("0.0000"), "2026-05-09": Decimal("1.0000"),
                     "2026-05-10": Decimal("1.0000"), "2026-05-11": Decimal("1.0000")}
    cycle = by_date(marts.repurchase_cycle(marts.with_previous_order(stg)), "avg_days_to_repurchase")
    assert cycle == {"2026-05-09": Decimal("1.50"), "2026-05-10": Decimal("2.00"), "2026-05-11": Decimal("2.00")}


@pytest.mark.parametrize("align,boundary", [("none", Decimal("50.00")), ("day", Decimal("150.00"))])
def test_refresh_boundary_day(spark, align, boundary):
    stg = staging.stg_orders(raw(spark, ORDERS))
    first = marts.daily_revenue(stg.where(F.col("loaded_at") == B1))
    out = incremental.refresh(first, stg, marts.daily_revenue, "order_timestamp", "last_order_processed_at", align=align)
    got = by_date(out, "daily_revenue")
    assert "2026-05-07" not in got
    assert got["2026-05-08"] == boundary
    assert got["2026-05-11"] == Decimal("40.00")


def test_replay_matches_refresh_loop_on_small_case(spark):
    stg = staging.stg_orders(raw(spark, ORDERS))
    runs = incremental.load_runs(stg, "order_timestamp", "loaded_at")
    replayed = incremental.replay_refreshes(stg, marts.daily_revenue, "order_timestamp", "order_date", "loaded_at", runs)
    table = None
    for load in (B1, B2):
        table = incremental.refresh(table, stg.where(F.col("loaded_at") <= F.lit(load)), marts.daily_revenue,
                                    "order_timestamp", "last_order_processed_at")
    assert Counter(map(tuple, replayed.collect())) == Counter(map(tuple, table.collect()))


def test_satellite_and_dimension_history(spark):
    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    recs = [(t[0], {"customer_id": "c1", "name": "N", "email": "A"}),
            (t[1], {"customer_id": "c1", "name": "N", "email": "A"}),
            (t[2], {"customer_id": "c1", "name": "N", "email": "B"}),
            (t[3], {"customer_id": "c1", "name": "N", "email": "A"})]
    stg = staging.stg_customers(raw(spark, recs, "customers"))
    hub = vault.hub_customer(stg)
    sat = vault.sat_customer_details(stg)
    assert [r["loaded_at"] for r in hub.collect()] == [t[0]]
    assert sorted(r["loaded_at"] for r in sat.collect()) == [t[0], t[2], t[3]]
    # Replaying everything against the stored rows appends nothing.
    assert vault.sat_customer_details(stg, sat).count() == 0
    assert vault.hub_customer(stg, hub).count() == 0
    dim = sorted(history.dim_customer(hub, sat).collect(), key=lambda r: r["valid_from"])
    assert [(r["valid_from"], r["valid_to"], r["is_current"]) for r in dim] == [
        (t[0], t[2], False), (t[2], t[3], False), (t[3], dt.datetime(9999, 12, 31, 23, 59, 59), True)]


def test_snapshot_versions(spark):
    r = [dt.datetime(2026, 2, d) for d in (1, 2, 3, 4)]
    recs = [(r[0], {"product_id": "p1", "product_name": "old", "stock": 10, "unit_cost": "2.00", "updated_at": "2026-01-01T00:00:00Z"}),
            (r[1], {"product_id": "p1", "product_name": "NEW", "stock": 10, "unit_cost": 2.0, "updated_at": "2026-01-02T00:00:00Z"}),
            (r[2], {"product_id": "p1", "product_name": "NEW", "stock": 7, "unit_cost": 2.0, "updated_at": "2026-01-03T00:00:00Z"}),
            (r[3], {"product_id": "p1", "product_name": "NEW", "stock": 7, "unit_cost": None, "updated_at": "2026-01-04T00:00:00Z"}),
            (r[0], {"product_id": "p2", "product_name": "gone", "stock": 1, "unit_cost": 1, "updated_at": "2026-01-01T00:00:00Z"})]
    stg = staging.stg_inventory(raw(spark, recs, "inventory"))
    snap = history.inventory_snapshot(stg)
    p1 = sorted((x["valid_from"], x["valid_to"], x["product_name"]) for x in snap.where("product_id = 'p1'").collect())
    assert p1 == [(r[0], r[2], "old"), (r[2], r[3], "NEW"), (r[3], None, "NEW")]
    assert snap.where("product_id = 'p2' and valid_to is null").count() == 1
    # Continuing run by run gives the same history.
    step = history.inventory_snapshot(stg.where(F.col("loaded_at") <= F.lit(r[1])))
    for run in r[2:]:
        step = history.continue_snapshot(step, stg.where(F.col("loaded_at") <= F.lit(run)))
    assert Counter(map(tuple, step.collect())) == Counter(map(tuple, snap.collect()))
    # A replayed run changes nothing.
    assert Counter(map(tuple, history.continue_snapshot(snap, stg).collect())) == Counter(map(tuple, snap.collect()))


def test_hash_vectors(spark):
    df = spark.createDataFrame([("c1", "o1", "placed", Decimal("10.50"))], "c string, o string, s string, a decimal(10,2)")
    row = df.select(
        hex_key("c").alias("c1"), hex_key("o", "c").alias("o1c1"), hex_key(F.lit(None).cast("string")).alias("n"),
        hex_key("s", "a", F.lit(None).cast("string")).alias("hd"),
        hex_key(F.lit("a-b"), F.lit("c")).alias("x"), hex_key(F.lit("a"), F.lit("b-c")).alias("y"),
        binary_key("c").alias("b"),
    ).first()
    assert row["c1"] == "a9f7e97965d6cf799a529102a973b8b9"
    assert row["o1c1"] == "c955094f9557291b622ee3b3368f689a"
    assert row["n"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    assert row["hd"] == "e71c819013a89be0a94bb2eadd9abb6d"
    assert row["x"] == row["y"] == "7b193b3d33184464106f41ddf733783b"
    assert bytes(row["b"]).hex() == row["c1"]


def test_dirty_values(spark):
    t = dt.datetime(2026, 5, 9)
    # Made-up dirty records for the test.
    recs = [(t, {"order_id": "a", "amount": "10.005", "order_time": "2026-05-08T23:30:00-05:00"}),
            (t, {"order_id": "b", "amount": 100000000, "order_time": "2026-05-08Tjunk"}),
            (t, {"order_id": "c", "amount": "abc", "order_time": "2026"}),
            (t, {"order_id": "d", "Amount": 5, "order_time": "05/08/2026"}),
            (t, {"order_id": "e", "amount": None, "order_time": "2026-05-08 23:59:00"}),
            (t, "[]"), (t, "42"), (t, "not json")]
    got = {r["order_id"]: r for r in staging.stg_orders(raw(spark, recs)).collect()}
    assert got["a"]["order_amount"] == Decimal("10.01")
    assert got["a"]["order_timestamp"] == dt.datetime(2026, 5, 8, 23, 30)
    for k in "bcd":
        assert got[k]["order_amount"] is None
        assert got[k]["order_timestamp"] is None and got[k]["order_date"] is None
    assert got["e"]["order_timestamp"] == dt.datetime(2026, 5, 8, 23, 59)
    assert sum(1 for r in staging.stg_orders(raw(spark, recs)).collect() if r["order_id"] is None) == 3
    inv = staging.stg_inventory(raw(spark, [(t, {"product_id": "p", "stock": "12.5", "updated_at": "2026-05-08T23:30:00-05:00"})], "inventory")).first()
    assert inv["stock"] == 13
    utc = staging.stg_inventory(raw(spark, [(t, {"product_id": "p", "updated_at": "2026-05-08T23:30:00-05:00"})], "inventory")).select(
        F.date_format(F.col("updated_at"), "yyyy-MM-dd HH:mm").alias("u")).first()["u"]
    assert utc == "2026-05-09 04:30"


def test_calendar_day_gap(spark):
    t = dt.datetime(2026, 5, 10)
    recs = [(t, {"order_id": "x1", "customer_id": "c", "amount": 1, "order_time": "2026-05-08T23:59:00"}),
            (t, {"order_id": "x2", "customer_id": "c", "amount": 1, "order_time": "2026-05-09T00:01:00"})]
    rows = marts.repeat_orders(marts.with_previous_order(staging.stg_orders(raw(spark, recs)))).collect()
    assert [r["days_since_previous"] for r in rows] == [1]


def test_zero_total_gives_null_ratios(spark):
    t = dt.datetime(2026, 5, 10)
    recs = [(t, {"order_id": "z1", "customer_id": "c", "amount": 0, "status": "delivered", "order_time": "2026-05-08T10:00:00"})]
    stg = staging.stg_orders(raw(spark, recs))
    assert marts.revenue_realization(stg).first()["revenue_realization_rate"] is None
    assert marts.repeat_purchase_share(stg).first()["repeat_revenue_share"] is None


def test_gated_build_stops_only_dependants(spark, tmp_path):
    from vaultmart.plans.gated import gated_build
    from vaultmart.sources.raw_tables import QUALITY_RULES_SCHEMA

    t = dt.datetime(2026, 5, 10)
    # Made-up records: one customer without an id, one order with a junk amount.
    customers = raw(spark, [(t, {"customer_id": "c1", "name": "A", "email": "a@x"}),
                            (t, {"customer_id": None, "name": "B", "email": "b@x"})], "customers")
    orders = raw(spark, [(t, {"order_id": "o1", "customer_id": "c1", "amount": 5, "status": "placed",
                              "order_time": "2026-05-09T10:00:00"}),
                         (t, {"order_id": "o2", "customer_id": "c1", "amount": "junk", "status": "placed",
                              "order_time": "2026-05-09T11:00:00"})])
    inventory = raw(spark, [(t, {"product_id": "p1", "stock": 1, "unit_cost": 1, "updated_at": "2026-05-09T00:00:00Z"})],
                    "inventory")
    rules = spark.createDataFrame([
        ("not_null_stg_orders_order_id", "stg_orders", "order_id", "not_null", None),
        ("not_null_sat_order_details_order_amount", "sat_order_details", "order_amount", "not_null", None),
        ("not_null_hub_customer_customer_id", "hub_customer", "customer_id", "not_null", None),
        ("unique_mart_daily_revenue_report_date", "mart_daily_revenue", "report_date", "unique", None),
    ], QUALITY_RULES_SCHEMA)
    out = {r["model_name"]: (r["status"], r["failed_rules"]) for r in gated_build(
        spark, {"customers": customers, "orders": orders, "inventory": inventory}, rules, str(tmp_path)).collect()}
    assert out["stg_orders"] == ("built", 0)
    assert out["sat_order_details"] == ("failed", 1)
    assert out["hub_customer"] == ("failed", 1)
    assert out["dim_customer"] == ("skipped", None)
    assert out["sat_customer_details"] == ("built", 0)
    assert out["mart_daily_revenue"] == ("built", 0)
    assert out["mart_inventory_turnover"] == ("built", 0)
    assert len(out) == 15


def test_hash_collisions_are_reported(spark, tmp_path):
    from vaultmart.plans import jobs
    from vaultmart.sources.raw_tables import RAW_SCHEMA

    t = dt.datetime(2026, 5, 10)
    # Made-up ids whose joined texts collide: ('a-b', 'c') and ('a', 'b-c').
    orders = raw(spark, [(t, {"order_id": "a-b", "customer_id": "c"}), (t, {"order_id": "a", "customer_id": "b-c"})])
    customers = raw(spark, [(t, {"customer_id": "c"})], "customers")
    inventory = raw(spark, [(t, {"product_id": "p"})], "inventory")
    for name, df in (("orders_raw", orders), ("customers_raw", customers), ("inventory_raw", inventory)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = jobs.hash_key_collisions_job(spark, str(tmp_path)).collect()
    assert [(r["hash_column"], r["hash_hex"], r["tuples"]) for r in rows] == [
        ("hash_order_customer_id", "7b193b3d33184464106f41ddf733783b", 2)]
    assert RAW_SCHEMA.fieldNames() == ["file_name", "raw_data", "load_ts"]


def test_numbers_are_read_as_written(spark):
    # Made-up records with numbers where text is expected, in strings, with escaped names, and longer than a double holds.
    records = [
        ('{"order_id": 1.50, "customer_id": -1e3, "status": "a 1.50 \\" 2.0", "amount": 2.50, "items": [1.0, {"n": 2}]}', ("1.50", "-1e3", 'a 1.50 " 2.0', Decimal("2.50"))),
        ('{"order\\u005fid":10.0,"customer_id":007,"status":true}', (None, None, None, None)),
        ('{"order\\u005fid":10.0,"customer_id":7,"status":true}', ("10.0", "7", "true", None)),
        ('{"order_id": 12345678901234567890123, "amount": 1.0049999999999999999999}', ("12345678901234567890123", None, None, Decimal("1.00"))),
        ('{"amount": 1e3, "order_id": "x"}', ("x", None, None, Decimal("1000.00"))),
        ("1.50", (None, None, None, None)),
    ]
    rows = staging.stg_orders(raw(spark, [(B1, text) for text, _ in records])).collect()
    assert [(r.order_id, r.customer_id, r.order_status, r.order_amount) for r in rows] == [want for _, want in records]
    long = json.dumps({"note": "word 1.5 " * 50_000, "order_id": "x"})[:-1] + ', "customer_id": 2.50}'
    assert staging.stg_orders(raw(spark, [(B1, long)])).first().customer_id == "2.50"
