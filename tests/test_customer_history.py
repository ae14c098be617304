"""Refreshes that read only recent orders and stored order days, against refreshes over all orders."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import as_bag
from tests.test_plans import plan_of
from vaultmart.functions.casting import wall_clock
from vaultmart.operators import customer_history, marts, staging
from vaultmart.sources import tables
from vaultmart.sources.raw_tables import RAW_SCHEMA

START = dt.datetime(2026, 5, 1)


def bag(df):
    return as_bag(df.collect(), df.columns)


@pytest.fixture(scope="module")
def orders(spark):
    """Made-up staged orders of few customers, some without a customer or time, many at the same time or late."""
    pick = random.Random(8)
    rows = []
    for n in range(900):
        load = START + dt.timedelta(days=pick.randint(0, 12))
        time = None if pick.random() < 0.05 else load - dt.timedelta(hours=pick.choice([0, 1, 5, 12, 30, 60, 200]))
        customer = pick.choice([None, "a", "a", "a", *"bcdefgh", str(pick.randint(0, 400))])
        rows.append((None, customer, f"o{n % 700}", time, time and time.date(), f"f{n % 5}", load))
    schema = "order_amount decimal(10,2), customer_id string, order_id string, order_timestamp timestamp_ntz, order_date date, source_file_name string, loaded_at timestamp_ntz"
    made = spark.createDataFrame(rows, schema).selectExpr("cast(abs(hash(order_id)) % 1000 as decimal(10,2)) as order_amount", "* except (order_amount)")
    empty = staging.stg_orders(spark.createDataFrame([], RAW_SCHEMA))
    return tables.replace_table(empty.unionByName(made, allowMissingColumns=True), tables.new_work_dir(spark, "made-orders"))


@pytest.mark.parametrize("hours", [0, 7, 12, 100, 200, 400, -300])
def test_same_as_over_all_orders(spark, orders, hours):
    cutoff = wall_clock(START + dt.timedelta(hours=hours))
    recent = customer_history.recent_orders(orders, customer_history.order_days(orders), cutoff)
    assert bag(marts.repeat_purchase_share(recent, cutoff)) == bag(marts.repeat_purchase_share(orders, cutoff))
    cycle = lambda rows: marts.repurchase_cycle(marts.with_previous_order(rows), cutoff)
    assert bag(cycle(recent)) == bag(cycle(orders))


def test_staged_orders_are_filtered_by_date_where_they_are_read(spark, orders):
    days = tables.replace_table(customer_history.order_days(orders), tables.new_work_dir(spark, "days"))
    plan = plan_of(customer_history.recent_orders(orders, days, wall_clock(START)))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan
