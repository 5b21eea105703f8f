"""Test inventory policy simulation and forecast-based policy planning."""

import datetime
import math
from collections import Counter

import pytest

from shelfcast.catalog import sql_definitions
from shelfcast.operators import replay
from shelfcast.operators.timeseries import planning
from shelfcast.plans import inventory
from shelfcast.sources.small_tables import create_small_dataframe
from tests.support import (
    collect_by_key,
    day,
    connect_duckdb,
    observation,
    product,
    write_tables,
)


def query_expected_rows(data_dir, job_name):
    return (
        connect_duckdb(data_dir)
        .sql(sql_definitions()[job_name])
        .to_arrow_table()
        .to_pylist()
    )


def simulate_daily_inventory(demands, reorder_point, order_quantity, lead_time):
    stock = max(reorder_point + order_quantity, 0)
    on_order = Counter()
    lost_sales = 0
    n_orders = 0
    closing_stock = []
    for today, demand in enumerate(demands):
        stock += on_order.pop(today, 0)
        lost_sales += max(demand - stock, 0)
        stock = max(stock - demand, 0)
        n_orders += stock + on_order.total() <= reorder_point
        while stock + on_order.total() <= reorder_point:
            on_order[today + lead_time] += order_quantity
        closing_stock.append(stock)
    return lost_sales, n_orders, sum(closing_stock) / len(closing_stock)


def test_policy_replay_matches_hand_calculated_values(spark):
    demands = {0: 9, 1: 4, 2: None, 4: 3, 5: -2}
    demand_df = create_small_dataframe(
        spark,
        [("A", "W", day(offset), demand) for offset, demand in demands.items()],
        "product_id string, warehouse_id string, date date, demand bigint",
    )
    policy_df = create_small_dataframe(
        spark,
        [("A", 2.0, 365.0, 3.0000001, 1.5, 4.0, -5.5)],
        "product_id string, unit_cost double, holding_cost_pu double, eoq double,"
        "lead_time_days double, reorder_point_orig double, opt_reorder_point double",
    )
    actual = collect_by_key(replay.compare_policies(demand_df, policy_df), "policy")
    # 7 units sell out on day 0; 6 arrive on day 2, and the 3 ordered on day 4 come too late.
    assert actual["present"][3:] == (4, 3, 6, 16, 6, 2, 3.0, 2 * 50 + 18 + 6 * 3)
    # Stock never falls to a negative reorder point, so no orders are placed.
    assert actual["computed"][3:] == (-5, 3, 6, 16, 16, 0, 0.0, 16 * 3)


@pytest.mark.parametrize(("latest", "origin"), [(12, 0), (13, 7), (14, 7)])
def test_week_is_complete_once_data_reaches_saturday(spark, latest, origin):
    facts_df = create_small_dataframe(spark, [(day(0),), (day(latest),)], "date date")
    assert planning.get_last_full_week(facts_df) == day(origin)


def test_policy_plan_uses_all_complete_weeks_of_active_products(spark, tmp_path):
    series = {
        "steady": [70] * 60 + [1],
        "grown": [70] * 50 + [700] * 10,
        "fading": [600 - 10 * week for week in range(60)],
        "ended": [70] * 59,
        "young": [None] * 40 + [70] * 20,
    }
    rows = [
        observation(
            100 * i + week, min(7 * week + 6, 7 * 60), product_id=name, demand=demand
        )
        for i, (name, demands) in enumerate(series.items())
        for week, demand in enumerate(demands)
        if demand is not None
    ]
    products = [
        product(name, lead_time_days=-1 if name == "fading" else 14) for name in series
    ]
    data_dir = write_tables(tmp_path, observations=rows, products=products)
    plan = collect_by_key(
        inventory.forecast_policy_plan(spark, data_dir), "product_id", "step"
    )

    expected_products = ("steady", "grown", "fading")
    assert plan.keys() == {
        (name, step) for name in expected_products for step in range(1, 27)
    }
    assert all(row.week == day(7 * (59 + row.step)) for row in plan.values())
    steady = plan["steady", 1]
    assert (steady.model, steady.forecast) == ("ETS", pytest.approx(70))
    assert steady.safety_stock == pytest.approx(
        1.645 * 69 / math.sqrt(13) * math.sqrt(2)
    )
    assert steady.reorder_point == pytest.approx(140 + steady.safety_stock)
    assert plan["grown", 1].forecast == pytest.approx(700, rel=0.1)
    assert plan["fading", 26][5:] == (0, -1, None, None)
