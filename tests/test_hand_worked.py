"""Test report jobs on small synthetic datasets against hand-calculated values."""

from math import sqrt

import pytest

from shelfcast.catalog import JOBS
from tests.support import (
    collect_by_key,
    day,
    observation,
    product,
    supplier,
    write_tables,
)

A_REORDER_POINT = 30 * 2 + 1.645 * sqrt(250 * 2)
B_MAX_STOCK = 4 * 4 + sqrt(2 * 4 * 365 * 50 / 2.5)
B_EXCESS = 1000 - B_MAX_STOCK

# Job name -> (expected row count, {leading key values: remaining values} for selected rows).
WEEKLY_CASES = {
    "forecast_accuracy": (
        2,
        {
            ("A", "x", "test"): (
                2,
                2.5,
                sqrt(125 / 2),
                7.5,
                0,
                25,
                None,
                -0.5,
                (5 / 40) / (20 / 40),
            )
        },
    ),
    "best_model_per_product": (1, {("A", 2, 2, "y"): (sqrt(16 / 2), sqrt(125 / 2))}),
    "interval_coverage": (
        2,
        {
            ("x", 2021): (2, 0, 0.5, 1, 10, 20),
            ("y", 2021): (0, 2, None, None, None, None),
        },
    ),
    "demand_autocorrelation": (
        4 * 9,
        {
            ("product", "A", 1): (9, (7 * -16 + 2 * 44) / 760),
            ("product", "A", 9): (1, -16 / 760),
        },
    ),
    "baseline_backtest": (
        4 * 2 * 2,
        {
            ("product", "A", "naive", 4): (6, 30 / 6, 30 / 6, sqrt(900 / 6)),
            ("product", "A", "mean", 4): (
                6,
                113 / 18,
                133 / 18,
                sqrt((751 + 100 / 9) / 6),
            ),
        },
    ),
}
DAILY_CASES = {
    "lead_time_demand": (1, {("A", 2): (4, 60, 70 + 0.85 * 20, 90, 0.5)}),
    "daily_smoothing_fit": (
        2,
        {
            ("A", "W", 5, day(4)): (
                0.9,
                sqrt((100 + 121 + 11.1**2 + 11.11**2) / 4),
                48.889,
            ),
            ("B", "W", 2, day(2)): (0.1, 0, 4),
        },
    ),
    "service_cube": (
        12,
        {
            ("category", "Tools", None, None): (
                5,
                150,
                960,
                30 * 8 * 1.5 + 0.672,
                80,
                20,
            ),
            ("total", None, None, None): (
                7,
                158,
                1040,
                364.672,
                100 * 128 / 158,
                100 / 7,
            ),
        },
    ),
    "revenue_abc_classes": (
        2,
        {("A", 1): (960, 12 / 13, 12 / 13, "A"), ("B", 2): (80, 1 / 13, 1, "B")},
    ),
    "supplier_scorecard": (
        2,
        {("S", 0.9): (5, 1, 80, 3, sqrt(20 / 4), 0.01, 100, -0.1)},
    ),
    "reorder_list": (
        1,
        {
            ("A", "W", day(4), 20): (
                A_REORDER_POINT,
                A_REORDER_POINT - 20,
                sqrt(547_500),
                20 / 30,
            )
        },
    ),
    "excess_stock": (
        1,
        {
            ("B", "W", day(2), 1000): (
                B_MAX_STOCK,
                *(B_EXCESS * x for x in (1, 10, 2.5, 1 / 4)),
            )
        },
    ),
    "calendar_spine": (
        10,
        {("B", day(1)): (0, None, None), ("B", day(2)): (1, 4, 1000)},
    ),
}


@pytest.fixture
def weekly_dir(tmp_path):
    """Eight training weeks and two test weeks, with errors (10, -5) for model x, (0, 4) for y."""
    demands = [10, 20] * 4 + [40, 20]
    rows = [
        observation(week, 7 * week, demand=demand)
        for week, demand in enumerate(demands)
    ]
    plans = []
    for model, week, planned in (
        ("x", 8, 30),
        ("x", 9, 25),
        ("y", 8, 40),
        ("y", 9, 16),
    ):
        offsets = (
            {"lo95": -10, "lo80": -5, "hi80": 5, "hi95": 10} if model == "x" else {}
        )
        key = {
            "plan_id": len(plans),
            "product_id": "A",
            "model": model,
            "week": day(7 * week),
        }
        plans.append(
            key
            | {
                name: planned + offset
                for name, offset in ({"planned": 0} | offsets).items()
            }
        )
    return write_tables(tmp_path, observations=rows, weekly_plans=plans)


@pytest.fixture
def daily_dir(tmp_path):
    """Product A has rising demand and a stockout on day five; B is slow-moving and overstocked."""
    rows = [observation(i, i, demand=10 + 10 * i, lead_time_actual=2) for i in range(4)]
    rows.append(observation(4, 4, demand=50, inventory_level=20, lead_time_actual=7))
    slow_mover = {
        "product_id": "B",
        "supplier_id": "T",
        "demand": 4,
        "inventory_level": 1000,
    }
    return write_tables(
        tmp_path,
        observations=[
            *rows,
            observation(5, 0, **slow_mover),
            observation(6, 2, **slow_mover),
        ],
        products=[
            product("A", lead_time_days=2),
            product("B", category="Food", unit_cost=10.0),
        ],
        suppliers=[supplier("S"), supplier("T")],
    )


@pytest.mark.parametrize("name", WEEKLY_CASES | DAILY_CASES)
def test_job_output_matches_hand_calculated_values(request, spark, name):
    data_dir = request.getfixturevalue(
        "weekly_dir" if name in WEEKLY_CASES else "daily_dir"
    )
    n_rows, expected = (WEEKLY_CASES | DAILY_CASES)[name]
    result_df = JOBS[name](spark, data_dir)
    n_key_cols = len(next(iter(expected)))
    rows = collect_by_key(result_df, *result_df.columns[:n_key_cols])
    assert len(rows) == n_rows
    for key, expected_values in expected.items():
        assert rows[key][n_key_cols:] == pytest.approx(expected_values)
