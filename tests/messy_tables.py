"""Small synthetic input tables covering the edge cases that the schemas allow."""

import math
import random
from itertools import count
from shelfcast.sources.schemas import MEASURES
from tests.support import day, instant, observation, product

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_PRODUCT_IDS = [
    "",
    " A",
    "A",
    "a",
    "constant",
    "idle",
    "lone",
    "staple",
    "Ａ",
    "\U0001f4e6",
]


def _make_products() -> list[dict]:
    return [
        product("", category="", unit_cost=None, reorder_point=None),
        product(" A", category="Tools ", unit_cost=0.0, lead_time_days=0),
        product(
            "A", category='Bed, "Bath"', product_name="two\r\nlines\\", lead_time_days=1
        ),
        product("a", category=None, unit_cost=math.nan, reorder_point=-1),
        product("constant", category="nan", unit_cost=3.17, lead_time_days=-2),
        product("idle", category="tools", unit_cost=-4.0, safety_stock=None),
        product("lone", lead_time_days=None),
        product("staple", unit_cost=1.37, lead_time_days=7, reorder_point=200),
        product("Ａ", category="Café", unit_cost=12.83),
        product("\U0001f4e6", category="line\nbreak", lead_time_days=10_000_000_000),
        product("never observed"),
    ]


def _make_observations(rng: random.Random) -> list[dict]:
    series_specs = [
        (product_id, "W", range(0, 420, 1 + i % 3))
        for i, product_id in enumerate(_PRODUCT_IDS)
    ]
    series_specs = [spec for spec in series_specs if spec[0] != "lone"] + [
        ("lone", "W", [9])
    ]
    series_specs += [
        ("staple", warehouse_id, range(300)) for warehouse_id in ("w", "X", "")
    ]
    series_specs += [("unlisted", "Y", range(-40, 0))]

    obs_ids = iter(rng.sample(range(-10_000, 10_000), 10_000))
    rows = []
    for product_id, warehouse_id, offsets in series_specs:
        for offset in offsets:
            if 100 <= offset < 170 and product_id == "A":
                continue
            for _ in range(
                1 if product_id == "lone" else rng.choices([0, 1, 2], [1, 18, 1])[0]
            ):
                rows.append(
                    _make_report(rng, next(obs_ids), offset, product_id, warehouse_id)
                )
    # The first row in fact table sort order has no earlier row to forward-fill from.
    rows.append(
        observation(next(obs_ids), -1, product_id="", **dict.fromkeys(MEASURES))
    )
    rows.append(
        observation(
            next(obs_ids),
            300,
            product_id="staple",
            warehouse_id="X",
            inventory_level=9000,
        )
    )
    rows += rng.sample(rows, 60) + [rows[500]] * 400
    rng.shuffle(rows)
    return rows


def _make_report(
    rng: random.Random, obs_id: int, offset: int, product_id: str, warehouse_id: str
) -> dict:
    demand = rng.randint(-1, 40) * rng.choices([1, 10, 100], [200, 3, 1])[0]
    row = observation(
        obs_id,
        offset,
        product_id=product_id,
        warehouse_id=warehouse_id,
        supplier_id=rng.choices(["S", "s", "T", "unlisted", None], [20, 3, 10, 1, 1])[
            0
        ],
        region=rng.choice(["North", " North", "NA", "", None, 'The "Gap", East']),
        demand={"constant": 7, "idle": 0}.get(product_id, demand),
        inventory_level=0 if product_id == "idle" else rng.randint(-2, 60),
        units_ordered=rng.choice([0, 0, 0, 90]),
        lead_time_actual=rng.randint(1, 9),
        defect_rate=rng.choices([rng.random() / 10, math.nan], [20, 1])[0],
        shipping_cost=round(rng.uniform(5, 150), 2),
        received_at=instant(
            offset + rng.choices([1, 1.6, 18, 20.99, 21, 400], [30, 9, 1, 1, 1, 1])[0]
        ),
    )
    return row | {name: None for name in MEASURES if rng.random() < 0.04}


def _make_predictions(rng: random.Random, observations: list[dict]) -> list[dict]:
    obs_ids = [row["obs_id"] for row in rng.sample(observations, 500)] + [123_456]
    rows = [
        {
            "prediction_id": prediction_id,
            "obs_id": rng.choice(obs_ids),
            "model": rng.choice(["sheet", "Sheet", "legacy"]),
            "prediction": rng.choices(
                [rng.uniform(-5, 45), None, math.nan], [20, 1, 1]
            )[0],
        }
        for prediction_id in range(1200)
    ]
    return rows + rng.sample(rows, 40)


def _make_plans(rng: random.Random) -> list[dict]:
    plan_ids, rows = count(), []
    for product_id in [*_PRODUCT_IDS, "unlisted"]:
        for model in rng.sample(["sheet", "Sheet", "legacy"], rng.randint(1, 3)):
            for week in rng.choices(range(-2, 63), k=110):
                planned = rng.uniform(0, 250)
                bounds = {
                    "lo95": planned - 90,
                    "lo80": planned - 50,
                    "hi80": planned + 50,
                }
                forecast = {
                    "planned": planned,
                    "hi95": planned + rng.uniform(45, 120),
                    **bounds,
                }
                if rng.random() < 0.1:
                    forecast[rng.choice(list(forecast))] = rng.choice([None, math.nan])
                week_start = day(7 * week + (rng.random() < 0.03))
                key = {
                    "plan_id": next(plan_ids),
                    "product_id": product_id,
                    "model": model,
                    "week": week_start,
                }
                rows.append(key | forecast)
    return rows


def _make_metric_files() -> list[dict]:
    bodies = [
        '{"random_forest": {"MAE": 1.5, "RMSE": 2, "MAPE": 9e15, "R2": 0.86}, "boosted_trees": {}}',
        '{"myModel_v2  x": {"MAE": "N/A", "mae": 3, "RMSE": null, "R2": 0.85, "notes": [1]}}',
        None,
        "",
        "[]",
        "{}",
        '{"random_forest": {"MAE": 1',
        '{"random_forest": {}, "other": 3}',
    ]
    return [
        {"run_id": run_id, "written_at": instant(-run_id), "body": body}
        for run_id, body in enumerate(bodies)
    ]
