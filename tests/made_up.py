"""Synthetic test tables. All values, including the deliberately corrupted ones, are fictional."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stratafold.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def write_tables(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_trip(
    pickup: datetime = datetime(2024, 5, 6, 9), seconds: float = 600, **overrides
) -> dict:
    """Build a valid weekday card trip from a central zone, with optional field ``overrides``."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 2.0,
        "trip_distance": 2.5,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 4,
        "dolocationid": 7,
        "payment_type": 1,
        "fare_amount": 15.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 3.5,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 22.0,
        "congestion_surcharge": 2.0,
        "airport_fee": 0.0,
        "file_month": pickup.month,
    } | overrides


def make_clean_trips(n: int, seed: int) -> list[dict]:
    """Generate valid trips across the year, where lower fares tend to get higher tip rates."""
    rng = random.Random(seed)
    fares = [round(rng.uniform(4, 70), 1) for _ in range(n)]
    return [
        make_trip(
            datetime(2024, 1, 1) + timedelta(hours=rng.randrange(366 * 24)),
            seconds=rng.randrange(60, 4000),
            pulocationid=rng.choice([4, 4, 4, 7, 8, 9, 132, 999]),
            payment_type=rng.choice([1, 1, 1, 2]),
            trip_distance=round(fare / rng.uniform(4, 7), 2),
            fare_amount=fare,
            tip_amount=round(fare * (0.25 if rng.random() > fare / 80 else 0.1), 2),
        )
        for fare in fares
    ]


def make_edge_case_trips() -> list[dict]:
    rows = [make_trip(**{name: None}) for name in make_trip() if name != "file_month"]
    double_columns = [
        name for name, value in make_trip().items() if isinstance(value, float)
    ]
    rows += [
        make_trip(**{name: value})
        for name in double_columns
        for value in (NAN, INF, -INF, 0.0, -1.0)
    ]
    rows += [
        make_trip(store_and_fwd_flag=flag)
        for flag in ("", " n", "Ñ", "￮", "😀", "x" * 3000)
    ]
    rows += [
        make_trip(seconds=seconds)
        for seconds in (-60, 0, 0.4, 10_799.9, 10_800, 86_000)
    ]
    rows += [make_trip(trip_distance=miles) for miles in (199.99, 200.0)]
    rows += [make_trip(ratecodeid=99.0), make_trip(file_month=8)]
    rows += [make_trip(tip_amount=3.0), make_trip(tip_amount=900.0)]
    rows += [
        make_trip(pickup)
        for pickup in (
            datetime(2023, 12, 31, 23, 59, 59, 999_999),
            datetime(2024, 1, 1),
            datetime(2024, 12, 31, 23, 59, 59, 999_999),
            datetime(2025, 1, 1),
            # Pickups around New York's DST transitions (the skipped and repeated hours).
            datetime(2024, 3, 10, 1, 55),
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 3, 5),
            datetime(2024, 11, 3, 1, 55),
        )
    ]
    rows += [
        make_trip(datetime(2024, 5, 6, 9, 0, 0, 900_000), seconds=s)
        for s in (0.2, 10_799.2)
    ]
    return rows + [make_trip(datetime(2024, 7, 4, 12))] * 300


def scores(
    p: np.ndarray, positive_prob: np.ndarray, seed: int = 0, **keys: int
) -> pd.DataFrame:
    """Build predictions with scores ``p`` and Bernoulli labels drawn from ``positive_prob``."""
    y = np.random.default_rng(seed).random(len(p)) < positive_prob
    return pd.DataFrame(
        {**keys, "y": y.astype("int32"), "p": p, "yhat": (p > 0.5).astype(float)}
    )


def make_edge_case_runs(n: int) -> pd.DataFrame:
    """Generate runs of ``n`` rows with score distributions that stress histogram binning."""
    u = np.random.default_rng(7).random(n)
    distributions = [
        (u, u),
        (0.75 + u * 1e-9, u),
        (np.where(u < 0.4, 0.5, 0.499 + u / 500), 0.2 + 0.6 * u),
        (np.exp(-600 * u), 1 - u),
        (np.round(u * 40) / 40, u),
        (u, np.where(u > 0.998, 0.8, 0.001)),
        (u, 1 - u),
        (u, u > 0.6),
        (np.full(n, 0.75), 0.75),
        (u, 1.0),
        (u, 0.0),
        (np.r_[0.0, 0.6 + u[1:] / 1000], u),
    ]
    runs = (
        scores(p, positive_prob, seed=run, run_id=run)
        for run, (p, positive_prob) in enumerate(distributions)
    )
    return pd.concat(runs, ignore_index=True)


def _make_logged_scores() -> tuple[list[dict], list[dict]]:
    def make_row(run_id: int, fold: int, example_id: int, y=1, p=0.5, yhat=1.0) -> dict:
        return {
            "run_id": run_id,
            "fold": fold,
            "example_id": example_id,
            "y": y,
            "p": p,
            "yhat": yhat,
        }

    test = [
        make_row(s.run_id, example_id % 3, example_id, s.y, s.p, s.yhat)
        for example_id, s in enumerate(make_edge_case_runs(90).itertuples())
    ]
    train = [
        held_out | {"fold": fold, "p": held_out["p"] * (0.9 + 0.1 * held_out["y"])}
        for held_out in test[: 5 * 90]
        for fold in range(3)
        if fold != held_out["fold"] or held_out["example_id"] in (1, 100)
    ]
    boundary_scores = [math.nextafter(i / 40, 0) for i in range(1, 41)]
    test += [
        make_row(20, 1 + n % 2, n, n % 3 % 2, p)
        for n, p in enumerate([0.0, 1.0, *boundary_scores])
    ]
    test += [make_row(0, 0, 5000, p=invalid) for invalid in (None, NAN, INF, -0.1, 1.1)]
    test += [make_row(0, 1, 5000, y=invalid) for invalid in (None, -1, 2)] + [
        make_row(0, 2, 5000, yhat=None)
    ]
    test += [make_row(21, 0, 1), make_row(22, 0, 1, p=NAN), *test[:5]]
    train += [make_row(0, 7, 3), make_row(23, 0, 1), make_row(21, 0, 2, p=None)]
    return test, train[1:]


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all input tables with edge-case data."""
    int_trips = table(
        "trips",
        make_clean_trips(60, seed=2) + [make_trip(ratecodeid=99.0, file_month=2)],
    )
    for name in (
        "passenger_count",
        "ratecodeid",
        "congestion_surcharge",
        "airport_fee",
    ):
        int_trips = int_trips.set_column(
            int_trips.column_names.index(name), name, int_trips[name].cast("int64")
        )
    legacy_trips = table(
        "trips", make_clean_trips(40, seed=3) + [make_trip(fare_amount=NAN)]
    )
    legacy_trips = legacy_trips.drop_columns(
        ["congestion_surcharge", "airport_fee", "payment_type"]
    )
    legacy_trips = legacy_trips.select(legacy_trips.column_names[::-1])
    legacy_trips = legacy_trips.append_column(
        "payment_type", pa.array([1] * len(legacy_trips), pa.int32())
    )

    zones = [
        (4, "Old Market", "Manhattan", False),
        (7, "Old Market", " MANHATTAN ", False),
        (8, None, None, None),
        (9, "Höhe", "Manhattan", None),
        (132, "Airfield", "Manhattan", True),
        (200, "Unvisited", "Outskirts", False),
    ]
    importances = [
        (1, fold, f"f_{n}", n // 2 / 56) for fold in range(3) for n in range(16)
    ]
    importances += [(2, 0, "Fare", 0.5), (2, 0, "fare ", 0.5), (2, 1, "Fare", 0.5)]
    importances += [(2, 2, "Fare", NAN), (3, 0, "fare", None), (3, 1, "fare", INF)]
    runs = [(run, "forest", 3) for run in range(1, 12)] + [
        (20, "tree", 2),
        (30, "linear", 5),
    ]
    test, train = _make_logged_scores()

    def from_tuples(name: str, rows: list[tuple]) -> pa.Table:
        return table(name, [dict(zip(SCHEMAS[name].names, row)) for row in rows])

    return {
        "trips": table("trips", make_clean_trips(500, seed=1) + make_edge_case_trips()),
        "trips_int": int_trips.append_column(
            "booking_fee", pa.array([0.0] * len(int_trips))
        ),
        "trips_legacy": legacy_trips.append_column(
            "meter_note", pa.array([""] * len(legacy_trips))
        ),
        "zones": from_tuples("zones", zones),
        "model_runs": from_tuples("model_runs", runs),
        "test_scores": table("test_scores", test),
        "train_scores": table("train_scores", train),
        "importances": from_tuples("importances", importances),
    }
