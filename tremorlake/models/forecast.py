"""Forecast next week's event rate for each one-degree cell with a self-exciting (Hawkes) model.

A cell's weekly count is Poisson distributed. Its rate is a weighted sum of *source* features: the long-term
rates of the cell, its neighbours and the globe, and the recent events in the cell and its neighbours, binned
by age and weighted by magnitude. The fitted weights capture how triggering decays over time, spreads in
space and grows with magnitude, as in the ETAS model (Ogata 1988) with a histogram kernel.

Events are pre-aggregated by cell and day, so the cost of fitting is bounded by the number of cells and days.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expm1,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    when,
)

from tremorlake.functions.sphere import has_valid_coordinates
from tremorlake.models import features
from tremorlake.sources.scratch import materialize

# Event age ranges in days at the start of the week, and exponents a of the productivity 10^(a * magnitude).
LAG_WINDOWS = {"day": (1, 1), "week": (2, 7), "month": (8, 28)}
EXPONENTS = {"gentle": 0.4, "steep": 1.0}

RATES_SCHEMA = """cell_row int, cell_col int, week_start date,
    background_events double, triggered_events double, expected_events double, probability double"""

_CELL_KEYS = ["cell_row", "cell_col"]
_GLOBAL_CELL_COUNT = 180 * 360
_TRIGGER_FEATURES = [
    f"{lag}_{exponent}" for lag, exponent in product(LAG_WINDOWS, EXPONENTS)
]
_BACKGROUND_SOURCES = ["globe", "own_usual", "near_usual"]
_TRIGGERED_SOURCES = [
    f"{scope}_{trigger}" for scope in ("own", "near") for trigger in _TRIGGER_FEATURES
]


class Forecast(NamedTuple):
    """The forecast rates per cell and the fitted weight of each source feature."""

    rates: DataFrame
    weights: dict[str, float]


def _wrap_longitude(column: Column) -> Column:
    return (pmod(column + 180, lit(360)) - 180).cast("int")


def _explode_neighbours(cells: DataFrame) -> DataFrame:
    """Explode each row to its own cell and the eight neighbours, identified by other_row and other_col."""
    offsets = explode(lit([-1, 0, 1]))
    exploded = cells.withColumn("north", offsets).withColumn("east", offsets)
    return exploded.select(
        *cells.columns,
        (col("cell_row") + col("north")).alias("other_row"),
        _wrap_longitude(col("cell_col") + col("east")).alias("other_col"),
        ((col("north") == 0) & (col("east") == 0)).alias("is_own"),
    )


def _cell_and_neighbour_mean(name: str) -> list[Column]:
    """Return aggregate expressions for a cell's own value and the mean over its eight neighbours."""
    value = coalesce(name, lit(0.0))
    is_own = col("is_own").cast("double")
    return [
        F.sum(value * is_own).alias(f"own_{name}"),
        (F.sum(value * (1 - is_own)) / 8).alias(f"near_{name}"),
    ]


def _aggregate_weekly_activity(events: DataFrame, start: date) -> DataFrame:
    """Aggregate event counts and lagged trigger features by cell and week. Week 0 begins at ``start``."""
    day = datediff(to_date("date_time"), lit(start))
    daily = events.groupBy(
        floor("latitude").cast("int").alias("cell_row"),
        _wrap_longitude(floor("longitude")).alias("cell_col"),
        day.alias("day"),
    ).agg(
        count("*").alias("events"),
        *(
            F.sum(F.pow(10, a * (features.repaired_magnitude() - 5))).alias(name)
            for name, a in EXPONENTS.items()
        ),
    )
    max_lag = max(upper for _, upper in LAG_WINDOWS.values())
    weeks = sequence(
        floor(col("day") / 7), least(floor((col("day") + max_lag) / 7), lit(0))
    )
    age = col("week") * 7 - col("day")
    return (
        daily.withColumn("week", explode(weeks))
        .groupBy(*_CELL_KEYS, "week")
        .agg(
            F.sum(when(age <= 0, col("events")).otherwise(0)).alias("events"),
            *(
                F.sum(
                    when(age.between(*LAG_WINDOWS[lag]), col(exponent)).otherwise(0.0)
                ).alias(f"{lag}_{exponent}")
                for lag, exponent in product(LAG_WINDOWS, EXPONENTS)
            ),
        )
    )


def _build_source_features(
    activity: DataFrame, num_weeks: float, event_count: int
) -> DataFrame:
    """Build the source features for each past cell-week with events and for each cell in the forecast week.

    Empty weeks affect the likelihood only through the feature totals, so they need no rows.
    """
    background_rates = (
        _explode_neighbours(
            activity.groupBy(*_CELL_KEYS).agg(
                (F.sum("events") / num_weeks).alias("usual")
            )
        )
        .where(col("other_row").between(-90, 90))
        .groupBy(col("other_row").alias("cell_row"), col("other_col").alias("cell_col"))
        .agg(*_cell_and_neighbour_mean("usual"))
    )
    targets = activity.where(col("events") > 0).select(*_CELL_KEYS, "week", "events")
    targets = targets.union(background_rates.select(*_CELL_KEYS, lit(0), lit(0)))
    triggers = activity.drop("events").withColumnsRenamed(
        {"cell_row": "other_row", "cell_col": "other_col"}
    )
    return (
        _explode_neighbours(targets)
        .join(triggers, ["other_row", "other_col", "week"], "left")
        .groupBy(*targets.columns)
        .agg(
            *(
                column
                for name in _TRIGGER_FEATURES
                for column in _cell_and_neighbour_mean(name)
            )
        )
        .join(background_rates, _CELL_KEYS)
        # Exclude the week's own events from the cell's long-term rate to avoid target leakage.
        .withColumn(
            "own_usual",
            greatest(col("own_usual") - col("events") / num_weeks, lit(0.0)),
        )
        .withColumn("globe", lit(event_count / num_weeks / _GLOBAL_CELL_COUNT))
    )


def _weighted_rate(weights: dict[str, float], names: list[str]) -> Column:
    """Return the weighted sum of the named features. Using an array avoids new codegen when the weights change."""
    weights_sql = ", ".join(f"{weights[name]!r}D" for name in names)
    terms_sql = f"zip_with(array({', '.join(names)}), array({weights_sql}), (source, weight) -> source * weight)"
    return expr(f"aggregate({terms_sql}, 0D, (total, term) -> total + term)")


def _fit_weights(
    history: DataFrame, totals: dict[str, float], tolerance: float, max_passes: int
) -> dict[str, float]:
    """Fit the weights by expectation-maximisation: attribute events to sources, then rescale each to its share."""
    names = list(totals)
    exposure = np.maximum(list(totals.values()), 1e-12)
    event_count = totals["globe"]
    initial_shares = np.array(
        [0.3 if name in _BACKGROUND_SOURCES else 0.005 for name in names]
    ) * (exposure > 1e-12)
    weights = initial_shares * event_count / exposure
    log_likelihood = -np.inf
    aggregates = [
        expr("sum(events * ln(rate))"),
        *(expr(f"sum(events * {name} / rate)") for name in names),
    ]
    for _ in range(max_passes):
        with_rate = history.withColumn(
            "rate", _weighted_rate(dict(zip(names, weights.tolist())), names)
        )
        log_rate_sum, *gradients = with_rate.agg(*aggregates).collect()[0]
        prev_log_likelihood = log_likelihood
        log_likelihood = log_rate_sum - weights @ exposure
        weights = weights * gradients / exposure
        if log_likelihood - prev_log_likelihood < tolerance * event_count:
            break
    return dict(zip(names, weights.tolist()))


def forecast_week(
    events: DataFrame,
    start: date | None = None,
    *,
    tolerance: float = 2e-4,
    max_passes: int = 50,
) -> Forecast:
    """Fit the model to the events before ``start`` (all events by default) and forecast the week from that date.

    The result has one row for each cell that has past events or is adjacent to one that does.
    """
    training = events.where(has_valid_coordinates())
    if start:
        training = training.where(to_date("date_time") < start)
    event_count, min_time, max_time = training.agg(
        count("*"), F.min("date_time"), F.max("date_time")
    ).first()
    if not event_count:
        return Forecast(events.sparkSession.createDataFrame([], RATES_SCHEMA), {})
    start = start or max_time.date() + timedelta(days=1)

    activity = materialize(_aggregate_weekly_activity(training, start), "activity")
    sources = materialize(
        _build_source_features(
            activity, (start - min_time.date()).days / 7, event_count
        ),
        "sources",
    )
    is_past = col("week") < 0
    trigger_sums = activity.where(is_past).agg(*map(F.sum, _TRIGGER_FEATURES)).first()
    totals = dict.fromkeys(_BACKGROUND_SOURCES, event_count) | dict(
        zip(_TRIGGERED_SOURCES, [*trigger_sums, *trigger_sums])
    )
    weights = _fit_weights(sources.where(is_past), totals, tolerance, max_passes)

    expected = col("background_events") + col("triggered_events")
    rates = sources.where(~is_past).select(
        *_CELL_KEYS,
        lit(start).alias("week_start"),
        _weighted_rate(weights, _BACKGROUND_SOURCES).alias("background_events"),
        _weighted_rate(weights, _TRIGGERED_SOURCES).alias("triggered_events"),
    )
    return Forecast(
        rates.withColumns(
            {"expected_events": expected, "probability": -expm1(-expected)}
        ),
        weights,
    )
