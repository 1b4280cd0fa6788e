"""Tests for the models, evaluated on held-out events."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.samples import make_event, make_df, rows
from tremorlake import schemas
from tremorlake.functions.events import ALERT_LEVELS
from tremorlake.functions.sphere import has_valid_coordinates
from tremorlake.models import (
    alerts,
    features,
    forecast,
    intensity,
    suspects,
    tsunami,
    zones,
)
from tremorlake.queries import learning
from tremorlake.sources.datasets import Dataset


@pytest.fixture(scope="module")
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def catalog(data) -> pd.DataFrame:
    return pd.read_parquet(data.path("quake_catalog"))


@pytest.fixture(scope="module")
def earlier(catalog) -> pd.DataFrame:
    return catalog[catalog.date_time < features.TRAINING_END]


def test_tsunami_classifier_auc_and_brier_score_on_held_out_events(
    spark, data, catalog, earlier
):
    scored = learning.tsunami_classifier(spark, data.folder).toPandas()
    assert len(scored) == len(catalog) - len(earlier)
    assert scored.probability.between(0, 1).all()
    labelled = scored[scored.tsunami.isin([0, 1])]
    is_positive = labelled.tsunami == 1
    auc = (
        labelled.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    base_rate = earlier.tsunami[earlier.tsunami.isin([0, 1])].mean()
    assert auc > 0.8
    assert ((labelled.probability - labelled.tsunami) ** 2).mean() < (
        (base_rate - labelled.tsunami) ** 2
    ).mean()


def test_alert_imputation_beats_majority_class_baseline(data, catalog, earlier):
    imputed = alerts.impute_alerts(data.catalog).toPandas()
    train_labels = earlier.alert[earlier.alert.isin(ALERT_LEVELS)]
    held_out = imputed[imputed.held_out]
    assert len(imputed) == len(catalog) - len(train_labels)
    assert imputed.predicted_alert.isin(ALERT_LEVELS).all()
    assert (held_out.predicted_alert != held_out.alert).sum() <= 0.75 * (
        held_out.alert != train_labels.mode()[0]
    ).sum()


def test_intensity_regression_beats_mean_baseline(data, catalog, earlier):
    estimated = intensity.estimate_intensity(data.catalog).toPandas()
    train_labels = earlier.mmi[earlier.mmi.between(1, 12)]
    predictions = estimated.predicted_mmi, train_labels.mean()
    rmse, baseline_rmse = (
        ((prediction - estimated.mmi) ** 2).mean() ** 0.5 for prediction in predictions
    )
    assert len(estimated) == len(catalog) - len(train_labels)
    assert estimated.predicted_mmi.between(1, 12).all()
    assert rmse <= 0.65 * baseline_rmse


def test_held_out_labels_do_not_leak_into_intensity_estimates(data):
    masked_df = data.catalog.withColumn(
        "mmi", when(features.is_before(features.TRAINING_END), col("mmi"))
    )
    estimates = map(intensity.estimate_intensity, (data.catalog, masked_df))
    unmasked_sum, masked_sum = (
        df.agg(F.sum("predicted_mmi")).first()[0] for df in estimates
    )
    assert unmasked_sum == pytest.approx(masked_sum, rel=1e-9)


def test_held_out_labels_do_not_leak_into_tsunami_or_alert_predictions(
    spark, data_root, tmp_path
):
    events_df = Dataset(spark, str(data_root / "sf0.01")).catalog
    is_train = features.is_before(features.TRAINING_END)
    overrides = {"tsunami": 1 - col("tsunami"), "alert": lit("red")}
    altered_df = events_df.withColumns(
        {
            name: when(is_train, col(name)).otherwise(overrides[name])
            for name in overrides
        }
    )

    def train_and_predict(catalog, model_path: str) -> tuple[dict, list]:
        tsunami.train(catalog, model_path)
        probabilities = dict(
            rows(tsunami.score(catalog, model_path), "id", "probability")
        )
        return probabilities, rows(
            alerts.impute_alerts(catalog), "id", "predicted_alert"
        )

    probabilities, levels = train_and_predict(events_df, str(tmp_path / "true"))
    assert train_and_predict(altered_df, str(tmp_path / "altered")) == (
        pytest.approx(probabilities, abs=1e-9),
        levels,
    )


@pytest.mark.parametrize("year", [2019, 2021], ids=["one example", "no example"])
def test_models_predict_with_one_or_no_training_examples(spark, tmp_path, year):
    events = [
        make_event(
            "example", date_time=datetime(year, 1, 1), tsunami=0, alert="green", mmi=3.0
        ),
        make_event(
            "odd",
            magnitude=1e300,
            depth=float("nan"),
            dmin=-999.0,
            mmi=99.0,
            latitude=500.0,
        ),
    ]
    events_df = make_df(spark, events, schemas.SILVER)
    model_path = str(tmp_path / "model")
    tsunami.train(events_df, model_path)
    assert (
        0
        <= tsunami.score(events_df, model_path).where("id = 'odd'").first().probability
        <= 0.5
    )
    assert (
        alerts.impute_alerts(events_df).where("id = 'odd'").first().predicted_alert
        == "green"
    )
    assert (
        1
        <= intensity.estimate_intensity(events_df)
        .where("id = 'odd'")
        .first()
        .predicted_mmi
        <= 12
    )


def unit_vectors(lat, lon) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )


def test_zones_are_compact_and_converged_with_events_assigned_to_nearest_centroid(data):
    located_df = data.catalog.where(has_valid_coordinates()).select(
        "id", "latitude", "longitude"
    )
    zoned = located_df.join(
        zones.cluster_source_zones(data.catalog), "id", "left"
    ).toPandas()
    assert zoned.zone_no.between(0, 31).all()
    points = unit_vectors(zoned.latitude, zoned.longitude)
    centroids = unit_vectors(zoned.centre_lat, zoned.centre_lon)
    assert (
        (points @ np.unique(centroids, axis=0).T).max(axis=1)
        <= (points * centroids).sum(axis=1) + 1e-12
    ).all()
    inertia = ((points - centroids) ** 2).sum()
    zone_sums = pd.DataFrame(points).groupby(zoned.zone_no).sum().to_numpy()
    assert inertia <= 0.08 * ((points - points.mean(axis=0)) ** 2).sum()
    assert 2 * (len(points) - np.linalg.norm(zone_sums, axis=1).sum()) >= 0.98 * inertia


def test_each_epicentre_is_a_centroid_when_zones_outnumber_epicentres(spark):
    events_df = make_df(
        spark,
        [
            make_event("a"),
            make_event("b"),
            make_event("c", latitude=-36.0, longitude=-40.0),
        ],
        schemas.SILVER,
    )
    centres = [
        centre
        for _, *centre in rows(
            zones.cluster_source_zones(events_df), "id", "centre_lat", "centre_lon"
        )
    ]
    assert np.allclose(centres, [[36, 140], [36, 140], [-36, -40]])


def test_injected_anomalies_rank_as_top_outliers(spark, data, catalog):
    injected_events = [
        make_event("placeholder", magnitude=3.5, depth=-999.0),
        make_event("slipped point", magnitude=35.0, depth=15.0),
        make_event("contradiction", magnitude=2.5, mmi=8.5, nst=20),
        make_event("sparse", magnitude=3.6),
    ]
    events_df = data.catalog.union(make_df(spark, injected_events, schemas.SILVER))
    ranked = suspects.rank_outliers(events_df).toPandas().set_index("id")
    anomalies = ranked.loc[["placeholder", "slipped point", "contradiction"]]
    assert sorted(ranked.review_rank) == list(
        range(1, len(catalog) + len(injected_events) + 1)
    )
    assert (anomalies.review_rank < 0.01 * len(ranked)).all()
    assert list(anomalies.suspect_column) == ["depth", "magnitude", "mmi"]
    assert ranked.review_rank["sparse"] > 0.5 * len(ranked)


def test_forecast_beats_long_term_baseline_in_week_after_peak_day(data, catalog):
    located = catalog[
        catalog.latitude.between(-90, 90) & catalog.longitude.between(-180, 180)
    ]
    cells = pd.DataFrame(
        {"cell_row": located.latitude // 1, "cell_col": located.longitude // 1}
    ).astype(int)
    dates = located.date_time.dt.date
    start = dates[dates.between(date(2020, 1, 1), date(2024, 12, 31))].mode()[
        0
    ] + timedelta(days=1)
    rates = (
        forecast.forecast_week(data.catalog, start)
        .rates.toPandas()
        .set_index(["cell_row", "cell_col"])
    )
    baseline_rates = cells[dates < start].value_counts() / (
        (start - dates.min()).days / 7
    )
    observed = cells[dates.between(start, start + timedelta(days=6))].value_counts()

    def log_likelihood(expected: pd.Series) -> float:
        return (
            observed * np.log(expected.reindex(observed.index, fill_value=0) + 1e-4)
        ).sum() - expected.sum()

    assert rates.probability.between(0, 1).all()
    assert log_likelihood(rates.expected_events) > log_likelihood(baseline_rates)
