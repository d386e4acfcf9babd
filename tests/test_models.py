"""Model tests: holdout accuracy, no data leakage, and fits validated against NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import EPOCH, HOUR, MINUTE, timestamp_lit
from skyledger.models import anomalies, climate, forecast, imputation
from skyledger.plans import learning
from skyledger.plans.moments import ARCHIVE_START, NOW, TRAIN_BEFORE
from skyledger.plans.shared_sql import READINGS
from skyledger.sources import inputs
from tests.compare import assert_same_table, run_sql
from tests.feeds import make_reading, readings, collect_records, write_feed

HOURLY_SQL = f"""
    WITH {READINGS},
    hours AS (
        SELECT city, date_trunc('hour', observed_at) AS hour_start, max(rank) > 0 AS alerted,
            avg(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS mean
        FROM usable GROUP BY ALL)"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def sunny_feed(tmp_path_factory):
    """Synthetic feed with afternoons above the heat threshold, plus gaps, duplicates and invalid values."""
    rng = np.random.default_rng(11)
    rows = []
    for city in range(20):
        mean_temp = rng.uniform(26, 32)
        longitude = rng.uniform(-180, 180)
        for step in rng.choice(2 * 87, 260):
            diurnal_factor = math.cos(math.radians(step * 7.5 + longitude - 225))
            time = ARCHIVE_START + int(step) * 30 * MINUTE
            # The -999 sentinel triggers an unpredictable alert, so keep it out of the holdout day.
            invalid_value = -999 if time < TRAIN_BEFORE else math.inf
            value = rng.choice(
                [
                    mean_temp + 8 * diurnal_factor + rng.normal(0, 0.3),
                    math.nan,
                    invalid_value,
                ],
                p=[0.98, 0.01, 0.01],
            )
            rows.append(
                make_reading(
                    f"{city}",
                    time,
                    temperature_c=value,
                    longitude=longitude if city else None,
                )
            )
    rows += [
        make_reading(None, temperature_c=1),
        make_reading(observed_at=None),
        make_reading("0", EPOCH, temperature_c=1),
    ]
    archive_rows = [row | {"ingest_seq": seq} for seq, row in enumerate(rows)]
    return write_feed(tmp_path_factory.mktemp("sunny"), readings=archive_rows)


@pytest.fixture(params=["data_dir", "sunny_feed"])
def either_feed(request):
    return request.getfixturevalue(request.param)


def test_forecast_beats_persistence_baseline(spark, either_feed):
    result = learning.forecast_temperature(spark, either_feed).toArrow()
    expected_sql = f"""{HOURLY_SQL}
        SELECT a.city, a.hour_start, a.mean AS actual_c, b.mean AS baseline_c
        FROM hours a JOIN hours b ON a.city = b.city AND a.hour_start = b.hour_start + INTERVAL 3 HOUR
        WHERE a.hour_start >= '{TRAIN_BEFORE}' AND a.mean + b.mean IS NOT NULL"""
    assert_same_table(
        result.drop_columns("predicted_c"), run_sql(expected_sql, either_feed)
    )
    pdf = result.to_pandas()
    error, baseline_error = (
        (pdf[c] - pdf.actual_c).abs() for c in ("predicted_c", "baseline_c")
    )
    assert np.isfinite(error).all()
    assert error.mean() < 0.6 * baseline_error.mean()


def test_onset_risk_ranks_positives_above_negatives(spark, either_feed):
    result = learning.predict_alert_onset(spark, either_feed).toArrow()
    expected_sql = f"""{HOURLY_SQL}
        SELECT a.city, a.hour_start, b.alerted AS alert_follows
        FROM hours a JOIN hours b ON a.city = b.city AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
        WHERE a.hour_start >= '{TRAIN_BEFORE}' AND NOT a.alerted"""
    assert_same_table(result.drop_columns("risk"), run_sql(expected_sql, either_feed))
    pdf = result.to_pandas()
    positives = pdf.risk[pdf.alert_follows].to_numpy()
    negatives = pdf.risk[~pdf.alert_follows].to_numpy()
    assert pdf.risk.between(0, 1).all()
    assert (positives[:, None] > negatives).mean() > 0.85


@pytest.mark.parametrize(
    ("model", "column", "unaffected_until"),
    [
        (forecast.forecast_temperature, "predicted_c", 2),
        (forecast.alert_onset_risk, "risk", -1),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, data_root, model, column, unaffected_until
):
    archive_df = inputs.readings(spark, f"{data_root}/sf0.001")
    perturb_from = TRAIN_BEFORE + 4 * HOUR
    delta = F.when(F.col("observed_at") >= timestamp_lit(perturb_from), 9.0).otherwise(
        0.0
    )
    perturbed_df = archive_df.withColumns(
        {c: F.col(c) + delta for c in ("temperature_c", "wind_speed_kmh")}
    )

    def get_early_predictions(df):
        is_early = F.col("hour_start") <= timestamp_lit(
            perturb_from + unaffected_until * HOUR
        )
        return (
            model(df, TRAIN_BEFORE)
            .where(is_early)
            .select("city", "hour_start", column)
            .toArrow()
        )

    expected = get_early_predictions(archive_df)
    assert expected.num_rows > 0
    assert_same_table(get_early_predictions(perturbed_df), expected)


def test_apparent_temperature_imputation_fills_missing_values_and_beats_baseline(
    spark, data_dir
):
    raw_pdf = pd.read_parquet(f"{data_dir}/readings.parquet")
    pdf = (
        learning.impute_apparent_temperature(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(raw_pdf)
    )
    eligible_pdf = raw_pdf.dropna(subset="observed_at").query(
        "-90 <= temperature_c <= 60 and 0 <= humidity_pct <= 100 and 0 <= wind_speed_kmh <= 400"
    )
    assert sorted(pdf.ingest_seq) == sorted(eligible_pdf.ingest_seq)
    test_pdf = pdf[pdf.row_use == "test"]
    imputed_pdf = pdf[pdf.row_use == "fill"]
    assert (test_pdf.observed_at >= TRAIN_BEFORE).all() and (
        test_pdf.filled_c == test_pdf.reported_c
    ).all()
    assert (
        len(imputed_pdf) > 0 and (imputed_pdf.filled_c == imputed_pdf.predicted_c).all()
    )
    error, baseline_error = (
        (test_pdf[c] - test_pdf.reported_c).abs()
        for c in ("predicted_c", "temperature_c")
    )
    assert error.mean() < 0.25 * baseline_error.mean()


def test_condition_classifier_beats_majority_class_baseline(spark, data_dir):
    pdf = learning.infer_condition_group(spark, data_dir).toArrow().to_pandas()
    test_pdf = pdf[pdf.row_use == "test"]
    assert pdf.predicted_group.isin(list(imputation.CONDITION_GROUPS)).all()
    assert (pdf.reported_group.isna() == (pdf.row_use == "fill")).all()
    baseline_errors = len(test_pdf) - test_pdf.reported_group.value_counts().max()
    assert (
        test_pdf.predicted_group != test_pdf.reported_group
    ).sum() < 0.6 * baseline_errors


def test_imputation_fits_on_training_rows_only(spark):
    features = {
        "temperature_c": 10,
        "humidity_pct": 50,
        "wind_speed_kmh": 5,
        "precipitation_mm": 0,
    }
    train_row = make_reading(
        observed_at=ARCHIVE_START, apparent_temperature_c=8, weather_code=71, **features
    )
    test_row = make_reading(
        observed_at=TRAIN_BEFORE, apparent_temperature_c=30, weather_code=0, **features
    )
    unlabeled_row = make_reading(
        None, apparent_temperature_c=-999, weather_code=4, **features
    )
    archive_df = readings(
        spark,
        [
            train_row,
            test_row,
            test_row,
            unlabeled_row,
            test_row | {"humidity_pct": math.nan},
        ],
    )

    temperature_rows = collect_records(
        imputation.impute_apparent_temperature(archive_df, TRAIN_BEFORE), "ingest_seq"
    )
    assert [row["row_use"] for row in temperature_rows] == [
        "train",
        "test",
        "test",
        "fill",
    ]
    assert [row["filled_c"] for row in temperature_rows] == pytest.approx(
        [8, 30, 30, 8]
    )
    condition_rows = collect_records(
        imputation.infer_condition_group(archive_df, TRAIN_BEFORE), "ingest_seq"
    )
    assert [row["reported_group"] for row in condition_rows] == [
        "snow",
        "clear",
        "clear",
        None,
    ]
    assert {row["predicted_group"] for row in condition_rows} == {"snow"}


def test_climate_clusters_are_compact_and_converged(spark, data_dir):
    result = learning.climate_clusters(spark, data_dir).toArrow()
    profiles_sql = f"""
        WITH {READINGS}
        SELECT city, avg(temperature_c) AS avg_temp_c, stddev_pop(temperature_c) AS stddev_temp_c,
            avg(humidity_pct) AS avg_humidity_pct, avg(wind_speed_kmh) AS avg_wind_kmh
        FROM usable WHERE temperature_c BETWEEN -90 AND 60 AND humidity_pct BETWEEN 0 AND 100
            AND wind_speed_kmh BETWEEN 0 AND 400
        GROUP BY city HAVING count(*) >= 24"""
    assert_same_table(
        result.drop_columns("cluster_id"), run_sql(profiles_sql, data_dir)
    )
    pdf = result.to_pandas()
    points, labels = pdf.iloc[:, 1:5].to_numpy(), pdf.cluster_id.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.5 * (points**2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 2, 5])
def test_few_distinct_profiles_each_get_a_cluster(spark, distinct):
    rows = [
        make_reading(
            f"{city}",
            temperature_c=min(city, distinct - 1),
            humidity_pct=50,
            wind_speed_kmh=0.1,
        )
        for city in range(40)
        for _ in range(24)
    ]
    result = collect_records(
        climate.climate_clusters(readings(spark, rows + [make_reading("Brief")]))
    )
    assert len(result) == 40
    assert {row["cluster_id"] for row in result} == set(range(distinct))


def test_daily_cycles_match_numpy_least_squares(spark):
    rng = np.random.default_rng(9)
    minutes = rng.choice(3 * 1440, 200, replace=False)
    angle = minutes / 1440 * 2 * np.pi
    temperatures = (
        11 + 6 * np.cos(angle - 23.5 / 24 * 2 * np.pi) + rng.normal(0, 1, 200)
    )
    times = [ARCHIVE_START + int(minute) * MINUTE for minute in minutes]
    rows = [make_reading("Wavy", time, temperature_c=50.0) for time in times[:20]]
    rows += [
        make_reading("Wavy", time, temperature_c=value)
        for time, value in zip(times, temperatures)
    ]
    rows += [
        make_reading("Wavy", NOW, temperature_c=-999),
        make_reading("Wavy", None, temperature_c=1),
    ]
    rows += [make_reading("Flat", time, temperature_c=4.2) for time in times]
    rows += [
        make_reading("Brief", NOW + hour * HOUR, temperature_c=hour)
        for hour in range(11)
    ]

    design_matrix = np.column_stack([np.ones(200), np.cos(angle), np.sin(angle)])
    (intercept, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
        design_matrix, temperatures
    )
    peak_hour = math.atan2(sin_coef, cos_coef) * 12 / math.pi % 24
    assert {
        city: fit
        for city, *fit in climate.fit_daily_cycles(readings(spark, rows)).collect()
    } == {
        "Wavy": pytest.approx(
            [
                200,
                intercept,
                math.hypot(cos_coef, sin_coef),
                peak_hour,
                math.sqrt(rss / 200),
            ]
        ),
        "Flat": pytest.approx([200, 4.2, 0, None, 0], abs=1e-9),
    }


def test_multivariate_outlier_has_highest_anomaly_score(spark):
    rng = np.random.default_rng(10)

    def make_metrics(temperature, wind):
        values = (
            temperature,
            temperature - 2,
            rng.normal(60, 5),
            wind,
            1.5 * wind,
            1000.0,
        )
        return dict(zip(anomalies.NOISE_FLOORS, values))

    inliers = [
        make_reading(**make_metrics(rng.normal(15, 4), rng.uniform(5, 40)))
        for _ in range(300)
    ]
    outlier = make_reading(**make_metrics(15, 38) | {"wind_gusts_kmh": 9.0})
    sparse_row = make_reading(temperature_c=16.0, pressure_hpa=math.nan)
    archive_df = readings(
        spark,
        [
            outlier,
            sparse_row,
            make_reading(),
            make_reading("New", **make_metrics(15, 20)),
            *inliers,
            {},
        ],
    )
    rows = collect_records(anomalies.score_anomalies(archive_df), "ingest_seq")

    complete_cases = np.array(
        [[row[name] for name in anomalies.NOISE_FLOORS] for row in [outlier, *inliers]]
    )
    covariance = np.cov(complete_cases.T, bias=True) + np.diag(
        np.square(list(anomalies.NOISE_FLOORS.values()))
    )
    deviation = complete_cases[0] - complete_cases.mean(axis=0)
    assert rows[0]["score"] == pytest.approx(
        math.sqrt(deviation @ np.linalg.solve(covariance, deviation))
    )
    assert rows[0]["alert_level"] == "normal" and rows[0]["odd_metric"].startswith(
        "wind"
    )
    assert rows[1]["score"] == pytest.approx(
        abs(16 - complete_cases[:, 0].mean()) / math.sqrt(covariance[0, 0])
    )
    assert [row["is_unusual"] for row in rows] == [True, False, None, None] + [
        False
    ] * 300
