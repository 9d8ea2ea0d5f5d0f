"""Tests for the ML models. Predictions are evaluated on days held out from training."""

from datetime import date

import numpy as np
import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from skyledger.learning import clustering, flights, markets, weather
from skyledger.operators import observations, rise
from skyledger.sources.tables import InputReader
from tests.support import run_reference_sql, observation, rows, parse_utc

BEFORE_ALL_DATA = date(2000, 1, 1)


@pytest.fixture
def predict(spark, sample_tables):
    """Return a helper that runs a model with two partitionings and asserts identical results."""

    def run_model(query):
        other_session = spark.newSession()
        other_session.conf.set("spark.sql.adaptive.enabled", "false")
        other_session.conf.set("spark.sql.shuffle.partitions", "3")
        result_dfs = [
            query(session, sample_tables) for session in (spark, other_session)
        ]
        first_pdf, second_pdf = (
            df.orderBy(*df.columns).toArrow().to_pandas() for df in result_dfs
        )
        assert_frame_equal(first_pdf, second_pdf, check_exact=True)
        return first_pdf

    return run_model


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_rise_model_beats_hourly_mean_baseline(predict, sample_tables):
    history_pdf = run_reference_sql("intraday_progression", sample_tables).to_pandas()
    is_training = history_pdf.local_date < date(2026, 11, 1)
    holdout_pdf = history_pdf[~is_training]
    hourly_mean = holdout_pdf.hour_local.map(
        history_pdf[is_training].groupby("hour_local").remaining_delta_f.mean()
    )
    result = predict(weather.learned_remaining_rise)
    assert len(result) == len(holdout_pdf)
    assert result.predicted_rise_f.ge(0).all()
    rmse = np.sqrt(np.mean((result.predicted_rise_f - result.actual_rise_f) ** 2))
    assert rmse <= 0.9 * np.sqrt(
        np.mean((hourly_mean - holdout_pdf.remaining_delta_f) ** 2)
    )


def test_rise_predictions_do_not_leak_future_observations(spark, small_tables):
    cleaned_df = observations.deduplicate_observations(
        *InputReader(spark, small_tables).tables("observations", "stations")
    )
    is_before_cutoff = F.expr("obs_ts < TIMESTAMP '2026-11-01 17:00:00Z'")
    perturbed_df = cleaned_df.withColumn(
        "temp_c", F.when(is_before_cutoff, F.col("temp_c")).otherwise(45.0)
    )
    expected_df, actual_df = (
        weather.predict_remaining_rise(rise.compute_progression(df), date(2026, 11, 1))
        .where(is_before_cutoff)
        .drop("actual_rise_f")
        for df in (cleaned_df, perturbed_df)
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect()) != []


def test_win_model_brier_score_is_within_tolerance_of_market_baseline(predict):
    result = predict(markets.learned_contract_win)
    assert result.win_probability.between(0, 1).all()
    market_brier_score = np.mean((result.mid_cents / 100 - result.won) ** 2)
    assert (
        np.mean((result.win_probability - result.won) ** 2) <= 1.05 * market_brier_score
    )
    assert result.groupby("mid_cents").win_probability.nunique().max() > 1


def test_bulletin_text_predicts_warming(predict):
    result = predict(weather.learned_bulletin_warming)
    assert compute_roc_auc(result.warmer, result.warmer_probability) >= 0.7


def test_airline_and_schedule_predict_delays(predict):
    result = predict(flights.learned_departure_delay)
    assert compute_roc_auc(result.late, result.late_probability) >= 0.75


def test_regimes_explain_most_variance_and_are_numbered_by_swing(
    predict, sample_tables
):
    cleaned_pdf = run_reference_sql("clean_observations", sample_tables).to_pandas()
    blocks_pdf = cleaned_pdf.assign(block=cleaned_pdf.obs_local.dt.hour // 3)
    means = blocks_pdf.pivot_table(
        "temp_c", ["station_id", "local_date"], "block"
    ).dropna()
    profiles = means.sub(means.mean(axis=1), axis=0)
    result = predict(weather.learned_day_regimes).set_index(
        ["station_id", "local_date"]
    )
    assert result.swing_c.to_dict() == pytest.approx(
        (means.max(axis=1) - means.min(axis=1)).to_dict()
    )
    within_cluster_sse = (
        ((profiles - profiles.groupby(result.regime).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.4 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    mean_swings = result.groupby("regime").swing_c.mean()
    assert list(mean_swings.sort_values().index) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("query", "fallback"),
    [
        (weather.learned_remaining_rise, "predicted_rise_f = 0"),
        (weather.learned_bulletin_warming, "warmer_probability = 0.5"),
        (markets.learned_contract_win, "win_probability = mid_cents / 100"),
        (flights.learned_departure_delay, "late_probability = 0.5"),
    ],
)
def test_models_use_fallback_without_training_data(
    spark, small_tables, query, fallback
):
    predictions_df = query(spark, small_tables, first_predicted=BEFORE_ALL_DATA)
    assert predictions_df.selectExpr(fallback).distinct().collect() == [(True,)]


def test_calibration_pools_prices_that_violate_monotonicity(spark):
    outcomes = [(10.0, False), (20.0, True), (30.0, False), (30.0, False), (40.0, True)]
    prices_df = spark.createDataFrame(outcomes, "mid_cents double, won boolean")
    calibrated_df = markets.calibrate_prices(
        prices_df.withColumn("strike_type", F.lit("between"))
    )
    assert [
        row.calibrated_probability
        for row in calibrated_df.orderBy("mid_cents").collect()
    ] == [
        0,
        1 / 3,
        1 / 3,
        1,
    ]


def test_delay_model_handles_two_training_rows_with_uninformative_features(spark):
    departures_df = spark.createDataFrame(
        [
            (f"Q{day}", "A", None, None, parse_utc(f"2026-03-{day} 08:00"), delay)
            for day, delay in [(10, 0), (11, 30), (12, 5)]
        ],
        "flight_icao string, dep_iata string, arr_iata string, airline_name string,"
        " dep_scheduled_utc timestamp, dep_delay long",
    )
    (prediction,) = flights.predict_delays(departures_df, date(2026, 3, 12)).collect()
    assert prediction.late_probability == pytest.approx(0.5)


def test_warming_model_ignores_case_and_out_of_vocabulary_words(spark):
    texts = ["Warmer.", "Cooler.", "warmer", "WARMER, unheard-of", "cooler", ""]
    bulletins_df = spark.createDataFrame(
        [
            (str(day), "S", date(2026, 3, day), text)
            for day, text in enumerate(texts, start=1)
        ],
        "bulletin_path string, station_id string, issue_date date, filtered_text string",
    )
    daily_highs_df = spark.createDataFrame(
        [("S", date(2026, 3, day), 70 if day == 2 else 60) for day in range(1, 8)],
        "station_id string, local_date date, high_f int",
    )
    predictions_df = weather.predict_warming(
        bulletins_df, daily_highs_df, date(2026, 3, 3)
    ).orderBy("bulletin_path")
    p_lowercase, p_uppercase, p_cooler, p_empty = (
        row.warmer_probability for row in predictions_df.collect()
    )
    assert p_lowercase == p_uppercase > p_empty > p_cooler


def test_identical_days_form_one_regime(spark, data):
    data.add(
        "observations",
        *[
            observation(f"2026-03-{day} {hour:02}:00", 10.0)
            for day in (20, 21, 22)
            for hour in range(24)
        ],
    )
    assert (
        rows(weather.learned_day_regimes(spark, data), "swing_c", "regime")
        == [(0.0, 0)] * 2
    )


def test_centroids_are_independent_of_partitioning(spark):
    points_df = spark.range(300).selectExpr(
        "id % 3 * 10 + sin(id) AS x", "cos(id) AS y"
    )
    centroids = clustering.fit_centroids(points_df.repartition(7), ["x", "y"], 3)
    assert sorted(centroids[:, 0]) == pytest.approx([0, 10, 20], abs=0.1)
    assert (
        clustering.fit_centroids(points_df.coalesce(1), ["x", "y"], 3) == centroids
    ).all()
