"""Tests that evaluate the models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterspan.plans.models import duty_overrun, queries, slot_fill
from rosterspan.plans.models.demand import forecast_demand
from rosterspan.plans.models.patterns import SHARES, segment
from rosterspan.plans.timelines.history import load_current_records
from rosterspan.sources.tables import Tables
from tests.builders import RosterBuilder, at, frame, make_source_df

MARCH_OFFSET_HOURS = 24 * 50
ON_TIME_RELEASE_EXPR = "sched_report_utc + (sched_release_local - sched_report_local)"


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def overwrite_from_cutoff(df, time_col: str, outcome_col: str, value_expr: str):
    """Set ``outcome_col`` to ``value_expr`` in all rows at or after the cutoff."""
    return df.withColumn(
        outcome_col,
        F.expr(
            f"IF({time_col} < TIMESTAMP_NTZ '{queries.CUTOFF}', {outcome_col}, {value_expr})"
        ),
    )


def test_slot_fill_model_meets_auc_threshold(spark, data_dir):
    scored_pdf = queries.slot_fill_model(spark, data_dir).toPandas()
    filled_count = scored_pdf.filled.sum()
    unfilled_count = (1 - scored_pdf.filled).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.filled == 1].mean()
        - (filled_count + 1) / 2
    ) / unfilled_count
    assert scored_pdf.probability.between(0, 1).all()
    assert auc >= 0.72


def test_overrun_model_outperforms_best_constant_baseline(spark, data_dir):
    scored_pdf = queries.duty_overrun_model(spark, data_dir).toPandas()
    rmse = np.sqrt(
        ((scored_pdf.predicted_minutes - scored_pdf.overrun_minutes) ** 2).mean(
            skipna=False
        )
    )
    assert rmse <= 0.92 * scored_pdf.overrun_minutes.std(ddof=0)


def test_forecast_outperforms_per_base_mean_baseline(spark, data_dir):
    season_start = date(2023, 10, 1)
    history_pdf = queries.standby_demand_forecast(
        spark, data_dir, season_start, (queries.CUTOFF - season_start).days
    ).toPandas()
    forecast_pdf = queries.standby_demand_forecast(spark, data_dir).toPandas()
    baseline = forecast_pdf.base.map(history_pdf.groupby("base").actual.mean())
    assert len(forecast_pdf) == 8 * 28 and (forecast_pdf.forecast >= 0).all()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() <= 0.8 * (
        baseline - forecast_pdf.actual
    ).abs().sum()


def test_clusters_are_compact_and_assign_people_to_nearest_centroid(spark, data_dir):
    people_pdf = queries.schedule_pattern_clusters(spark, data_dir).toPandas()
    points = people_pdf[SHARES].to_numpy()
    centroids = people_pdf.groupby("cluster")[SHARES].mean().to_numpy()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), people_pdf.cluster]
    assert set(people_pdf.cluster) == {0, 1, 2, 3} and np.allclose(
        points.sum(axis=1), 1
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 3
    )


def test_slots_with_missing_or_unseen_values_get_intermediate_probabilities(spark):
    def make_slot(slot_id, begin_hour, **fields):
        return {"slot_id": slot_id, "begin_local": at(begin_hour), **fields}

    filled_slots = [make_slot(i, i, priority=1, person_id="pilot") for i in range(60)]
    unfilled_slots = [make_slot(i, i, priority=5) for i in range(60)]
    outlier_slot = make_slot(
        2,
        MARCH_OFFSET_HOURS,
        priority=99,
        category="",
        posted_local=at(MARCH_OFFSET_HOURS + 5),
    )
    holdout_slots = [
        make_slot(1, MARCH_OFFSET_HOURS, priority=5),
        outlier_slot,
        make_slot(3, MARCH_OFFSET_HOURS, priority=1),
        make_slot(4, MARCH_OFFSET_HOURS, history_type="D"),
    ]
    slots_df = make_source_df(
        spark,
        "standby_slot",
        [*filled_slots, *unfilled_slots, *holdout_slots, {"slot_id": 5}],
    )
    low, intermediate, high = (
        slot_fill.predict_fill_probabilities(slots_df, queries.CUTOFF)
        .orderBy("slot_id")
        .toPandas()
        .probability
    )
    assert 0 <= low < 0.1 < intermediate < 0.9 < high <= 1


def test_overrun_model_truncates_toward_zero_and_excludes_misdated_releases(
    spark, tmp_path
):
    roster = RosterBuilder()

    def add_duty(report_hour, scheduled_hours, overrun_minutes):
        roster.trip("pilot", (report_hour, report_hour + scheduled_hours, 0))
        roster.rows["trip_duty"][-1]["actual_release_utc"] += timedelta(
            minutes=overrun_minutes
        )

    for i in range(90):
        add_duty(i * 5, 4 + i % 9, 5 * (i % 9))
    add_duty(0, 8, -1440)
    for scheduled_hours, overrun_minutes in (
        (4, -0.9),
        (12, 720.9),
        (8, 721),
        (8, -121),
    ):
        add_duty(MARCH_OFFSET_HOURS, scheduled_hours, overrun_minutes)
    scored_df = queries.duty_overrun_model(
        spark, roster.write(spark, tmp_path).location
    )
    assert dict(row[2:] for row in scored_df.collect()) == pytest.approx(
        {0: 0, 720: 40}, abs=3
    )


def test_forecast_captures_weekly_seasonality_and_ignores_spike(spark):
    monday_slots = [
        {"category": "NYCN10CA", "begin_local": at(168 * week)}
        for week in range(-14, 7)
    ] * 3
    spike_slots = [{"category": "NYCN10CA", "begin_local": at(24)}] * 500
    invalid_slots = [
        {"begin_local": at(0)},
        {"category": "NYCN10CA"},
        {"category": "nyc", "begin_local": at(0)},
    ]
    forecast_df = forecast_demand(
        make_source_df(
            spark, "standby_slot", monday_slots + spike_slots + invalid_slots
        ),
        ["NYC"],
        queries.CUTOFF,
        7,
    )
    assert [row.forecast for row in forecast_df.orderBy("slot_date").collect()] == [
        0,
        0,
        0,
        3,
        0,
        0,
        0,
    ]


def test_forecast_trains_from_first_slot_regardless_of_history_length(spark):
    def forecast_from_monday_counts(counts):
        weeks = [
            week
            for week, count in enumerate(counts, 7 - len(counts))
            for _ in range(count)
        ]
        slots_df = make_source_df(
            spark,
            "standby_slot",
            ({"category": "NYC", "begin_local": at(168 * n)} for n in weeks),
        )
        forecast_df = forecast_demand(slots_df, ["NYC"], queries.CUTOFF, 7)
        return [row.forecast for row in forecast_df.orderBy("slot_date").collect()]

    assert forecast_from_monday_counts([4, 5, 5, 6, 5, 9]) == [0, 0, 0, 5, 0, 0, 0]
    assert forecast_from_monday_counts([7] * 40 + [2] * 20) == [0, 0, 0, 7, 0, 0, 0]
    assert forecast_from_monday_counts([]) == [0] * 7


def test_clustering_recovers_groups_of_imbalanced_size(spark):
    group_sizes = {
        (1.0, 0, 0, 0, 0): 200,
        (0.5, 0.5, 0, 0, 0): 20,
        (0, 0, 1.0, 0, 0): 2,
        (0, 0, 0, 0, 1.0): 1,
    }
    rows = [shares for shares, size in group_sizes.items() for _ in range(size)]
    clustered_df = segment(
        frame(spark, rows, ", ".join(f"{share} double" for share in SHARES)), clusters=4
    )
    assert sorted(row.cluster for row in clustered_df.distinct().collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_outcomes_after_cutoff_do_not_leak_into_predictions(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    slots_df = tables["standby_slot"]
    duties_df = load_current_records(tables, "trip_duty")
    legs_df = load_current_records(tables, "trip_leg")

    def predict_fill(df):
        return {
            row.slot_id: row.probability
            for row in slot_fill.predict_fill_probabilities(
                df, queries.CUTOFF
            ).collect()
        }

    def predict_overrun(df):
        scored_df = duty_overrun.predict_overruns(df, legs_df, queries.CUTOFF)
        return {row[:2]: row.predicted_minutes for row in scored_df.collect()}

    def predict_demand(df):
        return {
            row[:2]: row.forecast
            for row in forecast_demand(df, ["NYC", "ATL"], queries.CUTOFF, 14).collect()
        }

    for predict, original_df, modified_df in (
        (
            predict_fill,
            slots_df,
            overwrite_from_cutoff(slots_df, "begin_local", "person_id", "NULL"),
        ),
        (
            predict_demand,
            slots_df,
            overwrite_from_cutoff(slots_df, "begin_local", "history_type", "'D'"),
        ),
        (
            predict_overrun,
            duties_df,
            overwrite_from_cutoff(
                duties_df,
                "sched_report_utc",
                "actual_release_utc",
                ON_TIME_RELEASE_EXPR,
            ),
        ),
    ):
        before, after = predict(original_df), predict(modified_df)
        assert before and before == pytest.approx(
            {key: after[key] for key in before}, rel=1e-6
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.slot_fill_model,
        queries.duty_overrun_model,
        queries.schedule_pattern_clusters,
    ],
)
def test_scores_single_example_without_history(spark, tmp_path, query):
    roster = RosterBuilder()
    roster.slot(1, MARCH_OFFSET_HOURS, MARCH_OFFSET_HOURS + 6)
    roster.trip("pilot", (MARCH_OFFSET_HOURS, MARCH_OFFSET_HOURS + 8, 0))
    [row] = query(spark, roster.write(spark, tmp_path).location).collect()
    assert row[-1] is not None
