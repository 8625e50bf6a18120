"""Test model accuracy on held-out weeks and check for data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, connect
from vialhouse.plans.analytics import models
from vialhouse.plans.marts.center_weeks import WEEK_COLUMN, read_center_weeks
from vialhouse.plans.marts.sql import CENTER_WEEKS
from vialhouse.sources.inputs import read_table

SINCE = models.FIRST_SCORED_WEEK


def scores(df, end_week):
    return {
        row[: df.columns.index(WEEK_COLUMN) + 1]: row[-1]
        for row in df.where(F.col(WEEK_COLUMN) <= end_week).collect()
    }


def test_forecast_covers_weeks_with_previous_week_data(spark, data_dir):
    expected = connect(data_dir).execute(f"""
        WITH weeks AS (SELECT id_centre, {WEEK_COLUMN} AS week, sum(nb) AS n FROM appointments WHERE nb >= 0 GROUP BY 1, 2)
        SELECT w.*, p.n FROM weeks AS w JOIN weeks AS p ON p.id_centre = w.id_centre AND p.week + 7 = w.week
        WHERE w.week >= DATE '{SINCE}'""")
    forecast_df = models.demand_forecast(spark, data_dir)
    assert_rows(
        forecast_df.where("forecast BETWEEN 0 AND 1e19").drop("forecast"),
        expected.fetchall(),
    )


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    log_demand = np.log1p(
        models.demand_forecast(spark, sample_dir)
        .select("actual", "previous", "forecast")
        .toPandas()
    )
    rmsle, naive_rmsle = (
        np.sqrt(((log_demand[name] - log_demand.actual) ** 2).mean())
        for name in ("forecast", "previous")
    )
    assert len(log_demand) >= 1000 and rmsle <= 0.9 * naive_rmsle


def test_forecast_has_no_target_or_future_leakage(spark, sample_dir):
    appointments_df = read_table(spark, sample_dir, "appointments")
    week = SINCE + timedelta(weeks=3)
    perturbed_df = appointments_df.withColumn(
        "nb", F.when(F.col(WEEK_COLUMN) >= week, F.col("nb") * 7).otherwise(F.col("nb"))
    )
    before, after = (
        scores(models.forecast_demand(df, SINCE), week)
        for df in (appointments_df, perturbed_df)
    )
    assert before and after == pytest.approx(before)


def test_risk_covers_weeks_with_previous_week_data(spark, data_dir):
    expected = connect(data_dir).execute(
        f"""
        WITH weeks AS (SELECT * FROM ({CENTER_WEEKS}) WHERE demand + doses IS NOT NULL)
        SELECT id_centre, departement, w.{WEEK_COLUMN}, w.doses, w.demand > w.doses
        FROM weeks AS w JOIN weeks AS p USING (id_centre, departement)
        WHERE w.{WEEK_COLUMN} >= DATE '{SINCE}' AND p.{WEEK_COLUMN} + 7 = w.{WEEK_COLUMN}"""
    )
    risk_df = models.overload_risk_model(spark, data_dir)
    assert_rows(risk_df.where("risk BETWEEN 0 AND 1").drop("risk"), expected.fetchall())


def test_risk_meets_auc_threshold(spark, sample_dir):
    pdf = models.overload_risk_model(spark, sample_dir).toPandas()
    positive_scores = pdf.risk[pdf.overloaded].to_numpy()
    negative_scores = pdf.risk[~pdf.overloaded].to_numpy()
    assert (
        len(pdf) >= 1000
        and (positive_scores[:, None] > negative_scores[None, :]).mean() >= 0.8
    )


def test_risk_has_no_target_or_future_leakage(spark, sample_dir):
    weeks_df = read_center_weeks(spark, sample_dir)
    perturbed_df = weeks_df.withColumns(
        {
            "demand": F.col("demand")
            * F.when(F.col(WEEK_COLUMN) >= SINCE, 7).otherwise(1),
            "doses": F.col("doses")
            * F.when(F.col(WEEK_COLUMN) > SINCE, 3).otherwise(1),
        }
    )
    before, after = (
        scores(models.predict_overload_risk(df, SINCE), SINCE)
        for df in (weeks_df, perturbed_df)
    )
    assert before and after == pytest.approx(before)


def test_forecast_falls_back_to_previous_week_without_training_data(spark, odd_dir):
    rows = models.demand_forecast(
        spark, odd_dir, SINCE - timedelta(days=9000)
    ).collect()
    assert rows and all(row.forecast == pytest.approx(row.previous) for row in rows)
