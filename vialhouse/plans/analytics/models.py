"""One-week-ahead models. Each trains on the weeks before a cutoff date and scores the rest.

Window features end one week before the current row to prevent data leakage.
"""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vialhouse.operators.rows import filter_not_null
from vialhouse.plans.marts.center_weeks import (
    CENTER_KEY,
    CENTER_WEEK_KEY,
    WEEK_COLUMN,
    read_center_weeks,
)
from vialhouse.sources.inputs import read_table
from vialhouse.sources.scratch import materialize

FIRST_SCORED_WEEK = date(2022, 4, 4)

# A small L2 penalty keeps the fit well defined when features are collinear, as in short histories.
_RIDGE_PENALTY = 1e-3


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_SCORED_WEEK
) -> DataFrame:
    """Return forecast and actual weekly appointments per centre from ``cutoff_date`` onwards."""
    return forecast_demand(read_table(spark, data_dir, "appointments"), cutoff_date)


def forecast_demand(appointments_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Forecast weeks that have prior-week data, using a linear model of log demand pooled across centres.

    Features are four weekly lags, the historical mean and the median of the last three weeks. The
    median keeps a single outlier from propagating into the forecast.
    """
    center_window = Window.partitionBy("id_centre").orderBy("day")
    lag_columns = [f"lag_{weeks}" for weeks in range(1, 5)]
    features_df = (
        filter_not_null(appointments_df, "id_centre", WEEK_COLUMN)
        .filter(F.col("nb") >= 0)
        .groupBy("id_centre", WEEK_COLUMN)
        .agg(F.sum("nb").alias("actual"))
        .withColumns({"day": F.unix_date(WEEK_COLUMN), "label": F.log1p("actual")})
        .withColumns(
            {
                "previous": F.sum("actual").over(
                    _trailing_weeks_window(center_window, 1, 1)
                ),
                "level": F.avg("label").over(
                    _trailing_weeks_window(center_window, None, 1)
                ),
                **{
                    name: F.avg("label").over(
                        _trailing_weeks_window(center_window, n, n)
                    )
                    for n, name in enumerate(lag_columns, 1)
                },
            }
        )
        .filter(F.col("previous").isNotNull())
        .withColumns(
            {
                name: F.coalesce(*reversed(lag_columns[:n]))
                for n, name in enumerate(lag_columns, 1)
            }
        )
        .withColumn("median", F.sort_array(F.array(*lag_columns[:3]))[1])
    )
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE_PENALTY)
    predictions_df = _train_and_score(
        features_df,
        [*lag_columns, "median", "level"],
        estimator,
        cutoff_date,
        untrained=F.col("lag_1"),
    )
    forecast = F.expm1(_clamp(F.col("prediction"), 0.0, 43.0))
    return predictions_df.select(
        "id_centre", WEEK_COLUMN, "actual", "previous", forecast.alias("forecast")
    )


def overload_risk_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_SCORED_WEEK
) -> DataFrame:
    """Return each centre's weekly overload probability from ``cutoff_date`` onwards, given its allocated doses."""
    return predict_overload_risk(read_center_weeks(spark, data_dir), cutoff_date)


def predict_overload_risk(center_weeks_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Score weeks that have prior-week data, using logistic regression.

    Features are recent demand relative to this week's doses, past load ratios and the historical overload rate.
    """
    center_window = Window.partitionBy(*CENTER_KEY).orderBy("day")
    last_week_window, last_month_window, history_window = (
        _trailing_weeks_window(center_window, lookback, 1) for lookback in (1, 4, None)
    )
    log_demand, log_doses = (
        F.log1p(F.greatest(name, F.lit(0))) for name in ("demand", "doses")
    )

    def compute_log_load_ratio(log_bookings: Column) -> Column:
        return _clamp(log_bookings - log_doses, -1.0, 1.0)

    features = {
        "last_week_demand": compute_log_load_ratio(
            F.avg(log_demand).over(last_week_window)
        ),
        "last_month_demand": compute_log_load_ratio(
            F.avg(log_demand).over(last_month_window)
        ),
        "last_week_pressure": F.avg(compute_log_load_ratio(log_demand)).over(
            last_week_window
        ),
        "usual_pressure": F.avg(compute_log_load_ratio(log_demand)).over(
            history_window
        ),
        "overload_rate": (F.sum("label").over(history_window) + 0.5)
        / (F.count("label").over(history_window) + 1),
    }
    is_overloaded = F.col("demand") > F.col("doses")
    features_df = (
        filter_not_null(center_weeks_df, "demand", "doses")
        .withColumns(
            {
                "day": F.unix_date(WEEK_COLUMN),
                "overloaded": is_overloaded,
                "label": is_overloaded.cast("double"),
            }
        )
        .withColumns(features)
        .filter(F.col("last_week_pressure").isNotNull())
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-2
    )
    predictions_df = _train_and_score(
        features_df,
        list(features),
        estimator,
        cutoff_date,
        untrained=(F.col("last_week_demand") + 1) / 2,
    )
    return predictions_df.select(
        *CENTER_WEEK_KEY, "doses", "overloaded", F.col("prediction").alias("risk")
    )


def _train_and_score(
    df: DataFrame,
    feature_columns: list[str],
    estimator: Estimator,
    cutoff_date: date,
    untrained: Column,
) -> DataFrame:
    """Fit before the cutoff and score the rest, falling back to ``untrained`` if training labels are absent or constant."""
    df = VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
        materialize(df)
    )
    training_df = df.filter(F.col(WEEK_COLUMN) < cutoff_date)
    scoring_df = df.filter(F.col(WEEK_COLUMN) >= cutoff_date)
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", untrained)
    return estimator.fit(training_df).transform(scoring_df)


def _trailing_weeks_window(
    window: WindowSpec, start_weeks_ago: int | None, end_weeks_ago: int
) -> WindowSpec:
    return window.rangeBetween(
        Window.unboundedPreceding if start_weeks_ago is None else -7 * start_weeks_ago,
        -7 * end_weeks_ago,
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
