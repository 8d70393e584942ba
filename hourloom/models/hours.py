"""Forecast future effective hours and impute missing values."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.numbers import add_up, clamp, parse_number
from hourloom.models.features import feature_vector, linear_score
from hourloom.operators.records import valid_records
from hourloom.schema import DEFAULT_YEAR, HOURS_PER_DAY, MINUTE_METRICS
from hourloom.sources.scratch import materialize

# A single record cannot plausibly exceed one day.
_MAX_RECORD_HOURS = 24.0

# Pace is hours per weekday. The `staying` features are 0 for members inactive in the last week.
_FORECAST_FEATURES = ("pace", "staying_pace", "staying_usual_pace", "staying")


def forecast_effective_hours(records: DataFrame, month: date) -> DataFrame:
    """Forecast effective hours in `month` for each member who reported in the previous month.

    A weighted linear regression predicts a month's hours per weekday from the preceding months.
    Training excludes records from `month` onward; `actual_hours` is for evaluation only.
    """
    month_start = F.col("month_start")
    forecast_month = F.lit(month)
    member_window = Window.partitionBy("member_id").orderBy("month_start")
    next_month = F.add_months(month_start, 1)

    def get_next_month_value(col_name: str) -> Column:
        has_next_month = F.lead(month_start).over(member_window) == next_month
        return F.when(has_next_month, F.lead(col_name).over(member_window)).otherwise(
            0.0
        )

    trailing_year = (
        Window.partitionBy("member_id")
        .orderBy(F.unix_date(month_start))
        .rangeBetween(-364, 0)
    )
    history = materialize(
        _monthly_hours_per_weekday(records.filter(month_start <= month))
        .withColumns(
            {
                "staying_pace": F.col("staying") * F.col("pace"),
                "staying_usual_pace": F.col("staying")
                * F.avg("pace").over(trailing_year),
                "label": get_next_month_value("plausible_hours")
                / _count_remaining_weekdays(next_month),
                "actual_hours": get_next_month_value("hours"),
            }
        )
        .filter(month_start < month)
    )
    daily_hours = _fit_forecast_model(history.filter(next_month < month))
    return history.filter(next_month == month).select(
        "member_id",
        F.col("hours").alias("previous_hours"),
        "actual_hours",
        (
            F.greatest(daily_hours, F.lit(0.0))
            * _count_remaining_weekdays(forecast_month)
        ).alias("predicted_hours"),
    )


def _monthly_hours_per_weekday(records: DataFrame) -> DataFrame:
    """Compute each member-month's hours per weekday from its first work date, and a retention flag."""
    month_end = F.last_day("month_start")
    day = F.when(
        F.col("work_date").between(F.col("month_start"), month_end), F.col("work_date")
    )
    first_day = F.coalesce(F.min(day), "month_start")
    last_day = F.coalesce(F.max(day), month_end)
    clamped_hours = F.sum(clamp("effective_work_hour", 0.0, _MAX_RECORD_HOURS))
    return records.groupBy("member_id", "month_start").agg(
        F.sum("effective_work_hour").alias("hours"),
        clamped_hours.alias("plausible_hours"),
        (
            clamped_hours / F.greatest(_count_remaining_weekdays(first_day), F.lit(1))
        ).alias("pace"),
        (F.datediff(month_end, last_day) < 7).cast("double").alias("staying"),
    )


def _count_remaining_weekdays(day: Column) -> Column:
    """Count the weekdays (Monday to Friday) from `day` through the end of its month."""
    return F.size(
        F.filter(F.sequence(day, F.last_day(day)), lambda d: F.weekday(d) < 5)
    )


def _fit_forecast_model(examples: DataFrame) -> Column:
    if examples.isEmpty():
        return F.col("staying_pace")
    # Residuals grow with `pace`, so an outlier like a shared login would dominate an unweighted fit.
    weight = F.pow(F.greatest("pace", "label", F.lit(HOURS_PER_DAY)), -2).alias(
        "weight"
    )
    training = examples.select(feature_vector(_FORECAST_FEATURES), "label", weight)
    model = LinearRegression(solver="normal", regParam=0.001, weightCol="weight").fit(
        training
    )
    return linear_score(model, _FORECAST_FEATURES)


def impute_effective_hours(report: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Impute blank or unparseable effective hours from each record's minute metrics.

    Fits ordinary least squares on all records in `year` with plausible hours.
    Only records with infinite minutes are excluded, since they make the fit undefined.
    """
    records = valid_records(report, year, MINUTE_METRICS).withColumns(
        {
            "label": parse_number("effective_work_hour"),
            "total_minutes": add_up(MINUTE_METRICS),
        }
    )
    examples = records.filter(F.col("label").between(0, _MAX_RECORD_HOURS))
    is_finite = F.greatest(*map(F.abs, MINUTE_METRICS)) < math.inf
    training = materialize(examples.select(*MINUTE_METRICS, "label")).filter(is_finite)
    max_abs = training.agg(*(F.max(F.abs(name)) for name in MINUTE_METRICS)).first()
    estimate = F.lit(None).cast("double")
    if max_abs[0] is not None:
        # Max-abs scaling keeps sums of squares from overflowing on extreme input values.
        scaled = {
            name: F.col(name) / (scale or 1)
            for name, scale in zip(MINUTE_METRICS, max_abs)
        }
        training = training.withColumns(scaled)
        records = records.withColumns(scaled)
        # `maxIter` and `tol` only apply when the normal equations are singular.
        regression = LinearRegression(solver="normal", maxIter=1000, tol=1e-12)
        model = regression.fit(training.select(feature_vector(MINUTE_METRICS), "label"))
        estimate = clamp(linear_score(model, MINUTE_METRICS), 0.0, _MAX_RECORD_HOURS)
    return records.filter(F.col("label").isNull()).select(
        "entry_id",
        "member_id",
        "month_start",
        "total_minutes",
        estimate.alias("estimated_hours"),
    )
