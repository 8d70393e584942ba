"""Predict attrition: the risk that a member is absent for the whole of the next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.models.features import feature_vector, linear_score
from hourloom.operators.presence import member_months
from hourloom.sources.scratch import materialize

# Small integer features from the monthly attendance bitmask. `idle_days` is days since last present.
_FEATURES = {
    "present_days": "present_days",
    "days_in_last_week": "bit_count(shiftright(day_bits, month_length - 7))",
    "idle_days": "idle_days",
    "idle_beyond_weekend": "least(greatest(idle_days - 2, 0), 5)",
}


def predict_attrition(attendance: DataFrame, month: date) -> DataFrame:
    """Score each member present in `month` with the `risk` of being absent for all of the next.

    Trains a logistic regression on earlier months whose outcome was known by the end of `month`.
    The returned `dropped_out` is the actual outcome, for evaluation only; it never affects `risk`.
    """
    member_window = Window.partitionBy("member_id").orderBy("month_start")
    has_next_month = F.lead("month_start").over(member_window) == F.add_months(
        "month_start", 1
    )
    absent_next_month = F.lead("present_days").over(member_window) == 0
    history = materialize(
        member_months(attendance)
        .withColumn("dropped_out", F.when(has_next_month, absent_next_month))
        .filter((F.col("present_days") > 0) & (F.col("month_start") <= month))
        .withColumn("month_length", F.dayofmonth(F.last_day("month_start")))
        .withColumn("idle_days", F.col("month_length") - F.length(F.bin("day_bits")))
        .withColumns({name: F.expr(sql) for name, sql in _FEATURES.items()})
    )
    risk = _fit_risk_model(
        history.filter(F.col("month_start") < month).dropna(subset="dropped_out")
    )
    return history.filter(F.col("month_start") == month).select(
        "member_id",
        "present_days",
        F.coalesce("dropped_out", F.lit(True)).alias("dropped_out"),
        risk.alias("risk"),
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    label = F.col("dropped_out")
    n_positive, n_negative = examples.agg(F.count_if(label), F.count_if(~label)).first()
    if not n_positive or not n_negative:
        return F.lit((n_positive + 1) / (n_positive + n_negative + 2))
    # Collapse duplicate examples into weighted rows, so the solver iterates over at most a few
    # thousand rows regardless of the number of members.
    weighted = examples.groupBy(*_FEATURES, "dropped_out").count()
    training = weighted.select(
        feature_vector(list(_FEATURES)), label.cast("int").alias("label"), "count"
    )
    model = LogisticRegression(regParam=0.001, weightCol="count").fit(training)
    return 1 / (1 + F.exp(-linear_score(model, list(_FEATURES))))
