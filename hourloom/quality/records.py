"""Row-level and cell-level data-quality checks for time records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.numbers import add_up, number_or_zero, number_sql, parse_number
from hourloom.functions.text import strip, text_array_sql, trimmed
from hourloom.operators.joins import join_aggregate, join_lookup
from hourloom.operators.order_statistics import histogram, percentiles
from hourloom.operators.records import rejected_records, valid_records
from hourloom.schema import DEFAULT_YEAR, METRICS, MINUTE_METRICS
from hourloom.sources.scratch import materialize

# Scale factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
_MAD_TO_Z = 0.6745
_OUTLIER_THRESHOLD = 3.5


def rejected_time_records(report: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the rows excluded from the report for `year`, with the reason and the hours lost."""
    hours = number_or_zero("effective_work_hour").alias("effective_hours")
    return rejected_records(report, year).select(
        "entry_id", "member_id", "full_name", "report_month", "reason", hours
    )


def unparsed_cells() -> Column:
    """Return a raw row's non-blank, non-numeric metrics as an array of (`metric`, `cell_text`)."""
    cells_sql = ", ".join(
        f"struct('{name}' AS metric, {name} AS cell_text)" for name in METRICS
    )
    non_numeric = F.expr(
        f"filter(array({cells_sql}), cell -> {number_sql('cell.cell_text')} IS NULL)"
    )
    unparsed = F.filter(non_numeric, lambda cell: strip(cell.cell_text) != "")

    # Fast path: one regex match skips the many rows whose cells are all empty or plain numbers.
    number_pattern = r"\d*+(?:\.\d++)?+"
    metrics_text = F.array_join(F.expr(text_array_sql(METRICS)), ",", "")
    all_numeric_or_empty = metrics_text.rlike(
        rf"\A{','.join([number_pattern] * len(METRICS))}\z"
    )
    return F.when(all_numeric_or_empty, F.array()).otherwise(unparsed)


def unparsed_metric_cells(report: DataFrame) -> DataFrame:
    """Count the cells and members for each unparseable metric value that silently defaults to 0."""
    return (
        report.select("member_id", F.inline(unparsed_cells()))
        .groupBy("metric", "cell_text")
        .agg(
            F.count("*").alias("cells"),
            F.count_distinct(F.nullif(trimmed("member_id"), F.lit(""))).alias(
                "members"
            ),
        )
    )


def time_record_violations(records: DataFrame) -> DataFrame:
    """Return one row per valid record and numeric or date consistency rule that it violates."""
    minutes_diff = F.abs(F.col("total_logged_hours") * 60 - add_up(MINUTE_METRICS))
    rules = {
        "negative_metric": F.least(*METRICS) < 0,
        "over_24_hours": F.greatest("effective_work_hour", "total_logged_hours") > 24,
        "total_mismatch": (minutes_diff > 1) & (F.round(minutes_diff, 6) > 1),
        "month_mismatch": F.trunc("work_date", "month") != F.col("month_start"),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return records.select(
        "entry_id",
        "member_id",
        "month_start",
        "work_date",
        F.explode(violations).alias("rule_name"),
    ).dropna(subset="rule_name")


def effective_hour_outliers(report: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Find records whose effective hours are outliers for their role and allocation.

    Scores use the median absolute deviation (MAD), which the outliers themselves cannot inflate.
    Both medians are exact and are derived from one histogram of the values.
    """
    peer_keys = ["resource_type", "resource_allocation"]
    hours = F.col("effective_hours")
    records = (
        valid_records(report, year, metrics=())
        .withColumn("effective_hours", parse_number("effective_work_hour"))
        .select("entry_id", "member_id", "month_start", *peer_keys, hours)
        .filter(hours.isNotNull())
    )
    hours_hist = histogram(records, peer_keys, hours)
    with_median = join_aggregate(
        hours_hist, percentiles(hours_hist, peer_keys, {"peer_median": 0.5}), peer_keys
    )
    median_keys = [*peer_keys, "peer_median"]
    abs_deviation = F.abs(F.col("value") - F.col("peer_median"))
    deviation_hist = histogram(with_median, median_keys, abs_deviation, F.col("weight"))
    peer_stats = percentiles(deviation_hist, median_keys, {"peer_mad": 0.5}).filter(
        F.col("peer_mad") > 0
    )

    score = F.try_divide(_MAD_TO_Z * (hours - F.col("peer_median")), F.col("peer_mad"))
    return (
        join_lookup(
            records,
            materialize(peer_stats, measure=True),
            peer_keys,
            spread_by=["entry_id", "member_id"],
        )
        .select(*records.columns, "peer_median", "peer_mad", score.alias("score"))
        .filter(F.abs("score") > _OUTLIER_THRESHOLD)
    )
