"""Data quality checks for the roster and its consistency with the time records.

`records` is the output of `valid_records`. It is aggregated by member, or by member and date,
before any join, so a shared login cannot cause join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.dates import month_label, parse_date, utc_date
from hourloom.functions.text import trimmed
from hourloom.operators.attendance import get_grid_days, roster_activity
from hourloom.operators.presence import (
    add_teams,
    create_dates_df,
    decode_day_bits,
    day_bit,
    joining_dates,
    member_months,
)
from hourloom.operators.totals import sums
from hourloom.schema import IDENTITY

# Matches two different numbers from 1 to 12 followed by a year, where either could be the month.
_AMBIGUOUS_DATE_PATTERN = (
    r"\A0?([1-9]|1[0-2])([/-])(?!0?\1\2)0?(?:[1-9]|1[0-2])\2\d{4}\z"
)


def normalize_joining_dates(attendance: DataFrame) -> DataFrame:
    """Normalize each distinct joining date string and flag ambiguous day/month order."""
    text = F.col("joining_text")
    joined_on = F.col("joined_on")
    status = (
        F.when(text == "", "blank")
        .when(joined_on.isNotNull(), "date")
        .otherwise("text")
    )
    return (
        attendance.groupBy(trimmed("joining_date").alias("joining_text"))
        .agg(F.count("*").alias("roster_rows"))
        .withColumn("joined_on", parse_date(text))
        .select(
            text,
            F.coalesce(joined_on.cast("string"), text).alias("normalized"),
            status.alias("status"),
            (joined_on.isNotNull() & text.rlike(_AMBIGUOUS_DATE_PATTERN)).alias(
                "ambiguous"
            ),
            "roster_rows",
        )
    )


def month_coverage(records: DataFrame, attendance: DataFrame) -> DataFrame:
    """Number the months in either sheet chronologically and count dates missing from the grid."""
    report_months = records.groupBy("month_start").agg(
        F.count("*").alias("records"), F.count_distinct("member_id").alias("members")
    )
    grid_months = (
        create_dates_df(
            attendance.sparkSession, get_grid_days(attendance).values(), "work_date"
        )
        .groupBy(F.trunc("work_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("day_columns"),
            F.count_distinct("work_date").alias("dates"),
        )
    )
    # With only one row per month, it is safe to collect them into a single array for numbering.
    sorted_months = F.sort_array(F.collect_list(F.struct("*")))
    return (
        report_months.join(grid_months, "month_start", "full")
        .fillna(0)
        .agg(sorted_months.alias("months"))
        .select(F.posexplode("months").alias("position", "month"))
        .select("position", "month.*")
        .select(
            "month_start",
            month_label("month_start").alias("month_label"),
            (F.col("position") + 1).cast("long").alias("month_no"),
            "records",
            "members",
            "day_columns",
            (F.dayofmonth(F.last_day("month_start")) - F.col("dates")).alias(
                "missing_dates"
            ),
        )
    )


def roster_report_reconciliation(
    records: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Compare each member's source totals with the summary totals after join fan-out."""
    report_totals = records.groupBy("member_id").agg(
        F.count_distinct(*IDENTITY[1:]).alias("identities"),
        F.sum("effective_work_hour").alias("effective_hours"),
    )
    row_days = F.expr(
        "aggregate(map_values(days_by_month), 0L, (total, days) -> total + days)"
    )
    roster_totals = (
        roster_activity(attendance)
        .groupBy("member_id")
        .agg(F.count("*").alias("roster_rows"), F.sum(row_days).alias("active_days"))
    )
    measures = ("identities", "roster_rows", "effective_hours", "active_days")
    identities, rows, hours, days = map(F.col, measures)
    status = (
        F.when(identities == 0, "roster_only")
        .when(rows == 0, "report_only")
        .when((identities == 1) & (rows == 1), "matched")
        .otherwise("multiplied")
    )
    return (
        report_totals.join(roster_totals, "member_id", "full")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in measures})
        .select(
            "member_id",
            status.alias("status"),
            *measures,
            (hours * F.greatest(rows, F.lit(1))).alias("summary_hours"),
            (days * identities).alias("summary_days"),
        )
    )


def daily_attendance_mismatches(records: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return grid dates where a member is marked present but has no time record, or vice versa.

    The sheets are joined on member and month, with days encoded as bitmasks. Only the days that
    differ are exploded into rows.
    """
    dates = ", ".join(
        f"DATE '{day}'" for day in sorted(set(get_grid_days(attendance).values()))
    )
    day = F.struct(
        F.count("*").alias("records"), F.sum("total_logged_hours").alias("logged_hours")
    )
    logged_days = (
        records.filter(f"work_date IN ({dates})")
        .groupBy("member_id", "work_date")
        .agg(day.alias("day"))
        .groupBy("member_id", F.trunc("work_date", "month").alias("month_start"))
        .agg(
            F.bit_or(day_bit(F.dayofmonth("work_date"))).alias("logged_bits"),
            F.map_from_entries(F.collect_list(F.struct("work_date", "day"))).alias(
                "days"
            ),
        )
    )
    mismatch_bits = F.expr("coalesce(day_bits, 0) ^ coalesce(logged_bits, 0)")
    issue = (
        F.when(F.col("day").isNull(), "no_record")
        .when(F.col("day_bits").isNull(), "not_on_roster")
        .otherwise("not_present")
    )
    return (
        logged_days.join(
            member_months(attendance), ["member_id", "month_start"], "full"
        )
        .withColumn(
            "work_date", F.explode(decode_day_bits(F.col("month_start"), mismatch_bits))
        )
        .withColumn("day", F.col("days")[F.col("work_date")])
        .select(
            "member_id",
            "work_date",
            issue.alias("issue"),
            F.coalesce("day.records", F.lit(0)).alias("records"),
            F.coalesce("day.logged_hours", F.lit(0.0)).alias("logged_hours"),
        )
    )


def timesheet_compliance(
    records: DataFrame, attendance: DataFrame, grace_days: int = 2
) -> DataFrame:
    """Compute the share of present days reported, and reported on time, by team and month.

    A record is on time if its UTC submission date is at most `grace_days` after its work date.
    """
    day_mask = day_bit(F.dayofmonth("work_date"))
    is_on_time = F.datediff(utc_date("submitted_at"), "work_date") <= grace_days
    logged_days = records.groupBy(
        "member_id", F.trunc("work_date", "month").alias("month_start")
    ).agg(
        F.bit_or(day_mask).alias("reported"),
        F.bit_or(F.when(is_on_time, day_mask)).alias("on_time"),
    )
    measures = ("reported", "on_time")
    return (
        member_months(attendance)
        .filter(F.col("present_days") > 0)
        .transform(add_teams, attendance)
        .join(logged_days, ["member_id", "month_start"], "left")
        .fillna(0, list(measures))
        .groupBy("team", "month_start")
        .agg(
            *sums(["present_days"]),
            *(
                F.expr(f"sum(bit_count(day_bits & {name})) AS {name}_days")
                for name in measures
            ),
        )
        .selectExpr(
            "*", *(f"{name}_days / present_days AS {name}_share" for name in measures)
        )
    )


def activity_before_joining(records: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return members with attendance or time records dated before their joining date."""
    start_dates = joining_dates(attendance)
    present_dates = (
        member_months(attendance)
        .join(start_dates, "member_id")
        .filter((F.col("month_start") < F.col("joined_on")) & (F.col("day_bits") != 0))
        .withColumn(
            "work_date",
            F.explode(decode_day_bits(F.col("month_start"), F.col("day_bits"))),
        )
        .select("member_id", "joined_on", "work_date", F.lit(1).alias("early_days"))
    )
    record_counts = records.groupBy("member_id", "work_date").agg(
        F.count("*").alias("early_records")
    )
    return (
        present_dates.unionByName(
            record_counts.join(start_dates, "member_id"), allowMissingColumns=True
        )
        .filter(F.col("work_date") < F.col("joined_on"))
        .groupBy("member_id", "joined_on")
        .agg(
            F.min("work_date").alias("first_activity"),
            *sums(["early_days", "early_records"]),
        )
        .fillna(0)
    )
