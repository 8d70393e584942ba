"""Batch jobs over workbook sheet exports. Invalid workbooks are reported and do not block others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.numbers import number_or_zero
from hourloom.functions.text import is_blank, is_present, trimmed
from hourloom.operators.attendance import clean_roster
from hourloom.operators.cleaning import drop_blank_keys, trim_columns
from hourloom.operators.joins import is_small, join_activity
from hourloom.operators.records import rejection_reason, valid_records
from hourloom.operators.reshape import nest_months
from hourloom.operators.summary import monthly_rows, project_summary, sort_summary
from hourloom.operators.totals import sum_monthly_hours
from hourloom.schema import (
    DEFAULT_YEAR,
    HOUR_MEASURES,
    HOURS_PER_DAY,
    IDENTITY,
    REPORT_COLUMNS,
    ROSTER_COLUMNS,
)
from hourloom.sources.exports import (
    cell_at,
    current_exports,
    data_rows,
    export_layouts,
    group_days_by_month,
    present_cells_by_month,
    required_cells,
)
from hourloom.sources.scratch import materialize
from hourloom.sources.text_tables import overwrite_table

_SHEET_KINDS = ("attendance", "report")


def validate_sheet_exports(
    exports: DataFrame, sheet_rows: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each export's status: the first error that would fail a run for `year`, or 'ok'."""
    layouts = materialize(export_layouts(exports, sheet_rows), measure=True)
    is_attendance = F.col("kind") == "attendance"
    member_id_index = F.when(
        is_attendance, ROSTER_COLUMNS.index("member_id")
    ).otherwise(REPORT_COLUMNS.index("member_id"))
    is_usable = F.when(is_attendance, ~is_blank("member_id")).otherwise(
        rejection_reason(year).isNull()
    )
    usable_counts = (
        data_rows(sheet_rows, layouts)
        .withColumns(
            {
                "member_id": cell_at(F.get("positions", member_id_index)),
                "report_month": cell_at(
                    F.get("positions", REPORT_COLUMNS.index("report_month"))
                ),
            }
        )
        .groupBy("export_id")
        .agg(F.count_if(is_usable).alias("usable_rows"))
    )
    content_status = (
        F.when(F.col("data_rows") == 0, "header_only")
        .when(F.col("usable_rows") == 0, "no_usable_rows")
        .otherwise("ok")
    )
    return layouts.join(usable_counts, "export_id", "left").select(
        "export_id",
        "workbook_id",
        "kind",
        F.coalesce("fault", content_status).alias("status"),
        "missing_columns",
        F.size("days").cast("long").alias("day_columns"),
        "data_rows",
    )


def merge_report_exports(
    exports: DataFrame, sheet_rows: DataFrame, target: str, skipped_target: str
) -> None:
    """Write the data rows of all current, valid report exports to one table as raw text."""
    layouts = current_layouts(exports, sheet_rows, "report")
    merged = data_rows(sheet_rows, layouts).select(
        "workbook_id", "row_no", *required_cells(REPORT_COLUMNS)
    )
    overwrite_table(merged, target)
    overwrite_table(skipped_exports(layouts), skipped_target)


def attendance_export_days(
    exports: DataFrame, sheet_rows: DataFrame, target: str, skipped_target: str
) -> None:
    """Write the daily marks of all current, valid attendance exports to one long-format table."""
    layouts = current_layouts(exports, sheet_rows, "attendance")
    overwrite_table(extract_day_marks(sheet_rows, layouts), target)
    overwrite_table(skipped_exports(layouts), skipped_target)


def workbook_monthly_reports(
    exports: DataFrame,
    sheet_rows: DataFrame,
    summary_target: str,
    failures_target: str,
    year: int = DEFAULT_YEAR,
) -> None:
    """Summarize each workbook from its two current sheets and write the results to one table.

    The workbook id is an extra grouping and join key, so thousands of reports run as one job.
    Workbooks that would fail a standalone run are written to `failures_target` with the reason.
    """
    workbook_key = ["workbook_id"]
    group_keys = [*workbook_key, *IDENTITY]
    layouts = current_layouts(exports, sheet_rows, *_SHEET_KINDS)
    attendance_layouts, report_layouts = (
        layouts.filter(F.col("kind") == kind) for kind in _SHEET_KINDS
    )
    activity = materialize(
        data_rows(sheet_rows, group_days_by_month(attendance_layouts))
        .select(
            *workbook_key,
            *required_cells(ROSTER_COLUMNS),
            present_cells_by_month().alias("days_by_month")
        )
        .transform(clean_roster)
    )
    workbooks_with_members = activity.select(*workbook_key).distinct()
    identity_totals = materialize(
        data_rows(
            sheet_rows,
            report_layouts.join(workbooks_with_members, workbook_key, "left_semi"),
        )
        .select(*workbook_key, *required_cells(REPORT_COLUMNS))
        .transform(valid_records, year)
        .transform(sum_monthly_hours, group_keys)
        .transform(nest_months, group_keys, HOUR_MEASURES)
    )
    summary = (
        join_activity(identity_totals, activity, [*workbook_key, "member_id"])
        .transform(monthly_rows)
        .transform(sort_summary, workbook_key)
        .transform(project_summary, workbook_key)
    )
    overwrite_table(summary, summary_target)
    overwrite_table(
        _failed_workbooks(exports, layouts, activity, identity_totals), failures_target
    )


def double_booked_members(exports: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Count the days per member and month marked present in several sites' current exports.

    `excess_hours` is the office hours the sites report beyond one working day for each such date.
    """
    site_count = F.col("sites")
    return (
        extract_day_marks(
            sheet_rows, current_layouts(exports, sheet_rows, "attendance")
        )
        .filter("present")
        .groupBy("member_id", "work_date")
        .agg(F.count_distinct("workbook_id").alias("sites"))
        .filter(site_count > 1)
        .groupBy("member_id", F.trunc("work_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("double_booked_days"),
            F.max(site_count).alias("most_sites"),
            (F.sum(site_count - 1) * HOURS_PER_DAY).alias("excess_hours"),
        )
    )


def report_export_revisions(exports: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Diff each workbook's current report export against the previous one, if both are valid.

    Rows have no key, so they are compared as a multiset of their required cells, and an edited row
    counts as one removed and one added. Row and column order are ignored.
    """
    current = current_exports(exports, ["report"])
    previous = current_exports(
        exports.join(current, "export_id", "left_anti"), ["report"]
    )
    versions = current.selectExpr("*", "true AS is_new").union(
        previous.selectExpr("*", "false")
    )
    layouts = materialize(
        export_layouts(versions, sheet_rows).filter("fault IS NULL"), measure=True
    )

    new_count = F.count_if("is_new")
    old_count = F.count_if(~F.col("is_new"))
    row_delta = F.col("surplus")
    changes = (
        data_rows(sheet_rows, layouts)
        .groupBy("workbook_id", *required_cells(REPORT_COLUMNS))
        .agg(
            F.least(new_count, old_count).alias("kept"),
            (new_count - old_count).alias("surplus"),
        )
        .groupBy("workbook_id")
        .agg(
            F.sum("kept").alias("kept_rows"),
            F.sum(F.when(row_delta > 0, row_delta)).alias("added_rows"),
            F.sum(F.when(row_delta < 0, -row_delta)).alias("removed_rows"),
            F.sum(
                F.when(
                    row_delta != 0, row_delta * number_or_zero("effective_work_hour")
                )
            ).alias("hours_change"),
        )
    )
    comparable = (
        layouts.groupBy("workbook_id").count().filter(F.col("count") == 2).drop("count")
    )
    return comparable.join(changes, "workbook_id", "left").fillna(0)


def current_layouts(
    exports: DataFrame, sheet_rows: DataFrame, *kinds: str
) -> DataFrame:
    """Materialize the layout of each workbook's current export for each of `kinds`.

    Rows from other exports are filtered out before header detection, unless that needs a shuffle.
    """
    current = materialize(current_exports(exports, kinds), measure=True)
    if is_small(current):
        sheet_rows = sheet_rows.join(F.broadcast(current), "export_id", "left_semi")
    return materialize(export_layouts(current, sheet_rows), measure=True)


def extract_day_marks(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Unpivot the valid attendance sheets in `layouts` to one row per member and day cell."""
    return (
        data_rows(sheet_rows, layouts)
        .select("*", *required_cells(ROSTER_COLUMNS))
        .transform(trim_columns, ["member_id"])
        .transform(drop_blank_keys, ["member_id"])
        .select("*", F.inline("days"))
        .withColumn("mark", cell_at(F.col("column_no")))
        .select(
            "workbook_id",
            "row_no",
            F.col("column_no").cast("long"),
            "member_id",
            "work_date",
            trimmed("mark").alias("mark"),
            is_present("mark").alias("present"),
        )
    )


def skipped_exports(layouts: DataFrame) -> DataFrame:
    """Return the exports with an invalid header, each with the reason."""
    return layouts.dropna(subset="fault").select(
        "workbook_id", "export_id", F.col("fault").alias("reason"), "missing_columns"
    )


def _failed_workbooks(
    exports: DataFrame,
    layouts: DataFrame,
    activity: DataFrame,
    identity_totals: DataFrame,
) -> DataFrame:
    """Return each failed workbook with its first failure reason."""
    sheet_statuses = (
        F.when(F.col("kind") == kind, F.coalesce("fault", F.lit("sound"))).alias(kind)
        for kind in _SHEET_KINDS
    )
    statuses = exports.select("workbook_id")
    for status_rows in (
        layouts.select("workbook_id", *sheet_statuses),
        activity.select("workbook_id", F.lit(True).alias("has_members")),
        identity_totals.select("workbook_id", F.lit(True).alias("has_records")),
    ):
        statuses = statuses.unionByName(status_rows, allowMissingColumns=True)

    attendance_status, report_status = (
        F.coalesce(F.max(kind), F.lit("missing")) for kind in _SHEET_KINDS
    )
    reason = (
        F.when(
            attendance_status != "sound",
            F.concat(F.lit("attendance_"), attendance_status),
        )
        .when(report_status != "sound", F.concat(F.lit("report_"), report_status))
        .when(F.count("has_members") == 0, "attendance_no_usable_rows")
        .when(F.count("has_records") == 0, "report_no_usable_rows")
    )
    return statuses.groupBy("workbook_id").agg(reason.alias("reason")).dropna()
