"""Backfill summaries for multiple report years in one run."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.attendance import roster_activity
from hourloom.operators.checks import check_has_rows
from hourloom.operators.cleaning import project_report
from hourloom.operators.records import valid_records
from hourloom.operators.summary import project_summary, sort_summary, summarize
from hourloom.operators.totals import add_time_buckets
from hourloom.sources.partitioned import PartitionedTable


def backfill_yearly_summaries(
    attendance: DataFrame,
    report: DataFrame,
    target: str,
    years: Collection[int] | None = None,
) -> PartitionedTable:
    """Write the summary that a monthly run would publish for each report year.

    The year is an extra grouping key, so all years are computed in a single pass. `target` is
    partitioned by year. If `years` is given, only those partitions are overwritten; otherwise the
    whole table is. Either way, a year with no records left after corrections ends up empty.
    """
    activity = roster_activity(attendance)
    report_year = F.year("month_start").cast("long")
    records = valid_records(project_report(report)).withColumn(
        "report_year", report_year
    )
    check_has_rows(activity, "roster rows with a member id")
    if years is None:
        check_has_rows(records, "valid time records to backfill")
    else:
        records = records.filter(F.col("report_year").isin(list(years)))

    scope = ["report_year"]
    summary_rows = summarize(add_time_buckets(records), activity, scope)
    summaries = summary_rows.transform(sort_summary, scope).transform(
        project_summary, scope
    )
    table = PartitionedTable(
        report.sparkSession, target, summaries.schema, "report_year"
    )
    if years is None:
        table.replace_all(summaries)
    else:
        table.replace_partitions(set(map(str, years)), summaries)
    return table
