"""Attendance per member, with dates deduplicated across roster rows and day columns.

Each member's month is encoded as an integer bitmask in which bit `d - 1` is set if they were
present on day `d`. Merging roster rows is then a bitwise OR, and the only shuffle carries a dozen
integers per member instead of a row per day.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.dates import date_array, parse_date
from hourloom.functions.text import is_present
from hourloom.operators.attendance import cells_by_month, get_grid_days, get_grid_months
from hourloom.operators.checks import check_columns
from hourloom.operators.cleaning import drop_blank_keys, trim_columns
from hourloom.schema import ABSENT_MARKS


def roster_rows(
    attendance: DataFrame, keep: Sequence[str] = (), *derived: Column
) -> DataFrame:
    """Select trimmed `member_id` and `keep` columns plus `derived`, dropping blank member IDs."""
    text_columns = ["member_id", *keep]
    return (
        check_columns(attendance, text_columns, "The attendance sheet")
        .select(*text_columns, *derived)
        .transform(trim_columns, text_columns)
        .transform(drop_blank_keys, ["member_id"])
    )


def joining_dates(attendance: DataFrame) -> DataFrame:
    """Return the earliest parseable joining date as `joined_on`, for each member who has one."""
    return (
        roster_rows(attendance, ["joining_date"])
        .groupBy("member_id")
        .agg(F.min(parse_date("joining_date")).alias("joined_on"))
        .dropna()
    )


def add_teams(df: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add each member's `team`: their first non-blank team in code point order, or '' if none."""
    teams = (
        roster_rows(attendance, ["team"])
        .transform(drop_blank_keys, ["team"])
        .groupBy("member_id")
        .agg(F.min("team").alias("team"))
    )
    return df.join(teams, "member_id", "left").fillna("", ["team"])


def member_calendars(
    attendance: DataFrame, absent_marks: Sequence[str] = ABSENT_MARKS
) -> DataFrame:
    """Return one row per member with `calendar`, a sorted array of (`month_start`, `day_bits`)."""

    def encode_day_bits(cells: Column) -> Column:
        bits = F.zip_with(
            cells.days,
            cells.marks,
            lambda day, mark: F.when(
                is_present(mark, absent_marks), day_bit(day)
            ).otherwise(0),
        )
        return F.aggregate(bits, F.lit(0), lambda acc, bit: acc.bitwiseOR(bit))

    bits_by_month = F.transform(
        F.map_values(cells_by_month(attendance)), encode_day_bits
    )
    month_aggs_sql = ", ".join(
        f"named_struct('month_start', DATE '{month}', 'day_bits', bit_or(bits[{index}]))"
        for index, month in enumerate(get_grid_months(attendance))
    )
    return (
        roster_rows(attendance, (), bits_by_month.alias("bits"))
        .groupBy("member_id")
        .agg(F.expr(f"array({month_aggs_sql})").alias("calendar"))
    )


def day_bit(day_of_month: Column) -> Column:
    """Return a bitmask with only the bit for `day_of_month` set."""
    return F.call_function("shiftleft", F.lit(1), day_of_month - 1)


def member_months(attendance: DataFrame) -> DataFrame:
    """Return one row per member and grid month, with `day_bits` and a `present_days` count."""
    return (
        member_calendars(attendance)
        .select("member_id", F.inline("calendar"))
        .withColumn("present_days", F.bit_count("day_bits").cast("long"))
    )


def decode_day_bits(month_start: Column, day_bits: Column) -> Column:
    """Decode one month's bitmask into a sorted array of attended dates."""
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(30)), lambda bit: F.getbit(day_bits, bit) == 1
    )
    return F.transform(offsets, lambda offset: F.date_add(month_start, offset))


def present_dates(attendance: DataFrame) -> DataFrame:
    """Return one row per member with sorted `present_dates`, at most one entry per day column."""
    dates_by_month = F.transform(
        "calendar", lambda month: decode_day_bits(month.month_start, month.day_bits)
    )
    return member_calendars(attendance).select(
        "member_id", F.flatten(dates_by_month).alias("present_dates")
    )


def explode_days(months: DataFrame, days: Iterable[date]) -> DataFrame:
    """Explode each monthly row into one row for each of `days` in that month, as `work_date`."""
    by_month: dict[date, list[date]] = {}
    for day in sorted(set(days)):
        by_month.setdefault(day.replace(day=1), []).append(day)
    lookup = F.map_from_arrays(
        date_array(by_month), F.array(*map(date_array, by_month.values()))
    )
    return months.withColumn("work_date", F.explode(lookup[F.col("month_start")]))


def is_work_date_bit_set(bitmask_col: str) -> Column:
    """Return whether the bit for a row's `work_date` is set in its monthly bitmask."""
    return F.getbit(bitmask_col, F.datediff("work_date", "month_start")) == 1


def member_days(attendance: DataFrame) -> DataFrame:
    """Return one row per member and grid date, with a `present` flag."""
    # Monthly rows are tiny before the explode, so size-based partitioning would use too few tasks.
    n_partitions = int(attendance.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = member_months(attendance).repartitionByRange(
        n_partitions, "month_start", "member_id"
    )
    days = explode_days(months, get_grid_days(attendance).values())
    return days.select(
        "member_id",
        "month_start",
        "work_date",
        is_work_date_bit_set("day_bits").alias("present"),
    )


def create_dates_df(
    spark: SparkSession, days: Iterable[date], col_name: str
) -> DataFrame:
    """Create a DataFrame of header dates, so that dates with no attendance still get a row."""
    return spark.range(1, numPartitions=1).select(
        F.explode(date_array(days)).alias(col_name)
    )
