"""Unpivot a wide breakdown, whether generated or manually maintained."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.headers import find_month_columns
from hourloom.functions.numbers import parse_number
from hourloom.functions.text import text_array_sql
from hourloom.operators.checks import check_columns
from hourloom.operators.cleaning import trim_columns
from hourloom.operators.reshape import metric_rank
from hourloom.schema import IDENTITY

_METRIC_ALIASES = {"active_days_office_hours": "office_hours"}
_HEADER_METADATA_TYPE = (
    "array<struct<month_start date, metric string, metric_rank long>>"
)


def unpivot_breakdown(breakdown: DataFrame) -> DataFrame:
    """Return one row per nonzero numeric cell, with its month, metric and metric rank.

    Unrecognized metrics are kept and ranked last.
    """
    columns = find_month_columns(breakdown.columns)
    header_metadata = [
        {
            "month_start": column.month.isoformat(),
            "metric": _METRIC_ALIASES.get(column.metric, column.metric),
            "metric_rank": metric_rank(column.metric),
        }
        for column in columns
    ]
    metadata_array = F.from_json(
        F.lit(json.dumps(header_metadata)), _HEADER_METADATA_TYPE
    )
    cells = F.expr(text_array_sql(column.name for column in columns))
    return (
        check_columns(breakdown, IDENTITY, "The breakdown")
        .transform(trim_columns, IDENTITY)
        .select(*IDENTITY, F.posexplode(cells).alias("position", "cell"))
        .withColumns(
            {
                "meaning": metadata_array[F.col("position")],
                "amount": parse_number("cell"),
            }
        )
        .filter(F.col("amount") != 0)
        .select(*IDENTITY, "meaning.*", "amount")
    )
