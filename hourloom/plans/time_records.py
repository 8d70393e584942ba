"""Jobs that clean and deduplicate raw time records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.operators.checks import check_columns
from hourloom.operators.joins import join_lookup
from hourloom.operators.records import CLEAN_COLUMNS, rejected_records, valid_records
from hourloom.schema import IDENTITY, METRICS, REPORT_COLUMNS
from hourloom.sources.partitioned import PartitionedTable
from hourloom.sources.scratch import materialize
from hourloom.sources.text_tables import overwrite_table

_SOURCE_COLUMNS = (
    *REPORT_COLUMNS,
    "entry_id",
    "work_date",
    "project_code",
    "submitted_at",
)

# Records that match on all of these columns are duplicates.
_CONTENT_COLUMNS = (*IDENTITY, "month_start", "work_date", "project_code", *METRICS)

# A subset that distinguishes nearly all records without parsing every metric.
_FINGERPRINT_COLUMNS = (
    *IDENTITY,
    "month_start",
    "work_date",
    "project_code",
    "effective_work_hour",
)


def clean_time_records(
    report: DataFrame, target: str, quarantine_target: str
) -> PartitionedTable:
    """Write valid records, trimmed and typed, partitioned by month, and quarantine the rest.

    Rebalancing writes a small month to one file and splits a large one across tasks, so the file
    count depends on data size rather than on the number of input splits.
    """
    check_columns(report, _SOURCE_COLUMNS, "The time report")
    clean = valid_records(report).select(*CLEAN_COLUMNS)
    table = PartitionedTable(report.sparkSession, target, clean.schema, "month_start")
    table.replace_all(clean.hint("rebalance", "month_start"))
    overwrite_table(rejected_records(report).hint("rebalance"), quarantine_target)
    return table


def flag_duplicates(records: DataFrame) -> DataFrame:
    """Add a deduplication `outcome` to each valid record.

    - 'superseded': the same entry was resubmitted later
    - 'duplicate': another non-superseded record has the same content and is kept
    - 'kept'

    Repeated entry ids and fingerprints are found in one pass over a few columns. Records with a
    unique fingerprint skip the full comparison; only the rest are materialized, assigned row ids
    and compared. A window would send every copy of a heavily duplicated record to a single task.
    """
    hashed = records.withColumn("fingerprint", F.xxhash64(*_FINGERPRINT_COLUMNS))
    dup_keys = materialize(
        hashed.groupingSets([["entry_id"], ["fingerprint"]], "entry_id", "fingerprint")
        .agg(F.count("*").alias("count"), F.max("submitted_at").alias("latest"))
        .filter(F.col("count") > 1),
        measure=True,
    )
    dup_ids = dup_keys.dropna(subset="entry_id").selectExpr(
        "entry_id", "count AS versions", "latest"
    )
    dup_fingerprints = dup_keys.dropna(subset="fingerprint").select(
        "fingerprint", "count"
    )
    versioned = join_lookup(
        hashed, dup_ids, ["entry_id"], "left", ["fingerprint"], part_of=dup_keys
    )
    joined = join_lookup(
        versioned, dup_fingerprints, ["fingerprint"], "left", part_of=dup_keys
    )

    is_superseded = F.col("versions").isNotNull() & ~F.col("submitted_at").eqNullSafe(
        F.col("latest")
    )
    is_candidate = ~is_superseded & F.col("count").isNotNull()
    outcome = F.when(is_superseded, "superseded").otherwise("kept").alias("outcome")
    resolved = joined.filter(~is_candidate).select(*records.columns, outcome)
    return resolved.union(
        _flag_content_duplicates(joined.filter(is_candidate).select(*records.columns))
    )


def _flag_content_duplicates(records: DataFrame) -> DataFrame:
    # Materialize so that every downstream read sees the same generated row ids.
    with_row_ids = materialize(
        records.withColumn("row_id", F.monotonically_increasing_id())
    )
    first_rows = with_row_ids.groupBy(*_CONTENT_COLUMNS).agg(
        F.min("row_id").alias("row_id")
    )
    retained_ids = materialize(
        first_rows.selectExpr("row_id", "'kept' AS outcome"), measure=True
    )
    flagged = join_lookup(with_row_ids, retained_ids, ["row_id"], "left")
    return flagged.select(*records.columns, "outcome").fillna("duplicate", "outcome")


def dedupe_time_records(report: DataFrame, target: str) -> PartitionedTable:
    """Write valid records partitioned by `outcome`, separating kept rows from removed ones."""
    check_columns(report, _SOURCE_COLUMNS, "The time report")
    flagged = flag_duplicates(valid_records(report).drop("outcome"))
    table = PartitionedTable(report.sparkSession, target, flagged.schema, "outcome")
    table.replace_all(flagged)
    return table


def summarize_dedupe_impact(flagged: DataFrame) -> DataFrame:
    """Return record counts and effective hours per member and month, before and after deduping."""
    is_kept = F.col("outcome") == "kept"
    return flagged.groupBy("member_id", "month_start").agg(
        F.count("*").alias("records_before"),
        F.count_if(is_kept).alias("records_after"),
        F.sum("effective_work_hour").alias("hours_before"),
        F.sum(F.when(is_kept, F.col("effective_work_hour")).otherwise(0.0)).alias(
            "hours_after"
        ),
    )
