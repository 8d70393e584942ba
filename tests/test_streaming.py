"""Tests for streaming jobs with late-arriving data and replayed micro-batches."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from hourloom.operators.attendance import roster_activity
from hourloom.schema import CHANGE_SCHEMA, MARK_SCHEMA, REPORT_SCHEMA
from hourloom.streaming import ingest, reminders, sittings, totals
from hourloom.streaming.feeds import run_available_now, read_feed
from hourloom.streaming.keyed_log import KeyedLog
from tests.builders import (
    parse_utc,
    make_change,
    changes_of,
    list_data_files,
    make_mark,
    marks_of,
    make_record,
    report_of,
    collect_sorted_rows,
    make_sheet_df,
)

FIFTH, SIXTH, SEVENTH = (date(2026, 1, day) for day in (5, 6, 7))
JANUARY = date(2026, 1, 1)


class CrashRecoveryHarness:
    """Run and restart a job that fails after writing each batch but before Spark commits it."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def path(self, name):
        return str(self.folder / name)

    def feed(self, schema):
        (self.folder / schema.names[0]).mkdir()
        return read_feed(self.spark, self.path(schema.names[0]), schema)

    def deliver(self, job, *dfs):
        for df in dfs:
            df.coalesce(1).write.parquet(self.path(df.columns[0]), mode="append")
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_available_now(job, self.path("checkpoint"))
        run_available_now(job, self.path("checkpoint"))


@pytest.fixture
def rig(spark, tmp_path, monkeypatch):
    original_foreach_batch = DataStreamWriter.foreachBatch
    attempts = count()

    def register_failing_sink(writer, sink):
        def fail_on_alternate_attempts(batch_df, batch_id):
            sink(batch_df, batch_id)
            if next(attempts) % 2 == 0:
                raise InterruptedError

        return original_foreach_batch(writer, fail_on_alternate_attempts)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", register_failing_sink)
    return CrashRecoveryHarness(spark, tmp_path)


def test_ingestion_is_idempotent_and_preserves_source_duplicates(spark, rig):
    clean_log = ingest.clean_log(spark, rig.path("clean"))
    quarantine_log = ingest.quarantine_log(spark, rig.path("quarantine"))
    job = ingest.ingest_records(rig.feed(REPORT_SCHEMA), clean_log, quarantine_log)
    rig.deliver(
        job, report_of(spark, make_record(), make_record(), make_record(" ", hours="5"))
    )
    rig.deliver(job, report_of(spark, make_record(), make_record(month="x", hours="?")))
    assert collect_sorted_rows(
        ingest.summarize_ingest_outcomes(clean_log, quarantine_log)
    ) == [
        ("blank_member_id", JANUARY, 1, 5),
        ("clean", JANUARY, 3, 3),
        ("invalid_month", None, 1, 0),
    ]
    rejected_rows = collect_sorted_rows(
        quarantine_log.read(), "member_id", "effective_work_hour"
    )
    assert rejected_rows == [(" ", "5"), ("M1", "?")]


def test_only_newer_upsert_restores_deleted_entry(spark, rig):
    table = ingest.entry_state_table(spark, rig.path("entries"))
    job = ingest.track_entry_state(rig.feed(CHANGE_SCHEMA), table)
    rig.deliver(
        job,
        changes_of(
            spark, make_change(5, 1, "2026-09-02"), make_change(6, 2, "2026-09-02")
        ),
    )
    late_upserts = make_change(9, 1, "2026-09-01", make_record()), make_change(
        7, 2, "2026-09-02", make_record()
    )
    rig.deliver(job, changes_of(spark, *late_upserts))
    assert collect_sorted_rows(table.read(), "entry_id", "deleted", "member_id") == [
        (1, True, None),
        (2, False, "M1"),
    ]


def test_marks_are_deduplicated_within_and_across_batches(spark, rig):
    log = ingest.mark_log(spark, rig.path("log"))
    job = ingest.append_new_marks(rig.feed(MARK_SCHEMA), log)
    first_mark, second_mark = (
        make_mark(mark_id, None, SEVENTH, " P", "2026-01-06 00:00")
        for mark_id in (1, 2)
    )
    rig.deliver(job, marks_of(spark, first_mark, first_mark))
    rig.deliver(job, marks_of(spark, first_mark, second_mark))
    assert collect_sorted_rows(
        log.read(), "mark_id", "member_id", "mark", "days_late"
    ) == [
        (1, "", "P", -1),
        (2, "", "P", -1),
    ]


def test_summary_is_updated_after_each_batch(spark, rig):
    attendance_df = make_sheet_df(
        spark, ["member_id", "joining_date", "day_12_31_2025"], *[["M1", "", "P"]] * 2
    )
    table = totals.summary_table(spark, rig.path("summary"))
    job = totals.maintain_summary(
        rig.feed(REPORT_SCHEMA), roster_activity(attendance_df), table
    )
    selected_columns = ("member_id", "month_label", "effective_hours", "active_hour")
    december_rows = [("M1", "December - 2025", 0, 8)] * 2

    rig.deliver(
        job,
        report_of(spark, make_record("M1", hours="2"), make_record("M2", hours="3")),
    )
    january_rows = [("M1", "January - 2026", 2, 0)] * 2 + [
        ("M2", "January - 2026", 3, 0)
    ]
    assert (
        collect_sorted_rows(table.read(), *selected_columns)
        == december_rows + january_rows
    )

    rig.deliver(
        job,
        report_of(spark, make_record("M1", hours="2"), make_record("M2", hours="-3")),
    )
    assert (
        collect_sorted_rows(table.read(), *selected_columns)
        == december_rows + [("M1", "January - 2026", 4, 0)] * 2
    )


def test_only_newer_blank_mark_retracts_active_day(spark, rig):
    table = totals.active_days_table(spark, rig.path("totals"))
    job = totals.maintain_active_days(rig.feed(MARK_SCHEMA), table)
    present_marks = make_mark(1, "M1", FIFTH, "P", "2026-12-02"), make_mark(
        2, "M1", SIXTH, "P", "2026-12-02"
    )
    rig.deliver(job, marks_of(spark, *present_marks))
    assert collect_sorted_rows(table.read()) == [("M1", JANUARY, 2, 2, 16)]
    blank_marks = make_mark(3, "M1 ", FIFTH, "", "2026-12-03"), make_mark(
        4, "M1", SIXTH, "", "2026-12-01"
    )
    rig.deliver(job, marks_of(spark, *blank_marks))
    assert collect_sorted_rows(table.read()) == [("M1", JANUARY, 2, 1, 8)]


def test_record_arriving_months_late_updates_all_four_sliding_windows(spark, rig):
    table = totals.submission_windows_table(spark, rig.path("windows"))
    job = totals.maintain_submission_windows(rig.feed(REPORT_SCHEMA), table)
    boundary_record = make_record(submitted_at=parse_utc("2026-02-01 06:00"))
    latest_record = make_record(submitted_at=parse_utc("2026-12-01"), project_code="Z")
    rig.deliver(job, report_of(spark, boundary_record, latest_record, make_record()))
    rig.deliver(job, report_of(spark, boundary_record))
    window_starts = [
        "2026-01-31 12:00",
        "2026-01-31 18:00",
        "2026-02-01 00:00",
        "2026-02-01 06:00",
    ]
    actual = collect_sorted_rows(
        table.read().filter("project_code = ''"), "window_start", "records"
    )
    assert actual == [(parse_utc(start), 2) for start in window_starts]


def test_late_record_merges_sessions_across_month_boundary(spark, rig):
    table = sittings.sittings_table(spark, rig.path("sittings"))
    job = sittings.maintain_sittings(rig.feed(REPORT_SCHEMA), table)
    start_ts = parse_utc("2026-01-31 23:20")
    middle_ts = parse_utc("2026-01-31 23:50")
    end_ts = parse_utc("2026-02-01 00:20")
    boundary_records = make_record(submitted_at=start_ts, work_date=FIFTH), make_record(
        submitted_at=end_ts, work_date=SIXTH
    )
    next_session_record = make_record(
        submitted_at=parse_utc("2026-02-01 00:50:00.000001"), work_date=SEVENTH
    )
    rig.deliver(job, report_of(spark, *boundary_records, next_session_record))
    assert collect_sorted_rows(sittings.find_backfill_sessions(table)) == []
    rig.deliver(
        job, report_of(spark, make_record(submitted_at=middle_ts, work_date=SEVENTH))
    )
    assert collect_sorted_rows(sittings.find_backfill_sessions(table)) == [
        ("M1", start_ts, end_ts, 3, 3, 3)
    ]


def test_matching_record_clears_reminder_regardless_of_arrival_order(spark, rig):
    table = reminders.reminders_table(spark, rig.path("reminders"))
    feeds = rig.feed(MARK_SCHEMA), rig.feed(REPORT_SCHEMA)
    job = reminders.maintain_reminders(*feeds, table)
    marks = [make_mark(n, f"M{n}", FIFTH, "P", "2026-01-05 12:00") for n in range(3)]

    def make_submission(member_id, timestamp):
        return make_record(
            member_id, work_date=FIFTH, submitted_at=parse_utc(timestamp)
        )

    rig.deliver(
        job,
        marks_of(spark, *marks[1:]),
        report_of(spark, make_submission("M0", "2026-01-03 12:00")),
    )
    assert collect_sorted_rows(reminders.due_reminders(table), "mark_id") == [
        (1,),
        (2,),
    ]
    assert (
        collect_sorted_rows(
            reminders.due_reminders(table, now=parse_utc("2026-01-07 12:00"))
        )
        == []
    )
    submissions = make_submission("M1", "2026-01-07 12:00"), make_submission(
        "M2", "2026-01-07 12:00:00.000001"
    )
    rig.deliver(
        job, report_of(spark, *submissions, make_submission("M2", "2026-01-03 11:59"))
    )
    rig.deliver(job, marks_of(spark, *marks))
    assert collect_sorted_rows(
        reminders.due_reminders(table, now=parse_utc("2026-01-08")), "mark_id"
    ) == [(2,)]


def keep_summary(report, table):
    columns = ["member_id", "joining_date", "day_1_5_2026"]
    attendance_df = make_sheet_df(report.sparkSession, columns, ["M1", "", "P"])
    return totals.maintain_summary(report, roster_activity(attendance_df), table)


@pytest.mark.parametrize(
    ("make_table", "maintain", "schemas"),
    [
        (totals.summary_table, keep_summary, [REPORT_SCHEMA]),
        (totals.active_days_table, totals.maintain_active_days, [MARK_SCHEMA]),
        (ingest.entry_state_table, ingest.track_entry_state, [CHANGE_SCHEMA]),
        (sittings.sittings_table, sittings.maintain_sittings, [REPORT_SCHEMA]),
        (
            reminders.reminders_table,
            reminders.maintain_reminders,
            [MARK_SCHEMA, REPORT_SCHEMA],
        ),
    ],
)
def test_rows_written_match_batch_size_regardless_of_state_size(
    spark, tmp_path, rows_written, make_table, maintain, schemas
):
    harness = CrashRecoveryHarness(spark, tmp_path)
    timestamp = "2026-01-05 12:00"
    job = maintain(
        *map(harness.feed, schemas), make_table(spark, harness.path("table"))
    )
    make_df, make_row = {
        "entry_id": (
            report_of,
            lambda n: make_record(f"M{n}", submitted_at=parse_utc(timestamp)),
        ),
        "mark_id": (marks_of, lambda n: make_mark(n, f"M{n}", FIFTH, "P", timestamp)),
        "change_id": (
            changes_of,
            lambda n: make_change(n, n, timestamp, make_record()),
        ),
    }[feed_name := schemas[0].names[0]]
    for batch_size in (1, 500, 1):
        make_df(spark, *map(make_row, range(batch_size))).write.parquet(
            harness.path(feed_name), mode="append"
        )
        rows_written.clear()
        run_available_now(job, harness.path("checkpoint"))
        assert sum(row_count for _, row_count in rows_written) == batch_size


def test_compaction_bounds_log_size_and_tolerates_lost_snapshot_data(
    spark, tmp_path, monkeypatch
):
    def make_batch(batch_id):
        return spark.range(1).selectExpr(
            f"{min(batch_id, 3)} AS key", f"{batch_id} AS value"
        )

    original_write = KeyedLog._write

    def write_empty_snapshots(self, rows, part):
        original_write(
            self, rows.limit(0) if part.startswith("snapshot") else rows, part
        )

    log = KeyedLog(spark, str(tmp_path), make_batch(0).schema, ["key"], compact_every=2)
    for batch_id in range(8):
        with monkeypatch.context() as patch:
            patch.setattr(KeyedLog, "_write", write_empty_snapshots)
            log.upsert(make_batch(batch_id), batch_id)
        assert dict(collect_sorted_rows(log.read())) == {
            min(n, 3): n for n in range(batch_id + 1)
        }
        log.upsert(make_batch(batch_id), batch_id)
    assert len(list(tmp_path.iterdir())) == 4


def test_multi_file_batch_writes_one_file_per_month(spark, tmp_path):
    harness = CrashRecoveryHarness(spark, tmp_path)
    clean_log = ingest.clean_log(spark, harness.path("clean"))
    job = ingest.ingest_records(
        harness.feed(REPORT_SCHEMA),
        clean_log,
        ingest.quarantine_log(spark, harness.path("quarantine")),
    )
    input_df = report_of(
        spark, *(make_record(month=f"2026-{n % 4}") for n in range(2000))
    )
    input_df.repartition(50).write.parquet(harness.path("entry_id"), mode="append")
    run_available_now(job, harness.path("checkpoint"))
    assert [
        len(list_data_files(tmp_path / name)) for name in ("clean", "quarantine")
    ] == [3, 1]
