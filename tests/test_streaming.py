"""Test that streaming jobs and stored tables tolerate out-of-order data and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from musterbook import cli
from musterbook.changes.stores import RosterStore, SignupStore
from musterbook.plans import get_equivalent_sql
from musterbook.plans.live import queries
from musterbook.sources import batch_tables
from musterbook.sources.batch_tables import DELETED_COLUMN, AppendTable, KeyedTable
from musterbook.sources.tables import Tables
from musterbook.streaming.intake import QuickCancellations, SignupSessions
from musterbook.streaming.job import read_parquet_stream
from musterbook.streaming.people import ContactList
from musterbook.streaming.replay import Backlog, replay
from tests import samples
from tests.compare import assert_same_rows, run_sql, run_checks_concurrently, values
from tests.samples import change, shift, signup

QUERY_BY_JOB = {
    "ingest": queries.stream_signup_ingest,
    "rate": queries.stream_signup_rate,
    "sessions": queries.stream_signup_sessions,
    "cancellations": queries.stream_quick_cancellations,
    "coverage": queries.stream_coverage,
    "roster": queries.stream_seat_assignment,
    "alerts": queries.stream_full_shift_alerts,
    "contacts": queries.stream_contact_list,
    "shirts": queries.stream_shirt_counts,
    "workload": queries.stream_workload_changes,
}


def fail_once_after_writing(job, failing_batch):
    """Patch the job to fail once between a batch's writes and Spark's commit, then restart."""
    original_apply = job.apply
    original_catch_up = job.catch_up
    attempts = []

    def apply_with_failure(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        attempts.append(batch_id)
        if batch_id == failing_batch and attempts.count(batch_id) == 1:
            raise RuntimeError("failure made up for the test")

    def catch_up_with_retry(*streams):
        try:
            original_catch_up(*streams)
        except StreamingQueryException:
            original_catch_up(*streams)

    job.apply, job.catch_up = apply_with_failure, catch_up_with_retry
    return attempts


def check_recovery(spark, data_dir, job_dir, name):
    tables = Tables(spark, data_dir)
    job_factory, input_names = cli.LIVE_JOBS[name]
    # Alerts identify the signup that filled the shift, so preserve arrival order for that job.
    arrival_order = (
        col("src_ord") if name == "alerts" else F.hash(monotonically_increasing_id())
    )
    sources = {"signups": tables.export, "changes": tables.changes}
    backlogs = [
        Backlog(sources[key].withColumn("arrival", arrival_order), "arrival")
        for key in input_names
    ]

    job = job_factory(spark, job_dir, tables)
    attempts = fail_once_after_writing(job, failing_batch=2)
    replay(job, *backlogs, deliveries=2)
    assert attempts == [1, 2, 2]
    reopened_job = job_factory(spark, job_dir, tables)
    assert_same_rows(
        reopened_job.result(), run_sql(data_dir, get_equivalent_sql(QUERY_BY_JOB[name]))
    )


@pytest.fixture(scope="module")
def recoveries(request, spark, tmp_path_factory):
    """Run each job's recovery check on edge-case rows, with too many venue rules to inline."""
    unused_rules = [
        {"keyword": f"Hall {n}", "location": f"Hall {n}"} for n in range(200)
    ]
    rows = samples.make_edge_case_rows(seed=1) | {
        "venue_rules": [*unused_rules, *samples.RULES]
    }
    data_dir = samples.write_tables(tmp_path_factory.mktemp("many-rules"), **rows)
    root = tmp_path_factory.mktemp("live")
    return run_checks_concurrently(
        request, lambda name: check_recovery(spark, data_dir, f"{root}/{name}", name)
    )


@pytest.mark.parametrize("name", cli.LIVE_JOBS)
def test_job_handles_out_of_order_data_and_batch_replay(recoveries, name):
    recoveries[name].result()


def test_late_signup_merges_two_sessions(spark, tables_of, tmp_path):
    times = ["08:00:00", "09:00:00", "08:30:00", "09:30:01"]
    data_dir = tables_of(
        signups=[signup("Amy", signup_raw=f"2025/05/01 {time}") for time in times]
    )
    job = SignupSessions(spark, str(tmp_path))
    sessions_df = replay(job, Backlog(Tables(spark, data_dir).export), deliveries=2)
    actual = [
        (f"{first:%X}", f"{last:%X}", n)
        for _, first, last, n in sorted(values(sessions_df))
    ]
    assert actual == [("08:00:00", "09:00:00", 3), ("09:30:01", "09:30:01", 1)]


def test_uses_rocksdb_state_store_without_leaking_session_config(
    spark, tables_of, tmp_path
):
    export_df = Tables(spark, tables_of(signups=[signup("Amy")])).export
    export_df.write.parquet(landing_dir := f"{tmp_path}/landing")
    job = ContactList(spark, f"{tmp_path}/job")
    query = job.start(read_parquet_stream(spark, landing_dir, export_df.schema))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_cancellations_read_bounded_number_of_directories(
    spark, tables_of, tmp_path, monkeypatch
):
    read_counts = []
    original_read = batch_tables.read_dataset

    def read_and_count(session, paths, schema):
        read_counts[-1] += len(paths)
        return original_read(session, paths, schema)

    change_feed = [change(n, "cancel", 5) for n in range(1, 7)]
    tables = Tables(
        spark, tables_of(signups=[signup("Amy")] * 6, signup_changes=change_feed)
    )
    job = QuickCancellations(spark, str(tmp_path), compact_every=2)
    monkeypatch.setattr(batch_tables, "read_dataset", read_and_count)
    for batch_id in range(1, 7):
        read_counts.append(0)
        export_df = tables.export.filter(f"src_ord = {batch_id}")
        job.apply(
            job.prepare(export_df, tables.changes.filter(f"src_ord = {7 - batch_id}")),
            batch_id,
        )
    assert read_counts[2:4] == read_counts[4:6]
    actual = values(job.result(), "src_ord", "seconds_held")
    assert sorted(actual) == [(n, 300) for n in range(1, 7)]


def test_keyed_table_upserts_across_compaction(spark, tmp_path):
    def make_df(values_sql):
        return spark.sql(
            f"VALUES {values_sql} AS listed (key, value, {DELETED_COLUMN})"
        )

    table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"], compact_every=2
    )
    table.seed(make_df("(1, 'a', false), (2, 'b', false)"))
    table.upsert(make_df("(2, 'c', false), (3, 'd', false)"), 1)
    table.upsert(make_df("(1, NULL, true), (3, 'e', false)"), 2)
    table.upsert(make_df("(9, 'ignored', false)"), 2)
    table.upsert(make_df("(1, 'f', false)"), 3)
    assert sorted(values(table.read(before=2))) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(values(table.read())) == [(1, "f"), (2, "c"), (3, "e")]
    assert not any("0000000001" in file for file in table.read().inputFiles())


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(5).write.options(**no_success_marker).parquet(
        f"{tmp_path}/batch-0000000001"
    )
    assert values(table.read()) == []
    table.append(spark.range(1), 1)
    assert values(table.read()) == [(0,)]


def test_stale_upsert_does_not_undo_cancellation(spark, tables_of, tmp_path):
    change_feed = [
        change(1, "cancel", 9),
        change(1, "upsert", 5, **signup("Bo")),
        change(2, "hold", 1),
    ]
    tables = Tables(
        spark,
        tables_of(signups=[signup("Amy"), signup("Cy")], signup_changes=change_feed),
    )
    store = SignupStore(spark, str(tmp_path))
    store.seed(tables.export)
    assert store.merge(tables.changes.filter("change_id != 2")).count() == 1
    assert store.merge(tables.changes).count() == 0
    assert values(store.read(), "first_name", "last_change_id") == [("Cy", None)]
    assert values(store.quarantined(), "change_id", "reason") == [(3, "unknown_kind")]


def test_refresh_writes_only_affected_shifts_and_is_idempotent(
    spark, tables_of, tmp_path
):
    data_dir = tables_of(
        shifts=[shift(1), shift(1, start_time="1:00 PM")],
        signups=[signup("Zed"), signup("Bo", start_time="1:00 PM")],
        signup_changes=[change(9, "upsert", 1, **signup("Amy"))],
    )
    tables = Tables(spark, data_dir)
    store = RosterStore(str(tmp_path), tables.catalog, tables.rules)
    store.seed(tables.export)
    for batch_id in (1, 2):
        store.refresh(tables.export, tables.changes)
        assert sorted(values(store.read())) == [(1, 1, 9, True), (2, 1, 2, False)]
        assert spark.read.parquet(f"{tmp_path}/roster/changes/*").count() == batch_id
