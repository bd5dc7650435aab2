from __future__ import annotations

import os
import time
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from swipehouse.months import Month
from swipehouse.operators.rows import with_period
from swipehouse.schema import CHANGE_SCHEMA, TRANSACTION_SCHEMA, WAREHOUSE_SCHEMA
from swipehouse.session import create_small_df
from swipehouse.sources.snapshot import Snapshot
from swipehouse.streaming import card_activity, loading, monitoring, queries, usage
from swipehouse.streaming.arrivals import replay_as_stream, read_file_stream
from swipehouse.streaming.batch_log import BatchLog, keep_latest
from swipehouse.streaming.job import StreamJob
from swipehouse.streaming.partitioned_log import PartitionedLog
from swipehouse.warehouse.merge import merge_changes
from swipehouse.warehouse.partitions import IDS_PER_BLOCK
from swipehouse.warehouse.table import create_scratch_table
from tests.compare import (
    assert_matches_sql,
    assert_frames_equal,
    run_duckdb_query,
    rows_of,
)
from tests.made_up import (
    make_arrow_table,
    make_change_record,
    make_df,
    make_transaction,
)
from tests.probes import recording, stopping_after


@pytest.fixture
def awkward(spark, awkward_dir, at_scale) -> Snapshot:
    return Snapshot(spark, awkward_dir)


def run_with_a_restart(
    job_factory: Callable[[], StreamJob], df: DataFrame
) -> DataFrame:
    """Interrupt the job after the second batch is written but before Spark commits it, so a new job replays it."""
    (stream, _), first_job = replay_as_stream(df, batches=3), job_factory()
    with stopping_after(first_job, "store", calls=2):
        first_job.catch_up(stream, partitions=3)
    return job_factory().catch_up(stream)


def ingest_new_file(
    job: StreamJob, rows: list[dict], schema=TRANSACTION_SCHEMA
) -> DataFrame:
    """Write the rows to a new file in the input directory and run the job on it."""
    input_dir = f"{job.folder}/inbox"
    make_df(job.spark, rows, schema).coalesce(1).write.parquet(input_dir, mode="append")
    return job.catch_up(read_file_stream(job.spark, input_dir, schema))


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (usage.CompletedUsage, queries.stream_completed_usage),
        (usage.UsageEnrichment, queries.stream_attach_usage),
    ],
)
def test_usage_jobs_match_sql_after_restart(awkward, tmp_path, job, query):
    result = run_with_a_restart(
        lambda: job(awkward.transactions(), str(tmp_path)), awkward.changes()
    )
    assert_matches_sql(result, query, awkward.folder)


def test_change_merge_matches_sql_after_restart(spark, awkward, tmp_path):
    table = create_scratch_table(spark, holding=with_period(awkward.transactions()))
    result = run_with_a_restart(
        lambda: loading.ChangeMerge(table, str(tmp_path)), awkward.changes()
    )
    assert_matches_sql(result, queries.stream_merge_changes, awkward.folder)


def test_staged_rows_are_loaded_or_quarantined_exactly_once_after_restart(
    spark, awkward, tmp_path
):
    table = create_scratch_table(spark, schema=loading.RECEIVED_SCHEMA)
    result = run_with_a_restart(
        lambda: loading.StagedIngest(table, str(tmp_path)), awkward.staged()
    )
    assert_matches_sql(result, queries.stream_ingest, awkward.folder)
    rejected_df = loading.StagedIngest(table, str(tmp_path)).quarantine.read()
    assert_frames_equal(
        result.select("row_id").union(rejected_df.select("row_id")),
        awkward.staged().select("row_id"),
    )


def assert_one_alert_per_transaction(outbox_df: DataFrame, data_dir: str) -> None:
    candidates_sql = """
        SELECT transaction_id, change_id, changed_at, card_number, transaction_amount FROM transaction_changes
        WHERE op != 'delete' AND fraud_flag AND fraud_alert_sent IS NOT TRUE"""
    candidates = set(rows_of(run_duckdb_query(data_dir, candidates_sql)))
    alerts = rows_of(outbox_df)
    assert [alert[0] for alert in alerts] == sorted(
        {candidate[0] for candidate in candidates}
    )
    assert alerts and candidates.issuperset(alerts)


def test_each_flagged_transaction_raises_one_alert(spark, sample_dir):
    assert_one_alert_per_transaction(
        queries.stream_fraud_alerts(spark, sample_dir), sample_dir
    )


def test_restart_does_not_duplicate_alerts(spark, awkward, tmp_path):
    outbox_df = run_with_a_restart(
        lambda: monitoring.FraudAlerts(spark, str(tmp_path)), awkward.changes()
    )
    assert_one_alert_per_transaction(outbox_df, awkward.folder)


def test_out_of_order_change_does_not_restore_deleted_row(spark, tmp_path):
    job = loading.ChangeMerge(create_scratch_table(spark), str(tmp_path))
    newer_changes = [
        make_change_record(5, "delete", make_transaction(1)),
        make_change_record(6, "update", make_transaction(2, merchant_id="new")),
    ]
    ingest_new_file(job, newer_changes, CHANGE_SCHEMA)
    merged_df = ingest_new_file(
        job,
        [
            make_change_record(1, "insert", make_transaction(1)),
            make_change_record(2, "insert", make_transaction(2)),
        ],
        CHANGE_SCHEMA,
    )
    assert rows_of(merged_df.select("transaction_id", "merchant_id")) == [(2, "new")]


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = card_activity.CardSessions(spark, str(tmp_path))
    assert (
        ingest_new_file(
            job,
            [
                make_transaction(1, "2025-05-01 10:00:00"),
                make_transaction(2, "2025-05-01 11:00:00"),
            ],
        ).count()
        == 2
    )
    sessions_df = ingest_new_file(
        job, [make_transaction(3, "2025-05-01 10:30:00")]
    ).drop("card_number")
    assert rows_of(sessions_df) == [
        (datetime(2025, 5, 1, 10), datetime(2025, 5, 1, 11), 3, 30)
    ]


def test_late_row_can_retract_or_move_threshold_crossing(spark, tmp_path):
    job = card_activity.SpendThreshold(spark, str(tmp_path), Decimal("15"))

    def ingest_and_get_crossings(*daily_amounts: tuple[int, float]) -> list[tuple]:
        rows = [
            make_transaction(day, f"2025-05-{day:02d}", transaction_amount=amount)
            for day, amount in daily_amounts
        ]
        return rows_of(
            ingest_new_file(job, rows).select("transaction_id", "spent_so_far")
        )

    assert ingest_and_get_crossings((10, 10.0), (20, 5.0), (25, -100.0)) == [(20, 15)]
    assert ingest_and_get_crossings((5, -1.0)) == []
    assert ingest_and_get_crossings((6, 7.0)) == [(10, 16)]


def test_batch_log_compacts_old_batches_and_ignores_incomplete_ones(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path), "key int, value int", keep_latest("key"), combine_every=2
    )
    assert log.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3, 4):
        log.add(
            batch_id,
            create_small_df(spark, [(-1, batch_id), (batch_id, 0)], log.schema),
        )
    Path(tmp_path, "batch_5").mkdir()

    assert rows_of(log.read()) == [(-1, 4), (0, 0), (1, 0), (2, 0), (3, 0), (4, 0)]
    assert {Path(file).parent.name for file in log.read().inputFiles()} == {
        "before_4",
        "batch_4",
    }
    assert log.entries(through=2).agg({"value": "max"}).first()[0] == 2
    assert log.has(4) and not log.has(5)


def test_batch_compaction_preserves_retractions(awkward, tmp_path):
    job = usage.CompletedUsage(awkward.transactions(), str(tmp_path), part_rows=100)
    job.totals = replace(job.totals, combine_every=1)
    assert_matches_sql(
        job.replay(awkward.changes()), queries.stream_completed_usage, awkward.folder
    )


def test_completed_usage_applies_update_already_merged_into_source_table(
    spark, tmp_path
):
    table = create_scratch_table(
        spark, holding=with_period(make_df(spark, [make_transaction(1)]))
    )
    usage.CompletedUsage(table.read(), str(tmp_path)).prepare()
    correction = [
        make_change_record(1, "update", make_transaction(1, transaction_amount=99.0))
    ]
    merge_changes(table, make_df(spark, correction, CHANGE_SCHEMA))
    totals_df = ingest_new_file(
        usage.CompletedUsage(table.read(), str(tmp_path)), correction, CHANGE_SCHEMA
    )
    assert rows_of(totals_df.select("transaction_count", "total_spent")) == [
        (1, Decimal("99.00"))
    ]


def test_partitioned_log_is_plain_parquet_and_batch_replay_is_idempotent(
    spark, tmp_path
):
    log = PartitionedLog(spark, str(tmp_path / "log"), "part int, value int", by="part")
    assert log.entries().isEmpty()
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7, 8):
        log.add(
            batch_id,
            create_small_df(spark, [(-1, batch_id), (batch_id, 0)], log.schema),
        )
    assert rows_of(log.entries([-1]).select("value", "batch_id")) == [
        (i, i) for i in range(9)
    ]
    assert (
        log.entries().count(),
        log.entries([-1, 2, 3], before=3).count(),
        log.entries([]).count(),
    ) == (18, 4, 0)
    assert rows_of(
        spark.read.parquet(log.path).select(*log.entries().columns)
    ) == rows_of(log.entries())
    with recording(spark) as metrics:
        log.entries([-1, 2, 3], before=3).collect()
    assert metrics.rows_scanned == 4


@pytest.fixture(scope="module")
def monthly_deliveries(tmp_path_factory) -> Path:
    """Write 21 change files, each with its own month and ID range, plus the source rows they apply to."""
    data_dir = tmp_path_factory.mktemp("deliveries")
    source_rows = []
    (data_dir / "inbox").mkdir()
    for file_index in range(21):
        month = Month(2024, 1).shifted(file_index)
        rows = [
            make_transaction(
                file_index * IDS_PER_BLOCK + n, f"{month.label}-05 0{n}:00"
            )
            for n in range(4)
        ]
        operations = [
            ("insert", row | {"transaction_status": "Pending"}) for row in rows
        ]
        operations += [("update", row | {"transaction_amount": 600.0}) for row in rows]
        changes = [
            make_change_record(change_id, *operation)
            for change_id, operation in enumerate(operations, start=8 * file_index)
        ]
        pq.write_table(
            make_arrow_table(changes, CHANGE_SCHEMA),
            path := data_dir / "inbox" / f"{file_index}.parquet",
        )
        os.utime(path, (time.time() - 100 + file_index,) * 2)
        source_rows += rows
    pq.write_table(
        make_arrow_table(source_rows, WAREHOUSE_SCHEMA), data_dir / "source.parquet"
    )
    return data_dir


@pytest.mark.parametrize(
    "new_job",
    [
        lambda source_df, job_dir: monitoring.SettlementMatch(
            source_df.sparkSession, job_dir
        ),
        lambda source_df, job_dir: card_activity.CardSessions(
            source_df.sparkSession, job_dir
        ),
        lambda source_df, job_dir: card_activity.SpendThreshold(
            source_df.sparkSession, job_dir
        ),
        lambda source_df, job_dir: usage.CompletedUsage(
            source_df, job_dir, part_rows=4
        ),
        usage.UsageEnrichment,
        lambda source_df, job_dir: loading.ChangeMerge(
            create_scratch_table(source_df.sparkSession, source_df, id_blocks=True),
            job_dir,
        ),
    ],
    ids=[
        "settlements",
        "sessions",
        "threshold",
        "completed usage",
        "enrichment",
        "merge",
    ],
)
def test_rows_scanned_per_batch_do_not_grow_with_unrelated_history(
    spark, monthly_deliveries, tmp_path, monkeypatch, new_job
):
    job = new_job(
        spark.read.parquet(str(monthly_deliveries / "source.parquet")), str(tmp_path)
    )
    original_store, rows_scanned = job.store, []

    def store_and_measure(batch_df: DataFrame, batch_id: int) -> None:
        with recording(spark) if batch_id in (1, 20) else nullcontext() as metrics:
            original_store(batch_df, batch_id)
        rows_scanned.append(metrics and metrics.rows_scanned)

    monkeypatch.setattr(job, "store", store_and_measure)
    stream = read_file_stream(
        spark, str(monthly_deliveries / "inbox"), CHANGE_SCHEMA, files_per_batch=1
    )
    assert not job.catch_up(stream, partitions=1).isEmpty()
    assert len(rows_scanned) == 21 and rows_scanned[20] <= rows_scanned[1] < 84
