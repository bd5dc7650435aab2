from __future__ import annotations

import uuid
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from swipehouse.folders import read_text_file, write_text_file
from swipehouse.functions.secrets import Secret
from swipehouse.months import Month
from swipehouse.operators import changes
from swipehouse.operators.rows import with_period
from swipehouse.schema import CHANGE_SCHEMA, STAGED_SCHEMA, WAREHOUSE_SCHEMA
from swipehouse.session import create_small_df
from swipehouse.sources.synthetic import generate_month
from swipehouse.warehouse import (
    compaction,
    encryption,
    merge,
    queries,
    repair,
    retention,
    staging,
)
from swipehouse.warehouse.journal import Journal
from swipehouse.warehouse.partitions import IDS_PER_BLOCK
from swipehouse.warehouse.table import (
    WarehouseTable,
    ensure_database,
    allocate_scratch_database,
    create_scratch_table,
)
from tests.compare import assert_frames_equal, run_duckdb_query, rows_of
from tests.made_up import card, make_change_record, make_df, staged, make_transaction
from tests.probes import (
    list_files_by_partition,
    recording,
    stopping_after,
    read_all_parquet_values,
)

SPRING_TRANSACTIONS = [
    make_transaction(1, "2025-03-05"),
    make_transaction(2, "2025-04-05"),
    make_transaction(3, "2025-05-05"),
]


def make_warehouse_table(spark, rows: list[dict]) -> WarehouseTable:
    return create_scratch_table(spark, holding=make_df(spark, rows, WAREHOUSE_SCHEMA))


def make_external_table(
    spark, base_dir: Path, id_blocks: bool = False
) -> WarehouseTable:
    table = WarehouseTable(
        spark,
        f"default.t{uuid.uuid4().hex}",
        str(base_dir / "the bank's table"),
        id_blocks=id_blocks,
    )
    table.ensure()
    return table


def collect_transaction_months(table: WarehouseTable) -> list[tuple]:
    return rows_of(table.read().select("transaction_id", "month"))


def test_table_ensure_and_drop_are_idempotent(spark):
    table = make_warehouse_table(spark, SPRING_TRANSACTIONS)
    table.ensure()
    assert collect_transaction_months(table) == [(1, 3), (2, 4), (3, 5)]
    for _ in range(2):
        table.drop()
    assert not table.exists()


def test_ensure_database_creates_once_and_can_set_current_database(spark):
    name, location = allocate_scratch_database(spark)
    isolated_session = spark.newSession()
    assert name not in ensure_database(isolated_session, name, location)
    assert name in ensure_database(isolated_session, name, location, use=True)
    assert isolated_session.catalog.currentDatabase() == name


def test_replace_partitions_resolves_columns_by_name_and_preserves_session_config(
    spark,
):
    table = make_warehouse_table(spark, [])
    df = make_df(spark, SPRING_TRANSACTIONS, WAREHOUSE_SCHEMA)
    table.replace_partitions(df.select(*reversed(df.columns)))
    assert_frames_equal(table.read(), df)
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_rewrite_rejects_rows_outside_target_partitions(spark):
    table = make_warehouse_table(spark, SPRING_TRANSACTIONS)
    with pytest.raises(ValueError, match="not being rewritten"):
        table.rewrite(
            {(2025, 3)}, table.read().where("month = 3").withColumn("month", F.lit(4))
        )
    assert collect_transaction_months(table) == [(1, 3), (2, 4), (3, 5)]


@pytest.mark.parametrize("broadcast_limit", [0, changes.MAX_BROADCAST_IDS])
def test_merge_moves_updated_row_and_skips_unchanged_partitions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(changes, "MAX_BROADCAST_IDS", broadcast_limit)
    table = make_warehouse_table(spark, SPRING_TRANSACTIONS)
    may_files = list_files_by_partition(table.read())[2025, 5]
    updated_row = make_transaction(1, "2025-04-30")
    unmatched_row = make_transaction(8)
    change_records = [
        make_change_record(2, "update", updated_row),
        make_change_record(1, "delete", SPRING_TRANSACTIONS[0]),
        make_change_record(3, "delete", unmatched_row),
    ]
    assert merge.merge_changes(
        table, make_df(spark, change_records, CHANGE_SCHEMA)
    ) == {(2025, 3), (2025, 4)}
    assert merge.merge_changes(table, make_df(spark, [], CHANGE_SCHEMA)) == set()
    assert collect_transaction_months(table) == [(1, 4), (2, 4), (3, 5)]
    assert list_files_by_partition(table.read())[2025, 5] == may_files
    assert table.partitions() == {(2025, 4), (2025, 5)}


def test_merge_appends_to_insert_only_partition_without_rewriting(spark):
    table = make_warehouse_table(spark, SPRING_TRANSACTIONS)
    changes_df = make_df(
        spark,
        [make_change_record(1, "insert", make_transaction(9, "2025-05-09"))],
        CHANGE_SCHEMA,
    )
    may_files = list_files_by_partition(table.read())[2025, 5]
    assert merge.merge_changes(table, changes_df) == set()
    assert list_files_by_partition(table.read())[2025, 5] > may_files
    merge.merge_changes(table, changes_df)
    assert collect_transaction_months(table) == [(1, 3), (2, 4), (3, 5), (9, 5)]


def test_merge_scans_and_rewrites_only_affected_id_blocks(spark, tmp_path):
    changed_rows = [make_transaction(block * IDS_PER_BLOCK) for block in (0, 2)]
    unchanged_rows = [make_transaction(IDS_PER_BLOCK + offset) for offset in range(100)]
    make_external_table(spark, tmp_path, id_blocks=True).append(
        make_df(spark, changed_rows + unchanged_rows, WAREHOUSE_SCHEMA)
    )
    table = make_external_table(spark, tmp_path)
    files_before = set(table.read().inputFiles())
    change_records = [
        make_change_record(1, "update", changed_rows[0] | {"merchant_id": "corrected"}),
        make_change_record(2, "delete", changed_rows[1]),
    ]
    with recording(spark) as metrics:
        assert merge.merge_changes(
            table, make_df(spark, change_records, CHANGE_SCHEMA)
        ) == {(2025, 12, 0), (2025, 12, 2)}
    assert metrics.rows_scanned < len(unchanged_rows)
    assert files_before & set(table.read().inputFiles()) == {
        file for file in files_before if "id_block=1" in file
    }
    stored_df = make_external_table(spark, tmp_path).read()
    assert rows_of(stored_df.groupBy("merchant_id").count()) == [
        ("corrected", 1),
        ("shop", 100),
    ]


def test_crash_during_partition_overwrite_loses_no_data(spark, tmp_path):
    table = make_external_table(spark, tmp_path)
    table.append(make_df(spark, SPRING_TRANSACTIONS, WAREHOUSE_SCHEMA))
    changes_df = make_df(
        spark,
        [make_change_record(1, "update", make_transaction(1, "2025-04-30"))],
        CHANGE_SCHEMA,
    )
    with stopping_after(Journal, "promise"):
        merge.merge_changes(table, changes_df)
    make_df(spark, []).write.parquet(
        f"{table.location}/year=2025/month=4", mode="overwrite"
    )

    recovered_table = make_external_table(spark, tmp_path)
    expected = [(1, 4), (2, 4), (3, 5)]
    assert collect_transaction_months(recovered_table) == expected
    merge.merge_changes(recovered_table, changes_df)
    assert (
        rows_of(spark.read.parquet(table.location).select("transaction_id", "month"))
        == expected
    )


def test_truncated_journal_manifest_leaves_table_unchanged(spark, tmp_path):
    table = make_external_table(spark, tmp_path)
    table.append(make_df(spark, SPRING_TRANSACTIONS, WAREHOUSE_SCHEMA))
    with stopping_after(Journal, "promise"):
        merge.merge_changes(
            table,
            make_df(
                spark,
                [make_change_record(1, "delete", SPRING_TRANSACTIONS[0])],
                CHANGE_SCHEMA,
            ),
        )
    manifest_path = f"{table.location}/_journal/pending.json"
    write_text_file(spark, manifest_path, read_text_file(spark, manifest_path)[:-3])
    table.finish_rewrite()
    assert collect_transaction_months(table) == [(1, 3), (2, 4), (3, 5)]


def test_retried_repair_quarantines_rows_once_and_skips_valid_table(spark, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    invalid_rows = [
        make_transaction(None),
        make_transaction(None),
        make_transaction(7, None),
    ]
    newer_duplicate = make_transaction(
        1, "2025-04-06", month=9, updated_at=datetime(2025, 6, 1)
    )
    table = make_warehouse_table(
        spark, [*SPRING_TRANSACTIONS, newer_duplicate, *invalid_rows]
    )
    may_files = list_files_by_partition(table.read())[2025, 5]
    with stopping_after(repair, "write_finished"):
        repair.repair(table, quarantine_path)
    repair.repair(table, quarantine_path)

    assert collect_transaction_months(table) == [(1, 4), (2, 4), (3, 5)]
    assert list_files_by_partition(table.read())[2025, 5] == may_files
    assert repair.repair(table, quarantine_path) == set()
    assert_frames_equal(
        repair.read_quarantine(spark, quarantine_path),
        make_df(spark, invalid_rows, WAREHOUSE_SCHEMA),
    )


def test_compaction_merges_small_files_splits_large_files_and_is_idempotent(spark):
    table = make_warehouse_table(spark, SPRING_TRANSACTIONS)
    extra_df = make_df(
        spark,
        [SPRING_TRANSACTIONS[0], make_transaction(5, year=None)],
        WAREHOUSE_SCHEMA,
    )
    table.append(
        with_period(generate_month(spark, Month(2025, 7), rows=6000)).coalesce(1)
    )
    table.append(extra_df.union(extra_df))
    data_before = table.read().toArrow()
    files_before = list_files_by_partition(table.read())
    (large_file,) = files_before[2025, 7]
    target_bytes = Path(urlparse(large_file).path).stat().st_size // 6

    with stopping_after(WarehouseTable, "_overwrite"):
        compaction.compact(table, target_bytes)
    assert compaction.compact(table, target_bytes) == set()

    files_after = list_files_by_partition(table.read())
    file_counts = {partition: len(paths) for partition, paths in files_after.items()}
    assert file_counts == dict.fromkeys(files_before, 1) | {(2025, 7): 6}
    assert files_after[2025, 4] == files_before[2025, 4]
    assert_frames_equal(table.read(), data_before)


def test_compaction_plans_file_count_by_target_size_only(spark, monkeypatch):
    partition_stats = [(2025, 1, 9, 10**10, 10, 2), (2025, 2, 1, 5, 3000, 3000)]
    schema = "year int, month int, files long, rows long, bytes long, largest_file long"
    monkeypatch.setattr(
        compaction,
        "partition_sizes",
        lambda table: create_small_df(spark, partition_stats, schema),
    )
    assert compaction.plan_compaction(
        create_scratch_table(spark), target_bytes=1000
    ) == {(2025, 1): 1, (2025, 2): 3}


def test_retried_staged_load_preserves_validation_results_without_duplicating_rows(
    spark, tmp_path
):
    table = make_warehouse_table(spark, SPRING_TRANSACTIONS)
    load_dir = str(tmp_path / "delivery")
    staged_rows = [
        staged(
            1,
            make_transaction(10, card_number="1" * 17, merchant_id=None),
            fraud_flag="maybe",
        ),
        staged(
            2,
            make_transaction(10),
            fraud_flag="maybe",
            omitted_columns=["fraud_flag", "created_at"],
        ),
        staged(3, make_transaction(10)),
        staged(4, make_transaction(1)),
        staged(5, make_transaction(11, "2025-08-01"), fraud_flag="1"),
    ]
    with stopping_after(WarehouseTable, "append"):
        staging.load_staged(make_df(spark, staged_rows, STAGED_SCHEMA), table, load_dir)
    spark.sql(f"ALTER TABLE {table.sql_name} DROP PARTITION (year = 2025, month = 8)")
    validation_df = staging.load_staged(
        make_df(spark, staged_rows, STAGED_SCHEMA), table, load_dir
    )

    expected_reasons = {
        1: "card_length,flag,required,width",
        2: None,
        3: "primary_key",
        4: "primary_key",
        5: None,
    }
    assert dict(rows_of(validation_df.select("row_id", "reasons"))) == expected_reasons
    assert_frames_equal(
        validation_df.drop("reasons", "outcome"),
        make_df(spark, staged_rows, STAGED_SCHEMA),
    )
    inserted_df = (
        table.read()
        .where("transaction_id > 3")
        .select("transaction_id", "fraud_flag", "created_at")
    )
    assert rows_of(inserted_df) == [
        (10, False, staged_rows[1]["received_at"]),
        (11, True, datetime(2025, 8, 1)),
    ]


# The secrets below are dummy values for testing only.


def test_redaction_uses_best_available_date_and_is_idempotent(spark):
    undated_rows = [
        make_transaction(5, None, created_at=datetime(2025, 3, 1), year=2025, month=5),
        make_transaction(6, None, created_at=datetime(2025, 4, 1), year=2025, month=3),
        make_transaction(7, None, year=2025, month=3),
        make_transaction(8, None, year=2025, month=4),
        make_transaction(9, None),
    ]
    table = make_warehouse_table(
        spark,
        [
            *SPRING_TRANSACTIONS,
            make_transaction(4, "2025-03-31 23:59:59", month=5, card_number="12"),
            *undated_rows,
        ],
    )
    assert retention.redact(table, Month(2025, 4).start, Secret("right")) == {
        (2025, 3),
        (2025, 5),
        (None, None),
    }
    assert retention.redact(table, Month(2025, 4).start, Secret("right")) == set()
    rows = rows_of(table.read().select("transaction_id", "card_number", "cvv_code"))
    assert [row[0] for row in rows if row[1:] == (card(1), "007")] == [2, 3, 6, 8]
    assert [row[0] for row in rows if row[1].startswith("~~") and row[2] is None] == [
        1,
        4,
        5,
        7,
        9,
    ]


def test_redaction_assigns_unique_token_per_card_and_preserves_other_data(
    spark, awkward_dir
):
    result = queries.redact_old_transactions(
        spark, awkward_dir, secret="right"
    ).toArrow()
    is_expired = "coalesce(coalesce(transaction_date, created_at) < '2025-01-01', year < 2025, true)"
    erased_exprs = ", ".join(
        f"if({is_expired}, NULL, {name}) AS {name}" for name in retention.ERASED_COLUMNS
    )
    expected_select = f"SELECT * REPLACE ({erased_exprs}, if({is_expired}, '~' || right(card_number, 4), card_number) AS card_number)"
    strip_digest_sql = "SELECT * REPLACE (regexp_replace(card_number, '^~~.{10}', '~') AS card_number) FROM result"
    actual = run_duckdb_query(awkward_dir, strip_digest_sql, result=result)
    assert_frames_equal(
        actual,
        run_duckdb_query(awkward_dir, f"{expected_select} FROM warehouse_transactions"),
    )
    card_totals_sql = f"SELECT count(*) AS n, sum(transaction_id) AS ids FROM {{}} WHERE {is_expired} GROUP BY card_number"
    token_totals = run_duckdb_query(
        awkward_dir, card_totals_sql.format("result"), result=result
    )
    assert_frames_equal(
        token_totals,
        run_duckdb_query(awkward_dir, card_totals_sql.format("warehouse_transactions")),
    )


@pytest.mark.parametrize("step", ["store", "promise"])
def test_redaction_purges_expired_card_data_from_all_files_after_merge_crash(
    spark, tmp_path, monkeypatch, step
):
    table = make_external_table(spark, tmp_path)
    table.append(make_df(spark, SPRING_TRANSACTIONS, WAREHOUSE_SCHEMA))
    with monkeypatch.context() as patch, stopping_after(Journal, step):
        patch.setattr(Journal, "clear", lambda journal: None)
        merge.merge_changes(
            table,
            make_df(
                spark,
                [make_change_record(1, "update", SPRING_TRANSACTIONS[0])],
                CHANGE_SCHEMA,
            ),
        )
    assert card(1) in read_all_parquet_values(f"{table.location}/_journal")
    retention.redact(table, Month(2026, 1).start, Secret("right"))
    assert not {card(1), "007", "Test Holder"} & read_all_parquet_values(table.location)
    assert collect_transaction_months(table) == [(1, 3), (2, 4), (3, 5)]


def test_plaintext_card_data_is_not_shuffled_before_encryption(spark):
    with recording(spark) as metrics:
        table = create_scratch_table(spark, schema=encryption.PROTECTED_SCHEMA)
        encryption.store_encrypted(
            make_df(spark, SPRING_TRANSACTIONS), table, Secret("right")
        )
    assert any("aesEncrypt" in plan for plan in metrics.plans) and not any(
        "Exchange" in plan for plan in metrics.plans
    )


def test_key_rotation_resumes_on_mixed_key_table_and_fails_on_unknown_key(
    spark, tmp_path
):
    old_key, new_key = Secret("old"), Secret("new")
    table = WarehouseTable(
        spark,
        f"default.t{uuid.uuid4().hex}",
        str(tmp_path),
        schema=encryption.PROTECTED_SCHEMA,
    )
    encryption.store_encrypted(make_df(spark, SPRING_TRANSACTIONS), table, old_key)
    old_ciphertexts = {
        value for value in read_all_parquet_values(tmp_path) if isinstance(value, bytes)
    }
    table.append(
        encryption.encrypt(
            make_df(
                spark,
                [make_transaction(4, "2025-05-06", cvv_code=None)],
                WAREHOUSE_SCHEMA,
            ),
            new_key,
        )
    )

    with stopping_after(Journal, "promise"):
        encryption.rotate_key(table, old_key, new_key)
    assert encryption.rotate_key(table, old_key, new_key) == set()
    assert len(old_ciphertexts) == 6 and not old_ciphertexts & read_all_parquet_values(
        tmp_path
    )
    decrypted_df = encryption.decrypt(table.read(), new_key).select(
        "card_number", "cvv_code"
    )
    assert rows_of(decrypted_df) == [(card(1), "007")] * 3 + [(card(1), None)]

    data_before = table.read().toArrow()
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        encryption.rotate_key(table, old_key, Secret("newer"))
    assert_frames_equal(table.read(), data_before)


def test_key_rotation_runs_full_scan_only_where_first_rows_do_not_use_old_key(spark):
    old_key, new_key = Secret("old"), Secret("new")
    table = create_scratch_table(spark, schema=encryption.PROTECTED_SCHEMA)
    encryption.store_encrypted(make_df(spark, SPRING_TRANSACTIONS), table, old_key)
    with recording(spark) as metrics:
        assert encryption.rotate_key(table, old_key, new_key) == {
            (2025, 3),
            (2025, 4),
            (2025, 5),
        }
    key_scan_plans = [
        plan
        for plan in metrics.plans
        if "aesDecrypt" in plan and "aesEncrypt" not in plan
    ]
    assert len(key_scan_plans) == 1 and "row_index" in key_scan_plans[0]

    new_key_df, old_key_df = (
        encryption.encrypt(
            make_df(
                spark,
                [make_transaction(transaction_id, "2025-05-06")],
                WAREHOUSE_SCHEMA,
            ),
            key,
        )
        for transaction_id, key in ((4, new_key), (5, old_key))
    )
    table.append(new_key_df.union(old_key_df).coalesce(1))
    assert encryption.rotate_key(table, old_key, new_key) == {(2025, 5)}
    assert (
        rows_of(encryption.decrypt(table.read(), new_key).select("card_number"))
        == [(card(1),)] * 5
    )


def test_encryption_round_trips_and_produces_unique_ciphertexts(spark, awkward_dir):
    result = queries.encrypt_card_fields(spark, awkward_dir, secret="right")
    expected = run_duckdb_query(
        awkward_dir,
        "SELECT transaction_id, card_number, cvv_code FROM card_transactions",
    )
    assert_frames_equal(result.select(*expected.column_names), expected)
    ciphertexts = [
        ciphertext
        for row in rows_of(result.select("card_number_cipher", "cvv_cipher"))
        for ciphertext in row
    ]
    assert len(set(ciphertexts) - {None}) == 2 * expected.num_rows


def test_decrypt_fails_on_wrong_key_tampered_ciphertext_or_mismatched_transaction_id(
    spark,
):
    secret = Secret("right")
    table = create_scratch_table(spark, schema=encryption.PROTECTED_SCHEMA)
    encryption.store_encrypted(make_df(spark, SPRING_TRANSACTIONS), table, secret)
    encrypted_df = table.read()
    assert not any(
        card(1).encode() in Path(urlparse(path).path).read_bytes()
        for path in encrypted_df.inputFiles()
    )
    failure_cases = [
        (encrypted_df, Secret("wrong")),
        (
            encrypted_df.withColumn("cvv_cipher", F.concat("cvv_cipher", F.lit(b"x"))),
            secret,
        ),
        (
            encrypted_df.withColumn("transaction_id", F.col("transaction_id") + 1),
            secret,
        ),
    ]
    for df, key in failure_cases:
        with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
            encryption.decrypt(df, key).collect()
