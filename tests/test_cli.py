from __future__ import annotations

import json
import uuid

import pytest

from swipehouse.catalogue import discover_queries
from swipehouse.cli import main
from swipehouse.functions.secrets import KEY_VARIABLE, OLD_KEY_VARIABLE, SECRET_VARIABLE
from swipehouse.models import linear
from swipehouse.plans.reports import ReportFolder
from swipehouse.schema import CHANGE_SCHEMA, RUN_SCHEMA, STAGED_SCHEMA
from tests.compare import rows_of
from tests.made_up import card, make_change_record, make_df, staged, make_transaction
from tests.probes import read_all_parquet_values


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Run a CLI command, expanding ``@`` to ``tmp_path``. Each call uses a new table name to mimic a fresh catalog."""
    for env_var in (SECRET_VARIABLE, KEY_VARIABLE):
        monkeypatch.setenv(env_var, f"made up for {env_var}")

    def run_command(command: str) -> object:
        table_args = f"--table t{uuid.uuid4().hex} --location @/table"
        main(
            [
                arg.replace("@", str(tmp_path))
                for arg in command.replace("TABLE", table_args).split()
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_lists_all_named_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_pipeline_runs_step_by_step_from_generated_csv_to_reports(spark, tmp_path, run):
    run("generate --year 2025 --rows 30 --cards 5 --out @/csv")
    assert run("import-csv --input @/csv --out @/imported") == {"loaded": 360}
    assert run("setup TABLE")["transaction_date"] == "timestamp_ntz"
    assert run("ingest --source csv:@/csv TABLE --run-date 2026-01-15") == {
        "loaded": 30
    }
    assert run(
        "report TABLE --run-date 2026-01-15 --out @/reports --only all_transactions"
    ) == {"all_transactions": 30}
    assert ReportFolder(spark, str(tmp_path / "reports")).read_both().count() == 30


def test_table_maintenance_commands(spark, tmp_path, run):
    make_df(spark, [make_transaction(1), make_transaction(1)]).write.parquet(
        str(tmp_path / "source")
    )
    make_df(spark, [staged(1, make_transaction(2))], STAGED_SCHEMA).write.parquet(
        str(tmp_path / "staged")
    )
    make_df(
        spark, [make_change_record(1, "insert", make_transaction(3))], CHANGE_SCHEMA
    ).write.parquet(str(tmp_path / "changes"))
    run("rebuild --source @/source TABLE")
    assert run("repair TABLE --out @/quarantine") == {"rewritten": [[2025, 12]]}
    assert run("load-staged --input @/staged TABLE --out @/verdicts") == {"loaded": 1}
    assert run("compact TABLE") == {"rewritten": [[2025, 12]]}
    run("stream merge --input @/changes TABLE --out @/stream")
    assert rows_of(
        spark.read.parquet(str(tmp_path / "table")).select("transaction_id")
    ) == [(1,), (2,), (3,)]


def test_republish_propagates_redaction_to_backfilled_reports(spark, tmp_path, run):
    same_last_four_row = make_transaction(
        3, "2024-05-06", card_number=card(10_001), transaction_amount=500.0
    )
    rows = [make_transaction(1, "2024-05-05"), make_transaction(2), same_last_four_row]
    make_df(spark, rows).write.parquet(str(tmp_path / "source"))
    make_df(spark, [], RUN_SCHEMA).write.parquet(str(tmp_path / "runs"))
    run("export-csv --source @/source --out @/csv")
    counts = run(
        "catch-up --source csv:@/csv --runs @/runs --run-date 2026-01-15 --out @/reports"
    )
    assert counts == {"completed_transactions": 3, "all_transactions": 3}
    run("rebuild --source @/source TABLE")
    assert run("redact TABLE --before 2025-01-01") == {"rewritten": [[2024, 5]]}
    repairs = run("republish TABLE --run-date 2026-01-15 --out @/reports")
    assert repairs["replaced"] == [
        "completed_transactions 2024-05",
        "all_transactions 2024-05",
    ]
    published_df = ReportFolder(spark, str(tmp_path / "reports")).read_both()
    actual = set(
        rows_of(published_df.select("transaction_id", "cvv_code", "total_spent"))
    )
    assert actual == {(1, None, 10.0), (2, "007", 10.0), (3, None, 500.0)}


def test_encrypted_table_commands_write_no_plaintext_card_data(
    spark, tmp_path_factory, tmp_path, run, monkeypatch
):
    source_path = tmp_path_factory.mktemp("clear") / "source"
    make_df(
        spark, [make_transaction(1, "2025-11-05"), make_transaction(2)]
    ).write.parquet(str(source_path))
    run(f"load-encrypted --source {source_path} TABLE")
    assert set(
        run(
            f"protected-run --source {source_path} TABLE --run-date 2026-01-15 --out @/reports"
        ).values()
    ) == {1}
    monkeypatch.setenv(OLD_KEY_VARIABLE, f"made up for {KEY_VARIABLE}")
    monkeypatch.setenv(KEY_VARIABLE, "another made-up key")
    assert sorted(run("rotate-key TABLE")["rewritten"]) == [[2025, 11], [2025, 12]]
    assert not {card(1), "007"} & read_all_parquet_values(tmp_path)


def test_masked_and_per_cardholder_reports(spark, tmp_path, run):
    rows = [
        make_transaction(1),
        make_transaction(2, card_id="card-2", card_number=card(2)),
    ]
    make_df(spark, rows).write.parquet(str(tmp_path / "source"))
    run("rebuild --source @/source TABLE")
    run("masked-report TABLE --run-date 2026-01-15 --out @/masked")
    assert "************0002" in read_all_parquet_values(tmp_path / "masked") and card(
        2
    ) not in read_all_parquet_values(tmp_path / "masked")
    assert run("user-report TABLE --run-date 2026-01-15 --out @/users") == {
        "transactions": 2
    }
    run("holder-usage TABLE --out @/holders")
    for name in ("users", "holders"):
        assert rows_of(
            spark.read.parquet(str(tmp_path / name)).select("card_count", "total_spent")
        ) == [(2, 20.0)]


def test_scoring_uses_saved_model_without_retraining(spark, tmp_path, run, monkeypatch):
    history = [
        make_transaction(
            n, transaction_amount=10.0 + 9000 * (n % 2), fraud_flag=n % 2 == 1
        )
        for n in range(20)
    ]
    changes = [
        make_change_record(n, "insert", history[n % 20] | {"transaction_id": n})
        for n in (19, 20, 21, 21)
    ]
    make_df(spark, history).write.parquet(str(tmp_path / "source"))
    make_df(spark, changes, CHANGE_SCHEMA).write.parquet(str(tmp_path / "changes"))
    run("rebuild --source @/source TABLE")
    score_command = "score --model @/model --input @/changes TABLE --out @/out"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run(score_command)
    run("train TABLE --model @/model")
    monkeypatch.delattr(linear, "_label_range")
    assert run(score_command) == run(score_command) == {"scored": 2}
    (_, _, legitimate_score), (_, _, fraud_score) = rows_of(
        spark.read.parquet(str(tmp_path / "out" / "scores"))
    )
    assert legitimate_score < 0.5 < fraud_score


def test_named_query_writes_result(spark, tmp_path, run, awkward_dir):
    run(f"query card_usage --input {awkward_dir} --out @/result")
    assert spark.read.parquet(str(tmp_path / "result")).columns[:2] == [
        "card_number",
        "total_spent",
    ]
