"""Load, maintain and report on a warehouse of card transactions. A failed job exits with an error."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipehouse import schema
from swipehouse.analytics import holders
from swipehouse.catalogue import discover_queries
from swipehouse.folders import write_by_month
from swipehouse.functions.secrets import KEY_VARIABLE, OLD_KEY_VARIABLE, Secret
from swipehouse.models import scoring
from swipehouse.months import Month
from swipehouse.operators.usage import order_by_spend, with_spend_rank
from swipehouse.plans import audit, ingest, monthly, protected, users
from swipehouse.plans.reports import (
    REPORTS,
    ReportFolder,
    masked_report,
    read_transactions_for_months,
)
from swipehouse.scratch import materialize, scope
from swipehouse.session import build_session
from swipehouse.sources import csv_files, synthetic
from swipehouse.sources.jdbc import JdbcSource
from swipehouse.sources.snapshot import read_month, read_parquet
from swipehouse.streaming import card_activity, loading, monitoring, usage
from swipehouse.streaming.arrivals import read_file_stream
from swipehouse.warehouse import (
    compaction,
    encryption,
    merge,
    repair,
    retention,
    staging,
)
from swipehouse.warehouse.table import DEFAULT_TABLE, WarehouseTable

Job = Callable[[SparkSession, Namespace], object]

_OPTIONS = {
    "--table": {
        "default": DEFAULT_TABLE,
        "help": "the warehouse table (default: %(default)s)",
    },
    "--location": {"help": "the table's folder; with it no metastore is needed"},
    "--id-blocks": {
        "action": "store_true",
        "help": "divide a new table's months by id, which makes merges cheap",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "YYYY-MM-DD (default: today)",
    },
    "--source": {
        "required": True,
        "help": "a Parquet path, csv:PATH, or jdbc:TABLE at $SWIPEHOUSE_JDBC_URL",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "database connections to use (default: %(default)s)",
    },
    "--filed-by-date": {
        "action": "store_true",
        "help": "trust a Parquet source's year and month folders",
    },
    "--against": {
        "dest": "source",
        "help": "a source, as for --source (default: the warehouse table)",
    },
    "--model": {"required": True, "help": "the folder of the saved model"},
    "--input": {"required": True, "help": "the folder to read"},
    "--out": {"required": True, "help": "the folder to write"},
    "--runs": {"required": True, "help": "the Parquet log of workflow starts"},
    "--only": {"choices": REPORTS, "help": "publish just this report"},
    "--replace": {
        "action": "store_true",
        "help": "replace the month instead of appending to it",
    },
    "--target-mb": {
        "type": float,
        "default": 128,
        "help": "the file size to aim for (default: %(default)s)",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day to keep whole",
    },
    "--year": {"type": int, "required": True},
    "--rows": {
        "type": int,
        "default": synthetic.DEFAULT_ROWS_PER_MONTH,
        "help": "per month (default: %(default)s)",
    },
    "--cards": {
        "type": int,
        "help": "the size of the card pool (default: a new card for each row)",
    },
    "--seed": {"type": int, "default": 42},
    "--every": {"help": "keep running, with a batch at intervals such as '1 minute'"},
}
_TABLE = ("--table", "--location", "--id-blocks")
_SOURCE = ("--source", "--connections")
_LAST_MONTH_OPTIONS = (*_SOURCE, "--filed-by-date", "--run-date")

_COMMANDS: dict[str, tuple[Job, Sequence[str], Sequence[str]]] = {}


def _register_command(
    name: str, *options: str, names: Sequence[str] = ()
) -> Callable[[Job], Job]:
    """Register a job as a subcommand. If given, ``names`` are the choices for a required positional argument."""

    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options, names)
        return job

    return register


def _get_table(
    spark: SparkSession, args: Namespace, columns: StructType = schema.WAREHOUSE_SCHEMA
) -> WarehouseTable:
    table = WarehouseTable(
        spark, args.table, args.location, schema=columns, id_blocks=args.id_blocks
    )
    if args.location:
        table.ensure()
    return table


def _get_jdbc_source(args: Namespace) -> JdbcSource:
    return JdbcSource.from_environment(
        args.source.removeprefix("jdbc:"), args.connections
    )


def _read_source(
    spark: SparkSession, args: Namespace, month: Month | None = None
) -> DataFrame:
    """Read the source transactions. If given, ``month`` is pushed down as a filter to JDBC and Parquet sources."""
    if args.source.startswith("jdbc:"):
        return _get_jdbc_source(args).read_transactions(spark, month)
    if args.source.startswith("csv:"):
        return csv_files.read_csv(spark, args.source.removeprefix("csv:"))
    return (
        read_month(spark, args.source, month, args.filed_by_date)
        if month
        else read_parquet(spark, args.source)
    )


@_register_command("setup", *_TABLE)
def _setup(spark: SparkSession, args: Namespace) -> object:
    """Create the database and the partitioned table if they do not exist."""
    table = _get_table(spark, args)
    table.ensure()
    return {
        column.column_name: column.data_type for column in table.describe().collect()
    }


@_register_command("ingest", *_LAST_MONTH_OPTIONS, *_TABLE)
def _ingest(spark: SparkSession, args: Namespace) -> object:
    """Load last month from the source, leaving all other months unchanged."""
    source_df = _read_source(spark, args, Month.before(args.run_date))
    return {
        "loaded": ingest.load_last_month(
            source_df, _get_table(spark, args), args.run_date
        )
    }


@_register_command("report", *_TABLE, "--run-date", "--out", "--only", "--replace")
def _report(spark: SparkSession, args: Namespace) -> object:
    """Publish last month's usage reports from the warehouse."""
    report_folder = ReportFolder(spark, args.out)
    reports = [args.only] if args.only else REPORTS
    return monthly.report_month(
        _get_table(spark, args), report_folder, args.run_date, reports, args.replace
    )


@_register_command("monthly-run", *_LAST_MONTH_OPTIONS, *_TABLE, "--out")
def _monthly_run(spark: SparkSession, args: Namespace) -> object:
    """Set up the table, load last month and publish both reports. The job is idempotent."""
    source_df = _read_source(spark, args, Month.before(args.run_date))
    return monthly.run_month(
        source_df, _get_table(spark, args), ReportFolder(spark, args.out), args.run_date
    )


@_register_command("protected-run", *_LAST_MONTH_OPTIONS, *_TABLE, "--out")
def _protected_run(spark: SparkSession, args: Namespace) -> object:
    """Run the monthly job with sensitive card data encrypted in the table and excluded from the reports."""
    secrets = Secret.resolve(variable=KEY_VARIABLE), Secret.resolve()
    source_df = _read_source(spark, args, Month.before(args.run_date))
    table = _get_table(spark, args, encryption.PROTECTED_SCHEMA)
    return protected.run_protected_month(
        source_df, table, args.out, args.run_date, *secrets
    )


@_register_command("load-encrypted", *_SOURCE, *_TABLE)
def _load_encrypted(spark: SparkSession, args: Namespace) -> None:
    """Load all months of the source with card numbers and security codes encrypted."""
    key = Secret.resolve(variable=KEY_VARIABLE)
    encryption.store_encrypted(
        _read_source(spark, args),
        _get_table(spark, args, encryption.PROTECTED_SCHEMA),
        key,
    )


@_register_command("rotate-key", *_TABLE)
def _rotate_key(spark: SparkSession, args: Namespace) -> object:
    """Rotate the table's encryption key from $SWIPEHOUSE_OLD_KEY to $SWIPEHOUSE_KEY."""
    old_key, new_key = (
        Secret.resolve(variable=name) for name in (OLD_KEY_VARIABLE, KEY_VARIABLE)
    )
    return {
        "rewritten": list(
            encryption.rotate_key(
                _get_table(spark, args, encryption.PROTECTED_SCHEMA), old_key, new_key
            )
        )
    }


@_register_command("masked-report", *_TABLE, "--run-date", "--out")
def _masked_report(spark: SparkSession, args: Namespace) -> None:
    """Publish a shareable report of last month's usage with no PII."""
    transactions = read_transactions_for_months(
        _get_table(spark, args), [Month.before(args.run_date)]
    )
    write_by_month(
        masked_report(transactions, Secret.resolve()), args.out, replace=True
    )


@_register_command("user-report", *_TABLE, "--run-date", "--out")
def _user_report(spark: SparkSession, args: Namespace) -> object:
    """Publish last month's usage per user, grouping cards that share a name and a billing address."""
    return {
        "transactions": users.report_users(
            _get_table(spark, args), args.out, args.run_date
        )
    }


@_register_command("holder-usage", *_TABLE, "--out")
def _holder_usage(spark: SparkSession, args: Namespace) -> None:
    """Write usage per cardholder for every month, fuzzy matching on names and addresses."""
    holders.aggregate_usage_by_resolved_holder(
        _get_table(spark, args).read()
    ).write.parquet(args.out)


@_register_command("train", *_TABLE, "--model")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the fraud model on the table and save it to a new directory."""
    scoring.train_and_save(_get_table(spark, args).read(), args.model)


@_register_command("score", "--model", "--input", *_TABLE, "--out")
def _score(spark: SparkSession, args: Namespace) -> object:
    """Score new transactions from the change log in --input with a saved model."""
    history = _get_table(spark, args).read()
    new_df = scoring.get_new_transactions(
        read_parquet(spark, args.input, schema.CHANGE_SCHEMA), history
    )
    return {
        "scored": scoring.score_and_write(
            args.model, new_df, history, args.out, keep=["change_id"]
        ).count()
    }


@_register_command("catch-up", *_SOURCE, "--runs", "--run-date", "--out")
def _catch_up(spark: SparkSession, args: Namespace) -> object:
    """Backfill both reports for every completed month not covered by a previous run."""
    runs = read_parquet(spark, args.runs, schema.RUN_SCHEMA)
    read_once = args.source.startswith(("jdbc:", "csv:"))
    return monthly.catch_up(
        _read_source(spark, args),
        ReportFolder(spark, args.out),
        runs,
        args.run_date,
        read_once,
    )


@_register_command(
    "republish", *_TABLE, "--against", "--connections", "--run-date", "--out"
)
def _republish(spark: SparkSession, args: Namespace) -> object:
    """Overwrite duplicated and stale report months, add missing ones and remove those without transactions."""
    transactions = (
        _read_source(spark, args) if args.source else _get_table(spark, args).read()
    )
    if (args.source or "").startswith(("jdbc:", "csv:")):
        transactions = materialize(transactions)
    return audit.republish(transactions, ReportFolder(spark, args.out), args.run_date)


@_register_command("rebuild", *_SOURCE, *_TABLE)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Drop the table and reload the full history from the source."""
    ingest.load_history(_read_source(spark, args), _get_table(spark, args))


@_register_command("summary", *_SOURCE, "--run-date", "--out")
def _summary(spark: SparkSession, args: Namespace) -> None:
    """Query the source database for last month's spend per card."""
    summary = _get_jdbc_source(args).read_card_summary(
        spark, Month.before(args.run_date)
    )
    order_by_spend(with_spend_rank(summary)).write.parquet(args.out)


@_register_command("load-staged", "--input", *_TABLE, "--out")
def _load_staged(spark: SparkSession, args: Namespace) -> object:
    """Load one batch of staged rows, writing validation results and quarantined rows to --out."""
    validation_results = staging.load_staged(
        spark.read.parquet(args.input), _get_table(spark, args), args.out
    )
    return dict(validation_results.groupBy("outcome").count().collect())


@_register_command("merge", "--input", *_TABLE)
def _merge(spark: SparkSession, args: Namespace) -> object:
    """Apply a change log to the table."""
    changes = read_parquet(spark, args.input, schema.CHANGE_SCHEMA)
    return {"rewritten": list(merge.merge_changes(_get_table(spark, args), changes))}


@_register_command("repair", *_TABLE, "--out")
def _repair(spark: SparkSession, args: Namespace) -> object:
    """Deduplicate rows and move them to the correct partitions, writing invalid rows to --out."""
    return {"rewritten": list(repair.repair(_get_table(spark, args), args.out))}


@_register_command("compact", *_TABLE, "--target-mb")
def _compact(spark: SparkSession, args: Namespace) -> object:
    """Rewrite partitions that have too many files or oversized files."""
    return {
        "rewritten": list(
            compaction.compact(_get_table(spark, args), int(args.target_mb * 2**20))
        )
    }


@_register_command("redact", *_TABLE, "--before")
def _redact(spark: SparkSession, args: Namespace) -> object:
    """Permanently redact sensitive card data and PII from rows older than --before."""
    return {
        "rewritten": list(
            retention.redact(_get_table(spark, args), args.before, Secret.resolve())
        )
    }


@_register_command("export-csv", *_SOURCE, "--out")
def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Write the source transactions as CSV files."""
    csv_files.write_csv(_read_source(spark, args), args.out)


@_register_command("import-csv", "--input", "--out")
def _import_csv(spark: SparkSession, args: Namespace) -> object:
    """Convert incoming CSV files to Parquet, quarantining malformed records."""
    csv_files.import_csv(spark, args.input, args.out)
    return dict(
        csv_files.read_import(spark, args.out).groupBy("outcome").count().collect()
    )


@_register_command("generate", "--year", "--rows", "--cards", "--seed", "--out")
def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a year of synthetic transactions as CSV files."""
    csv_files.write_csv(
        synthetic.generate_year(spark, args.year, args.rows, args.cards, args.seed),
        args.out,
    )


def _get_session(spark: SparkSession, args: Namespace) -> SparkSession:
    return spark


def _read_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return _get_table(spark, args).read()


def _get_ingest_table(spark: SparkSession, args: Namespace) -> WarehouseTable:
    return _get_table(spark, args, loading.RECEIVED_SCHEMA)


# Stream name -> (job class, factory for its first constructor argument, input schema).
_STREAMS = {
    "ingest": (loading.StagedIngest, _get_ingest_table, schema.STAGED_SCHEMA),
    "merge": (loading.ChangeMerge, _get_table, schema.CHANGE_SCHEMA),
    "monthly-summary": (usage.MonthlySummary, _get_session, schema.TRANSACTION_SCHEMA),
    "completed-usage": (usage.CompletedUsage, _read_table, schema.CHANGE_SCHEMA),
    "attach-usage": (usage.UsageEnrichment, _read_table, schema.CHANGE_SCHEMA),
    "fraud-alerts": (monitoring.FraudAlerts, _get_session, schema.CHANGE_SCHEMA),
    "settlements": (monitoring.SettlementMatch, _get_session, schema.CHANGE_SCHEMA),
    "issuer-windows": (
        monitoring.IssuerWindows,
        _get_session,
        schema.TRANSACTION_SCHEMA,
    ),
    "sessions": (card_activity.CardSessions, _get_session, schema.TRANSACTION_SCHEMA),
    "spend-threshold": (
        card_activity.SpendThreshold,
        _get_session,
        schema.TRANSACTION_SCHEMA,
    ),
}


@_register_command(
    "stream", "--input", *_TABLE, "--out", "--every", names=list(_STREAMS)
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files arriving in --input, writing checkpoints and results to --out."""
    job_cls, get_dependency, input_schema = _STREAMS[args.name]
    job_cls(get_dependency(spark, args), args.out).start(
        read_file_stream(spark, args.input, input_schema), args.every
    ).awaitTermination()


@_register_command("query", "--input", "--out", names=list(discover_queries()))
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the snapshot in --input and write its result as Parquet."""
    discover_queries()[args.name](spark, args.input).write.parquet(args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="swipehouse", description=__doc__)
    parser.add_argument(
        "--hive",
        action="store_true",
        help="keep table definitions in the Hive metastore",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries and what each is for.")
    for name, (job, options, names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="NAME", help="one of: %(choices)s"
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipehouse").setLevel(logging.INFO)
    with scope():
        result = args.job(
            build_session(f"swipehouse {args.command}", hive=args.hive), args
        )
    if result is not None:
        print(json.dumps(result))
