"""Turn flattened financial audit files into VAT tables, returns and audit findings."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from vatloom.catalog import QUERIES
from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.jobs.backfill import YearlyVatTable
from vatloom.jobs.compaction import LedgerHistory
from vatloom.jobs.export import export_vat_table
from vatloom.jobs.incremental import StoredLedger, StoredVatTable
from vatloom.jobs.intake import ingest_audit_file
from vatloom.jobs.layout import Layout
from vatloom.jobs.many_companies import export_companies
from vatloom.jobs.validation import validate_ledger
from vatloom.landing.csv_to_parquet import convert_csv_folder
from vatloom.landing.folder import list_folder
from vatloom.landing.json_to_csv import convert_json_folder
from vatloom.models.suggestions import DEFAULT_LEARN_BEFORE
from vatloom.plans.vat_table import read_master_data
from vatloom.plans.views import create_views
from vatloom.reports.filing import file_returns
from vatloom.reports.party_ledgers import DEFAULT_REPORTING_DATE
from vatloom.session import build_session
from vatloom.sources.publish import publish_csv, publish_parquet
from vatloom.sources.schemas import DELIVERIES, LINES
from vatloom.sources.tables import (
    InputError,
    validate_folder,
    read_deliveries,
    read_lines,
    read_vat_rules,
)
from vatloom.streaming.base import read_parquet_stream
from vatloom.streaming.json_files import StreamingJsonConverter, stream_json_file_paths
from vatloom.streaming.ledger import ControlTotals, DistinctLines, LatestTransactions
from vatloom.streaming.vat import LiveVatTable, MonthlyVatReturn

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50
_STREAMS = (
    "control_totals",
    "distinct_lines",
    "latest_transactions",
    "vat_return",
    "vat_table",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 on an input error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vatloom").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def _export(spark: SparkSession, options: Namespace) -> None:
    """Validate one company's audit file and publish its VAT table as Parquet and CSV."""
    dates = options.work_date, options.upload_date
    layout = Layout.under(options.root)
    export = export_vat_table(
        spark, layout, options.folder_name, *dates, options.accounts
    )
    log.info("published %s and %s", export.parquet_path, export.csv_path)
    if options.repeated_keys:
        _output_table(export.duplicate_keys, options.repeated_keys)


def _export_many(spark: SparkSession, options: Namespace) -> None:
    """Publish the VAT tables of multiple companies in one run."""
    dates = options.work_date, options.upload_date
    layout = Layout.under(options.root)
    exports = export_companies(
        spark, layout, options.folder_names, *dates, options.accounts
    )
    for path in exports.published.values():
        log.info("published %s", path)
    if exports.failed:
        raise InputError(f"not exported: {', '.join(exports.failed)}")


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the missing or incomplete financial year partitions of a VAT table."""
    years = YearlyVatTable(spark, options.target).backfill(
        read_lines(spark, validate_folder(spark, options.data)),
        read_master_data(spark, options.data),
        options.max_years,
        options.accounts,
    )
    log.info("years published: %s", ", ".join(years) or "none")


def _update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a stored ledger or VAT table with new deliveries."""
    validate_folder(spark, options.data)
    if options.table == "ledger":
        table = StoredLedger(spark, options.target)
    else:
        master_data = read_master_data(spark, options.data)
        table = StoredVatTable(spark, options.target, master_data, options.accounts)
    table.initialize(read_lines(spark, options.data))
    deliveries = read_deliveries(spark, options.data)
    if options.work_date:
        applied_dates = table.apply_delivery(deliveries, options.work_date)
    else:
        applied_dates = table.catch_up(deliveries)
    log.info("deliveries applied: %s", ", ".join(map(str, applied_dates)) or "none")
    if options.compact:
        table.compact()


def _intake(spark: SparkSession, options: Namespace) -> None:
    """Ingest an audit file with schema drift: name variants, narrower types or extra columns."""
    _output_table(ingest_audit_file(spark, options.data, options.target), options.out)


def _file_returns(spark: SparkSession, options: Namespace) -> None:
    """Publish each quarter's VAT return by box, and the unmatched lines for review."""
    lines = read_lines(spark, validate_folder(spark, options.data))
    rules = read_vat_rules(spark, options.data)
    filing = file_returns(lines, rules, options.target, options.accounts)
    log.info("lines to review: %d", filing.review.count())


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Append a ledger and its deliveries to a versioned history table."""
    lines = read_lines(spark, validate_folder(spark, options.data))
    LedgerHistory(spark, options.target).catch_up(
        lines, read_deliveries(spark, options.data)
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a history table, dropping versions superseded as of the cutoff date."""
    LedgerHistory(spark, options.target).compact(options.cutoff)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL on the views cus, vatc, gl, head, main, xg, xa, xv and vat_table."""
    create_views(spark, validate_folder(spark, options.data), options.accounts)
    _output_table(spark.sql(options.statement), options.out)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Validate ledger lines and split them into accepted and quarantined lines."""
    quarantine = validate_ledger(spark, options.lines, options.target).quarantine
    quarantine.groupBy("reasons").count().show(_MAX_DISPLAY_ROWS, truncate=False)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, an audit check or a VAT table step against a data folder."""
    query = QUERIES[options.name]
    supported_params = signature(query).parameters.keys() & {
        "accounts",
        "reporting_date",
        "learn_before",
    }
    kwargs = {name: getattr(options, name) for name in supported_params}
    _output_table(
        query(spark, validate_folder(spark, options.data), **kwargs), options.out
    )


def _list(spark: SparkSession, options: Namespace) -> None:
    """List a folder's entries, sorted case-insensitively."""
    _output_table(list_folder(spark, options.folder).orderBy("entry_no"), options.out)


def _convert_csv(spark: SparkSession, options: Namespace) -> None:
    """Convert semicolon-delimited CSV files to Parquet tables in the same folder."""
    outputs = convert_csv_folder(spark, options.folder).outputs
    log.info("files converted: %d", sum(map(len, outputs.values())))


def _convert_json(spark: SparkSession, options: Namespace) -> None:
    """Convert JSON files to CSV in the same folder."""
    conversion_log = convert_json_folder(spark, options.folder).log
    _output_table(
        conversion_log.orderBy(["status", "filepath"], ascending=[False, True]),
        options.out,
    )


def _watch_json(spark: SparkSession, options: Namespace) -> None:
    """Convert the JSON files that have landed in a folder since the last run."""
    converter = StreamingJsonConverter(spark, options.target, options.folder)
    converter.start(
        stream_json_file_paths(spark, options.folder), options.every
    ).awaitTermination()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table by streaming Parquet files from an inbox folder."""
    schema = LINES.schema
    match options.table:
        case "control_totals":
            table = ControlTotals(spark, options.target)
        case "distinct_lines":
            table = DistinctLines(spark, options.target)
        case "latest_transactions":
            table = LatestTransactions(spark, options.target)
            schema = DELIVERIES.schema
        case "vat_return":
            table = MonthlyVatReturn(spark, options.target, options.accounts)
        case "vat_table" if options.master_data:
            master_data = read_master_data(
                spark, validate_folder(spark, options.master_data)
            )
            table = LiveVatTable(spark, options.target, master_data, options.accounts)
        case _:
            raise InputError("the VAT table needs --master-data")
    table.start(
        read_parquet_stream(spark, options.inbox, schema), options.every
    ).awaitTermination()
    if options.out:
        _output_table(table.read(), options.out)


def _output_table(df: DataFrame, output_path: str | None) -> None:
    if not output_path:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)
        return
    folder, separator, name = output_path.rstrip("/").rpartition("/")
    publish = publish_csv if name.endswith(".csv") else publish_parquet
    log.info("published %s", publish(df, folder + separator or ".", name))


def _parse_trade_accounts(listed: str) -> Accounts:
    return Accounts(trade=tuple(int(account) for account in listed.split(",")))


_ARGUMENTS = {
    "root": {"help": "folder that holds the silver_<name> and gold_<name> areas"},
    "folder_name": {"help": "the company's folder name"},
    "folder_names": {"nargs": "+", "help": "the companies' folder names"},
    "work_date": {"type": date.fromisoformat, "help": "date of the audit file to read"},
    "data": {"help": "data folder with one <table>.parquet per table"},
    "lines": {"help": "Parquet file or folder of ledger lines"},
    "folder": {"help": "landing folder"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "target": {"help": "folder of the table to keep"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "earliest date for which the ledger is kept",
    },
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "--upload-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "date in the output's folder and name, by default today",
    },
    "--work-date": {
        "type": date.fromisoformat,
        "help": "apply only this date's delivery",
    },
    "--trade-accounts": {
        "dest": "accounts",
        "type": _parse_trade_accounts,
        "default": DEFAULT_ACCOUNTS,
        "help": "debtor and creditor accounts, separated by commas",
    },
    "--reporting-date": {
        "type": date.fromisoformat,
        "default": DEFAULT_REPORTING_DATE,
        "help": "for open items and bad debts: the day to report on (default: %(default)s)",
    },
    "--learn-before": {
        "type": date.fromisoformat,
        "default": DEFAULT_LEARN_BEFORE,
        "help": "for suggestions: learn from lines posted before this day (default: %(default)s)",
    },
    "--repeated-keys": {
        "help": "also publish the record keys that occur more than once, here"
    },
    "--max-years": {"type": int, "help": "stop after this many years"},
    "--compact": {
        "action": "store_true",
        "help": "fold all versions into one copy afterwards",
    },
    "--master-data": {"help": "data folder with the parties, VAT codes and header"},
    "--every": {"help": "keep running, with a batch every interval such as '1 minute'"},
    "--out": {
        "help": "publish the result here, as CSV if the name ends in .csv, else as Parquet"
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vatloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        arguments: str,
        tables: Sequence[str] = (),
        epilog: str = "",
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if tables:
            subparser.add_argument("table", choices=tables)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command(
        "export",
        _export,
        "root folder_name work_date --upload-date --trade-accounts --repeated-keys",
    )
    add_command(
        "export-many",
        _export_many,
        "root folder_names work_date --upload-date --trade-accounts",
    )
    add_command("backfill", _backfill, "data target --max-years --trade-accounts")
    add_command(
        "update",
        _update,
        "data target --work-date --compact --trade-accounts",
        tables=("ledger", "vat_table"),
    )
    add_command("intake", _intake, "data target --out")
    add_command("file-returns", _file_returns, "data target --trade-accounts")
    add_command("archive", _archive, "data target")
    add_command("compact", _compact, "target cutoff")
    add_command("sql", _sql, "data statement --out --trade-accounts")
    add_command("validate", _validate, "lines target")
    query_help = "".join(
        f"\n  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    add_command(
        "query",
        _query,
        "name data --out --trade-accounts --reporting-date --learn-before",
        epilog=f"queries:{query_help}",
    )
    add_command("list", _list, "folder --out")
    add_command("convert-csv", _convert_csv, "folder")
    add_command("convert-json", _convert_json, "folder --out")
    add_command("watch-json", _watch_json, "folder target --every")
    add_command(
        "stream",
        _stream,
        "inbox target --master-data --every --out --trade-accounts",
        tables=_STREAMS,
    )
    return parser
