"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from meterhouse.catalog import discover_queries
from meterhouse.dates import ALL_TIME, DateRange
from meterhouse.operators.tagging import Tag
from meterhouse.plans import feed_loads, file_loads, service_loads
from meterhouse.plans.window import MONTHS_BACK
from meterhouse.reports import star_reports
from meterhouse.reports.attributes import HIERARCHIES
from meterhouse.reports.extract import write_extract
from meterhouse.reports.model import MEASURES
from meterhouse.reports.star_reports import Selection
from meterhouse.reports.statements import build_product_statement, write_statement
from meterhouse.runtime.session import build_session
from meterhouse.sources.billing_service import BillingService
from meterhouse.sources.tables import BillingTables
from meterhouse.star.audit import StarAudit
from meterhouse.star.refresh import Star
from meterhouse.streaming.export_watcher import ExportWatcher
from meterhouse.warehouse import compaction
from meterhouse.warehouse.stage import from_tag_arrays
from meterhouse.warehouse.store import UsageStore
from meterhouse.warehouse.table_set import TableSet

Tables = TypeVar("Tables", bound=TableSet)

_MAX_DISPLAY_ROWS = 50


class JobFailedError(Exception):
    """Raised when a job fails or only partially completes."""


def import_history(spark: SparkSession, data: str, store: str) -> None:
    """Fill an empty store with the records and tags of a data folder."""
    tables = BillingTables(spark, data)
    UsageStore(spark, store).import_history(tables.records, tables.tags)


def daily_load(
    spark: SparkSession,
    data: str,
    store: str,
    star: str,
    today: date | None = None,
    months_back: int = MONTHS_BACK,
) -> None:
    """Reload the recent days from the billing service, compact the store and refresh the star."""
    today = today or datetime.now(UTC).date()
    _check_load_complete(
        service_loads.daily_load(
            _create_billing_service(spark, data), store, star, today, months_back
        )
    )


def backfill(spark: SparkSession, data: str, store: str, days: DateRange) -> None:
    """Reload a date range from the billing service, month by month."""
    _check_load_complete(
        service_loads.load_range(_create_billing_service(spark, data), store, days)
    )


def resume(spark: SparkSession, data: str, store: str, days: DateRange) -> None:
    """Finish a partly staged month: fetch from its last staged day on, and commit all of it."""
    _check_load_complete(
        [service_loads.resume_load(_create_billing_service(spark, data), store, days)]
    )


def stage_files(
    spark: SparkSession,
    files: str,
    store: str,
    days: DateRange,
    output: str | None = None,
) -> None:
    """Replace the stage with the charges of a folder of CSV files, and report the refused ones."""
    rejected_df = file_loads.stage_files(UsageStore(spark, store).stage, files, days)
    if rejected_count := file_loads.log_rejected_files(rejected_df):
        _show_or_write(rejected_df, output)
        raise JobFailedError(
            f"{rejected_count} files were refused; the others are staged"
        )


def stage_table(spark: SparkSession, data: str, store: str) -> None:
    """Replace the stage with the usage_stage table of a data folder."""
    stage = UsageStore(spark, store).stage
    stage.reset()
    stage.add(from_tag_arrays(BillingTables(spark, data).stage))


def commit(spark: SparkSession, store: str, days: DateRange) -> None:
    """Replace a date range of the store with what is staged for it."""
    target = UsageStore(spark, store)
    if target.stage.charges().where(days.holds()).isEmpty():
        raise JobFailedError(
            f"nothing is staged for {days}; to empty those days, purge them"
        )
    print(f"committed {target.commit([days], f'commit {days}')} records")


def apply_batches(spark: SparkSession, data: str, store: str, quarantine: str) -> None:
    """Apply the feed batches of a data folder to the store."""
    tables = BillingTables(spark, data)
    target = UsageStore(spark, store)
    committed_count = feed_loads.apply_batches(
        target, tables.feed, tables.batches, quarantine
    )
    print(f"committed {committed_count} records")


def watch_exports(
    spark: SparkSession, data: str, files: str, store: str, every: str | None = None
) -> None:
    """Restate the store from the CSV exports that land in a folder."""
    watcher = ExportWatcher(spark, lambda: BillingTables(spark, data).exports, store)
    watcher.start(files, every).awaitTermination()


def purge(spark: SparkSession, store: str, days: DateRange) -> None:
    """Take a date range of records, and their tags, out of the store."""
    _require_existing_tables(UsageStore(spark, store)).purge(days)


def compact(spark: SparkSession, store: str) -> None:
    """Merge the small files of the store's fragmented months."""
    target = _require_existing_tables(UsageStore(spark, store))
    _show_or_write(
        compaction.compaction_report(target, compaction.compact(target)), None
    )


def refresh_star(spark: SparkSession, store: str, star: str) -> None:
    """Rebuild the star from the store, and audit its keys."""
    source = _require_existing_tables(UsageStore(spark, store))
    target = Star(spark, star)
    target.refresh_from(source, reuse=False)
    StarAudit(target).report(target.path("audit"))


def grant_access(spark: SparkSession, store: str, star: str) -> None:
    """Let the current owners and administrators of each subscription see it in the star."""
    star_reports.load_star_access(spark, star).grant_from(
        _require_existing_tables(UsageStore(spark, store)).records()
    )


def retired(
    spark: SparkSession, store: str, star: str | None = None, age_hours: float = 0
) -> None:
    """List the folders that have been out of use for some time, for their owner to remove."""
    usage_store = _require_existing_tables(UsageStore(spark, store))
    for tables in [
        usage_store,
        usage_store.stage,
        *([_require_existing_tables(Star(spark, star))] if star else []),
    ]:
        for path in tables.retired_folders(timedelta(hours=age_hours)):
            print(path)


def report(
    spark: SparkSession,
    star: str,
    selection: Selection,
    by: Sequence[str] = (),
    rollup: str | None = None,
    measures: Sequence[str] = MEASURES,
    output: str | None = None,
) -> None:
    """Report the measures from the star, by attributes or down a hierarchy."""
    _require_existing_tables(Star(spark, star))
    _show_or_write(
        star_reports.report(spark, star, selection, by, rollup, measures), output
    )


def drill_through(
    spark: SparkSession,
    star: str,
    selection: Selection,
    output: str,
    measure: str = "cost",
) -> None:
    """Write the rows behind the selected cells of a measure as CSV."""
    _require_existing_tables(Star(spark, star))
    star_reports.export_drill_through(spark, star, selection, measure, output)


def statement(
    spark: SparkSession, star: str, selection: Selection, output: str
) -> None:
    """Write the monthly statement per subscription and product as CSV."""
    _require_existing_tables(Star(spark, star))
    write_statement(build_product_statement(selection.on_star(spark, star)), output)


def extract(spark: SparkSession, star: str, selection: Selection, output: str) -> None:
    """Write the selected records with all their attributes as Parquet, divided by month."""
    _require_existing_tables(Star(spark, star))
    write_extract(selection.on_star(spark, star), output)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run one of the ready-made queries on a data folder."""
    _show_or_write(discover_queries()[name](spark, data), output)


COMMANDS = (
    import_history,
    daily_load,
    backfill,
    resume,
    stage_files,
    stage_table,
    commit,
    apply_batches,
    watch_exports,
    purge,
    compact,
    refresh_star,
    grant_access,
    retired,
    report,
    drill_through,
    statement,
    extract,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job did not complete."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("meterhouse")
    logger.setLevel(logging.INFO)
    command = options.pop("command")
    if "selection" in inspect.signature(command).parameters:
        filters = {
            name: options.pop(name)
            for name in _get_option_parameters(_selection)
            if name in options
        }
        options["selection"] = _selection(**filters)
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except JobFailedError as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry and one option per parameter."""
    options = {
        "data": {"help": "folder of the billing tables"},
        "store": {"help": "folder of the store"},
        "star": {"help": "folder of the star"},
        "files": {"help": "folder of CSV export files"},
        "quarantine": {"help": "folder for the charges that cannot be stored"},
        "output": {
            "help": "new folder for the result; without it, some rows are shown"
        },
        "days": {
            "type": DateRange.parse,
            "help": "inclusive range like 2024-02-01..2024-02-29",
        },
        "today": {
            "type": date.fromisoformat,
            "help": "day of the run; by default today in UTC",
        },
        "months_back": {"type": int, "help": "how far back an empty store starts"},
        "every": {
            "help": "interval like '10 minutes'; without it, stop when all is done"
        },
        "by": {"nargs": "+", "metavar": "ATTRIBUTE"},
        "rollup": {"choices": HIERARCHIES},
        "tag": {"nargs": "+", "type": _tag, "metavar": "NAME[=VALUE]"},
        "keep": {"nargs": "+", "type": _attribute_value, "metavar": "ATTRIBUTE=VALUE"},
        "drop": {"nargs": "+", "type": _attribute_value, "metavar": "ATTRIBUTE=VALUE"},
        "viewer": {
            "help": "show only the subscriptions that grant-access gave to this viewer"
        },
        "measures": {"nargs": "+", "choices": MEASURES},
        "measure": {"choices": MEASURES},
        "age_hours": {
            "type": float,
            "help": "how long a folder must have been out of use",
        },
        "name": {"choices": discover_queries()},
    }
    parser = argparse.ArgumentParser(
        prog="meterhouse", description="A cloud cost warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in _get_option_parameters(command).values():
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **options[parameter.name],
            )
    return parser


def _get_option_parameters(command: Callable) -> dict[str, inspect.Parameter]:
    """Return the parameters exposed as CLI options, expanding ``selection`` into its filters."""
    parameters = dict(inspect.signature(command).parameters)
    parameters.pop("spark", None)
    return (
        parameters | _get_option_parameters(_selection)
        if parameters.pop("selection", None)
        else parameters
    )


def _selection(
    days: DateRange = ALL_TIME,
    keep: Sequence[tuple[str, str]] = (),
    drop: Sequence[tuple[str, str]] = (),
    tag: Sequence[Tag] = (),
    viewer: str | None = None,
) -> Selection:
    include_filters, exclude_filters = (
        {
            name: [value for attribute, value in pairs if attribute == name]
            for name, _ in pairs
        }
        for pairs in (keep, drop)
    )
    return Selection(days, include_filters, exclude_filters, tag, viewer)


def _attribute_value(text: str) -> tuple[str, str]:
    attribute, value = text.split("=", 1)
    return attribute, value


def _require_existing_tables(tables: Tables) -> Tables:
    """Fail if the tables were never written, so a mistyped path is not read as empty tables."""
    if tables.version.number == 0:
        raise JobFailedError(f"nothing has been written to {tables.folder}")
    return tables


def _tag(text: str) -> Tag:
    return Tag(*text.split("=", 1))


def _create_billing_service(spark: SparkSession, data: str) -> BillingService:
    tables = BillingTables(spark, data)
    return BillingService(tables.exports, tables.export_lines)


def _check_load_complete(month_loads: list[service_loads.MonthLoad]) -> None:
    for load in month_loads:
        print(f"{load.days} {load.outcome} {load.committed}")
    if not service_loads.is_complete(month_loads):
        raise JobFailedError(
            "the load ended early; the months committed so far are kept"
        )


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        df.write.parquet(output)
