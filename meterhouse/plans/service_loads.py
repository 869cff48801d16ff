"""Daily, date-range and resumed loads from the billing service into the store."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from meterhouse.dates import DateRange
from meterhouse.plans.window import MONTHS_BACK, compute_load_window
from meterhouse.sources.billing_service import (
    BillingService,
    FetchOutcome,
    MonthFetch,
    get_accepted_export_ids,
)
from meterhouse.star.refresh import Star
from meterhouse.warehouse.compaction import compact
from meterhouse.warehouse.stage import LandingZone
from meterhouse.warehouse.store import UsageStore

logger = logging.getLogger(__name__)

StopSignal = Callable[[DateRange], bool]


class LoadOutcome(StrEnum):
    """The outcome of loading one month. Only 'committed' modifies the store."""

    COMMITTED = "committed"
    NO_ROWS = "no_rows"
    FAILED = "failed"
    NOT_RUN = "not_run"


@dataclass(frozen=True)
class MonthLoad:
    """The load result for one calendar month, clipped to the load's date range."""

    days: DateRange
    outcome: LoadOutcome
    committed: int = 0


def is_complete(month_loads: list[MonthLoad]) -> bool:
    """Return whether every month of a load was either committed or had no rows."""
    return all(
        m.outcome in (LoadOutcome.COMMITTED, LoadOutcome.NO_ROWS) for m in month_loads
    )


def daily_load(
    service: BillingService,
    store_folder: str,
    star_folder: str,
    today: date,
    months_back: int = MONTHS_BACK,
    should_stop: StopSignal | None = None,
) -> list[MonthLoad]:
    """Run the daily job: reload recent days, compact the store and refresh the star schema.

    The stored tables are the job's only state, so it is safe to rerun after any failure. A run that
    ends early keeps its committed months and leaves the star schema unchanged.
    """
    spark = service.lines.sparkSession
    store = UsageStore(spark, store_folder)
    load_window = compute_load_window(today, store.latest_date(), months_back)
    month_loads = load_range(
        service, store_folder, load_window, daily_load_name(today), should_stop
    )
    if is_complete(month_loads):
        store.reload()
        _try_to_compact(store)
        Star(spark, star_folder).refresh_from(store)
    return month_loads


def daily_load_name(today: date) -> str:
    """Return the ``load_name`` for records written by the daily job on the given run date."""
    return f"daily {today}"


def load_range(
    service: BillingService,
    store_folder: str,
    days: DateRange,
    load_name: str | None = None,
    should_stop: StopSignal | None = None,
) -> list[MonthLoad]:
    """Reload a date range by restaging all its months and committing each one in order.

    A month with no charges keeps its existing data. The load stops at the first failed month, since
    committing later ones would hide the gap from the next run's load window. ``should_stop`` is
    called before each month so that a scheduler can stop the load between commits.
    """
    store = UsageStore(service.lines.sparkSession, store_folder)
    store.stage.reset()
    landing = LandingZone(store.stage)
    fetches = service.download(days, landing.add)
    fetches_before_failure = itertools.takewhile(
        lambda fetch: not fetch.failed, fetches
    )
    store.stage.extend(
        landing.accepting(get_accepted_export_ids(fetches_before_failure))
    )

    month_loads = []
    for fetch in fetches:
        if should_stop is not None and should_stop(fetch.days):
            logger.warning("asked to stop before %s", fetch.days)
            break
        month_loads.append(_commit_month(store, fetch, load_name or f"load {days}"))
        if fetch.failed:
            break
    return month_loads + [
        MonthLoad(fetch.days, LoadOutcome.NOT_RUN)
        for fetch in fetches[len(month_loads) :]
    ]


def resume_load(
    service: BillingService, store_folder: str, days: DateRange
) -> MonthLoad:
    """Resume a month's interrupted download, fetching only from the last staged day onwards.

    The full original range is committed, so days staged before the interruption are preserved. If
    there is no valid export for the remaining days, the store and the stage are left unchanged.
    """
    if len(days.months()) > 1:
        raise ValueError(f"a download covers one calendar month at most, not {days}")
    store = UsageStore(service.lines.sparkSession, store_folder)
    landing = LandingZone(store.stage)
    (fetch,) = service.download(
        DateRange(store.stage.resume_date(days), days.last), landing.add
    )
    if fetch.outcome is not FetchOutcome.OK:
        logger.error(
            "cannot resume %s: %s after %d attempts",
            days,
            fetch.outcome,
            fetch.attempts,
        )
        return MonthLoad(days, LoadOutcome.FAILED)
    store.stage.rewind(days, landing.accepting([fetch.export_id]))
    staged_count = store.stage.charges().count()
    if not staged_count:
        return MonthLoad(days, LoadOutcome.NO_ROWS)
    committed_count = store.commit([days], f"resumed {days}", expected=staged_count)
    return MonthLoad(days, LoadOutcome.COMMITTED, committed_count)


def _try_to_compact(store: UsageStore) -> None:
    """Run best-effort compaction, logging failures so they do not block the report refresh."""
    try:
        compact(store)
    except (OSError, Py4JJavaError, PySparkException):
        logger.exception("compaction failed; the store is unchanged")


def _commit_month(store: UsageStore, fetch: MonthFetch, load_name: str) -> MonthLoad:
    if fetch.failed:
        logger.error(
            "%s: %s after %d attempts", fetch.days, fetch.outcome, fetch.attempts
        )
        return MonthLoad(fetch.days, LoadOutcome.FAILED)
    if not fetch.charges:
        logger.info("%s: no charges", fetch.days)
        return MonthLoad(fetch.days, LoadOutcome.NO_ROWS)
    committed_count = store.commit([fetch.days], load_name, expected=fetch.charges)
    return MonthLoad(fetch.days, LoadOutcome.COMMITTED, committed_count)
