"""Fetch typed charges for a date range from the billing service.

One request is made per calendar month and retried on failure. This module reads the recorded
responses: a table of attempts with their HTTP status, and the lines of their CSV files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from http import HTTPStatus
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.dates import DateRange, month_start
from meterhouse.operators.frames import union_all
from meterhouse.runtime.scratch import scratch_table
from meterhouse.sources.export_lines import parse_lines


class FetchOutcome(StrEnum):
    """Final outcome of fetching one month."""

    OK = "ok"
    NOT_FOUND = "not_found"
    REFUSED = "refused"
    EXHAUSTED = "exhausted"


# Non-retryable HTTP statuses.
_FINAL_STATUSES = {
    HTTPStatus.NOT_FOUND: FetchOutcome.NOT_FOUND,
    HTTPStatus.BAD_REQUEST: FetchOutcome.REFUSED,
    HTTPStatus.UNAUTHORIZED: FetchOutcome.REFUSED,
}


class ServiceResponse(NamedTuple):
    """The response to one attempt; ``status`` is None if no response was received."""

    attempt: int
    status: int | None
    export_id: int | None = None


class ParseCounts(NamedTuple):
    """Counts of valid charges and bad lines parsed from a source."""

    charges: int = 0
    bad_lines: int = 0


@dataclass(frozen=True)
class MonthFetch:
    """The result of fetching one month. Only an 'ok' result has an export and charges."""

    days: DateRange
    outcome: FetchOutcome
    attempts: int
    export_id: int | None = None
    charges: int = 0

    @property
    def failed(self) -> bool:
        """Whether the month may have charges that could not be retrieved."""
        return self.outcome in (FetchOutcome.REFUSED, FetchOutcome.EXHAUSTED)


@dataclass(frozen=True)
class RetryPolicy:
    """Selects which attempt to accept. An export is valid if it has status 200 and no bad lines.

    Not-found and refused requests are not retried. A month fails if it exhausts its attempts.
    """

    max_attempts: int = 3

    def attempts(
        self, responses: Mapping[int, ServiceResponse]
    ) -> Iterator[ServiceResponse]:
        """Yield responses in order, through the first non-retryable status or ``max_attempts``.

        An unrecorded attempt is treated as not found.
        """
        for attempt in range(1, self.max_attempts + 1):
            response = responses.get(
                attempt, ServiceResponse(attempt, HTTPStatus.NOT_FOUND)
            )
            yield response
            if response.status in _FINAL_STATUSES:
                return

    def settle(
        self,
        date_range: DateRange,
        responses: list[ServiceResponse],
        parse_counts: Mapping[int, ParseCounts],
    ) -> MonthFetch:
        """Determine a month's outcome from its ``attempts`` and their exports' parse counts."""
        for attempt, status, export_id in responses:
            counts = parse_counts.get(export_id, ParseCounts())
            if status == HTTPStatus.OK and not counts.bad_lines:
                return MonthFetch(
                    date_range, FetchOutcome.OK, attempt, export_id, counts.charges
                )
        outcome = _FINAL_STATUSES.get(responses[-1].status, FetchOutcome.EXHAUSTED)
        return MonthFetch(date_range, outcome, len(responses))


class FetchResult(NamedTuple):
    """Per-month fetch results and the cleansed charges of the 'ok' months."""

    months: list[MonthFetch]
    charges: DataFrame


@dataclass(frozen=True)
class BillingService:
    """A billing source backed by the service's recorded ``exports`` and their ``lines``."""

    exports: DataFrame
    lines: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def fetch(self, date_range: DateRange) -> FetchResult:
        """Fetch charges for a date range, validating each month independently."""
        staged_dfs: list[DataFrame] = []

        def stage_and_count(parsed: DataFrame) -> dict[int, ParseCounts]:
            staged_dfs.append(scratch_table(parsed.drop("line_text")))
            return count_lines_by_source(staged_dfs[-1])

        months = self.download(date_range, stage_and_count)
        charges = union_all(
            staged_dfs or [parse_exports({}, self.lines).drop("line_text")]
        )
        return FetchResult(
            months,
            charges.where(F.col("source_id").isin(get_accepted_export_ids(months))),
        )

    def download(
        self,
        date_range: DateRange,
        stage_and_count: Callable[[DataFrame], Mapping[int, ParseCounts]],
    ) -> list[MonthFetch]:
        """Determine each month's outcome, parsing its exports only until one is valid.

        Each pass parses the next export of every pending month. ``stage_and_count`` receives the
        charges and bad lines, with the export ID as ``source_id``, and must store them and return
        their counts.
        """
        recorded_responses = self._recorded_answers(date_range)
        responses_by_month = {
            month: list(
                self.policy.attempts(recorded_responses[month_start(month.first)])
            )
            for month in date_range.months()
        }
        parse_counts: dict[int, ParseCounts] = {}
        while pending := dict(
            _next_exports_to_validate(responses_by_month, parse_counts)
        ):
            parse_counts |= {
                **dict.fromkeys(pending, ParseCounts()),
                **stage_and_count(parse_exports(pending, self.lines)),
            }
        return [
            self.policy.settle(month, responses, parse_counts)
            for month, responses in responses_by_month.items()
        ]

    def _recorded_answers(
        self, date_range: DateRange
    ) -> dict[date, dict[int, ServiceResponse]]:
        """Collect the recorded responses by month and attempt (only a few rows per month)."""
        months = DateRange(month_start(date_range.first), date_range.last)
        responses_by_month = defaultdict(dict)
        for row in self.exports.where(months.holds("billing_month")).collect():
            response = ServiceResponse(row.attempt, row.http_status, row.export_id)
            responses_by_month[row.billing_month][row.attempt] = response
        return responses_by_month


def parse_exports(
    export_ranges: Mapping[int, DateRange],
    lines: DataFrame,
    header_lines: DataFrame | None = None,
) -> DataFrame:
    """Parse the given exports, keeping all bad lines and the charges in each requested range."""
    parsed = parse_lines(
        lines.where(F.col("export_id").isin(list(export_ranges))), header_lines
    )
    filtered = parsed.where(
        F.isnotnull("reason") | _is_in_requested_range(export_ranges)
    )
    return filtered.withColumnRenamed("export_id", "source_id")


def count_lines_by_source(parsed: DataFrame) -> dict[int, ParseCounts]:
    """Count the valid charges and bad lines for each ``source_id`` present in the input."""
    counts = parsed.groupBy("source_id").agg(F.count("*"), F.count("reason"))
    return {
        source_id: ParseCounts(total - bad, bad)
        for source_id, total, bad in counts.collect()
    }


def get_accepted_export_ids(months: Iterable[MonthFetch]) -> list[int]:
    """Return the export IDs of the successfully fetched months."""
    return [month.export_id for month in months if month.outcome is FetchOutcome.OK]


def _next_exports_to_validate(
    responses_by_month: Mapping[DateRange, list[ServiceResponse]],
    parse_counts: Mapping[int, ParseCounts],
) -> Iterator[tuple[int, DateRange]]:
    """Yield the next unparsed export of each month that has no valid export yet."""
    for month, responses in responses_by_month.items():
        export_ids = (
            response.export_id
            for response in responses
            if response.status == HTTPStatus.OK
        )
        candidate_id = next(
            (e for e in export_ids if not parse_counts.get(e, ParseCounts()).bad_lines),
            None,
        )
        if candidate_id is not None and candidate_id not in parse_counts:
            yield candidate_id, month


def _is_in_requested_range(export_ranges: Mapping[int, DateRange]) -> Column:
    condition = F.lit(False)
    for export_id, date_range in export_ranges.items():
        condition |= (F.col("export_id") == export_id) & date_range.holds()
    return condition
