"""Persist the star schema and refresh it incrementally from the usage store.

The fact and bridge tables are partitioned by month. Dimensions are derived from *observations* (the
``sightings`` table): each name variant of a member with its last-seen date per month. A refresh
therefore reads and rewrites only the changed months, even if a change removed the latest
observation of a name or member.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.dates import ALL_TIME, DateRange, in_date_ranges
from meterhouse.functions.calendar import month_of
from meterhouse.functions.keys import meter_split
from meterhouse.operators.frames import join_on_record_id, union_all
from meterhouse.runtime.session import run_concurrently
from meterhouse.star.organisation import ORG_IDS, ORG_NAMES, last_seen, org_dimension
from meterhouse.star.tables import (
    METER_NAMES,
    date_dimension,
    location_dimension,
    meter_dimension,
    build_tag_bridge,
    tag_dimension,
    build_usage_fact,
)
from meterhouse.warehouse.dated_tables import repartition_by_month
from meterhouse.warehouse.store import RECORDS, TAGS, UsageStore
from meterhouse.warehouse.table_set import PART, Folders, TableSet, part_of

logger = logging.getLogger(__name__)

STAR_SCHEMAS = {
    "fact_usage": (
        "record_id string, resource_group_key string, meter_key string, usage_date date,"
        " usage_location string, instance_id string, product string, cost decimal(28,22),"
        " consumed_quantity decimal(28,16), unit_of_measure string"
    ),
    "bridge_tag": "record_id string, tag_key string, tag_name string, tag_value string",
    "dim_date": (
        "usage_date date, usage_year int, month_name string, quarter_name string,"
        " week_name string, year_quarter string, year_month string, year_week string,"
        " weekday_no int"
    ),
    "dim_location": "location_folded string, usage_location string",
    "dim_meter": (
        "category_folded string, subcategory_folded string, name_folded string, meter_key string,"
        " meter_category string, meter_subcategory string, meter_name string"
    ),
    "dim_org": (
        "department_id bigint, department_name string, account_id bigint, account_name string,"
        " subscription_guid string, subscription_name string, subscription_label string,"
        " resource_group string, resource_group_key string"
    ),
    "dim_tag": (
        "name_folded string, value_folded string, tag_key string, tag_name string, tag_value string"
    ),
}

FACT, BRIDGE = "fact_usage", "bridge_tag"

# Dimension name -> (source table, columns that define a member, builder function).
_DIMENSIONS = {
    "dim_date": (RECORDS, ("usage_day",), date_dimension),
    "dim_location": (RECORDS, ("usage_location",), location_dimension),
    "dim_meter": (RECORDS, METER_NAMES, meter_dimension),
    "dim_org": (RECORDS, (*ORG_IDS, *ORG_NAMES, "resource_group"), org_dimension),
    "dim_tag": (TAGS, ("tag_name", "tag_value"), tag_dimension),
}
# These share a scan because the calendar and vendor catalogue bound their cardinality. dim_org
# grows with the data, and padding its keys with their columns would increase task and shuffle size.
_SHARED_SCAN_DIMENSIONS = ("dim_date", "dim_location", "dim_meter")
# Persisted for the reporting model, but dropped by ``read``.
_HIDDEN_COLUMNS = {FACT: ("meter_split", "bigint"), BRIDGE: ("usage_date", "date")}
_OBSERVATIONS_TABLE = "sightings"
_OBSERVATIONS_SCHEMA = (
    "usage_date date, usage_location string, meter_category string, meter_subcategory string,"
    " meter_name string, department_id bigint, account_id bigint, subscription_guid string,"
    " department_name string, account_name string, subscription_name string,"
    " resource_group string, tag_name string, tag_value string"
)
_SOURCE_MONTHS_KEY = "stored_months"


class Star(TableSet):
    """The seven reporting tables, stored in one folder. New versions are published atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        full_schemas = {
            table: f"{STAR_SCHEMAS[table]}, {column} {sql_type}"
            for table, (column, sql_type) in _HIDDEN_COLUMNS.items()
        }
        super().__init__(
            spark,
            folder,
            {**STAR_SCHEMAS, **full_schemas, _OBSERVATIONS_TABLE: _OBSERVATIONS_SCHEMA},
        )

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table without its hidden columns, matching ``STAR_SCHEMAS``."""
        df = super().read(table, folders)
        return df.drop(_HIDDEN_COLUMNS[table][0]) if table in _HIDDEN_COLUMNS else df

    def read_days(self, table: str, date_range: DateRange = ALL_TIME) -> DataFrame:
        """Read a date range from the fact or bridge table, including hidden columns.

        Monthly partitions outside the range are pruned.
        """
        folders = [
            f for f in self.folders(table) if date_range.overlaps(_month(part_of(f)))
        ]
        return super().read(table, folders).where(date_range.holds())

    def refresh(self, records: DataFrame, tags: DataFrame) -> None:
        """Run a full refresh from a complete history passed as DataFrames instead of a store."""
        dated_tags = join_on_record_id(
            tags.drop("usage_date"), records.select("record_id", "usage_date")
        )
        self._rebuild(
            records, dated_tags, kept_months=(), derived_from={}, is_by_month=False
        )

    def refresh_from(self, store: UsageStore, *, reuse: bool = True) -> None:
        """Refresh incrementally, skipping unchanged months. The result matches a full refresh.

        Store folders are immutable, so a month with the same folders has the same rows.
        """
        records = store.months(RECORDS)
        tags = store.months(TAGS)
        current = {
            str(m): records.get(m, []) + tags.get(m, []) for m in {*records, *tags}
        }
        previous = self.version.notes.get(_SOURCE_MONTHS_KEY, {}) if reuse else {}
        unchanged = {
            month
            for month, folders in current.items()
            if previous.get(month) == folders
        }
        changed = [_month(month) for month in current.keys() - unchanged]
        self._rebuild(
            store.read_days(RECORDS, *changed),
            store.read_days(TAGS, *changed),
            unchanged,
            current,
        )

    def _rebuild(
        self,
        records: DataFrame,
        tags: DataFrame,
        kept_months: Collection[str],
        derived_from: Folders,
        is_by_month: bool = True,
    ) -> None:
        """Publish a new version from the given rows plus the existing data for ``kept_months``."""

        def write_by_month(table: str, df: DataFrame) -> list[str]:
            df = df if is_by_month else repartition_by_month(df)
            return self.write(table, df.withColumn(PART, month_of("usage_date")))

        def write_fact() -> Folders:
            split_column = meter_split(*METER_NAMES[:2]).alias("meter_split")
            return {FACT: write_by_month(FACT, build_usage_fact(records, split_column))}

        def write_record_dims() -> Folders:
            return self._dimensions(RECORDS, records, kept_months)

        def write_tag_tables() -> Folders:
            bridge_folders = write_by_month(
                BRIDGE, build_tag_bridge(tags, F.col("usage_date"))
            )
            visible_tags_df = TableSet.read(self, BRIDGE, bridge_folders)
            return {
                BRIDGE: bridge_folders,
                **self._dimensions(TAGS, visible_tags_df, kept_months),
            }

        folders = {
            table: [
                folder
                for folder in self.folders(table)
                if part_of(folder) in kept_months
            ]
            for table in self.schemas
        }
        for result in run_concurrently(
            self.spark, lambda f: f(), [write_fact, write_record_dims, write_tag_tables]
        ):
            for table, new_folders in result.items():
                folders[table] += new_folders
        self.publish(folders, {_SOURCE_MONTHS_KEY: derived_from})
        logger.info("refreshed the star in %s", self.folder)

    def _dimensions(
        self, source: str, df: DataFrame, kept_months: Collection[str]
    ) -> Folders:
        """Write a source table's observations, then build and write its dimensions from them."""
        tables = [
            table
            for table, (dim_source, *_) in _DIMENSIONS.items()
            if dim_source == source
        ]

        def read_observations(table: str, folders: Sequence[str]) -> DataFrame:
            return self.read(
                _OBSERVATIONS_TABLE, [f for f in folders if part_of(f) == table]
            )

        def read_unchanged(table: str) -> DataFrame:
            existing_df = read_observations(table, self.folders(_OBSERVATIONS_TABLE))
            return existing_df.where(
                in_date_ranges(map(_month, kept_months))
            ).withColumn(PART, F.lit(table))

        observation_folders = self.write(
            _OBSERVATIONS_TABLE,
            union_all(
                [
                    *map(read_unchanged, tables),
                    *_scan_dimension_observations(df, tables),
                ]
            ),
        )
        dim_folders = run_concurrently(
            self.spark,
            lambda t: self.write(
                t, _DIMENSIONS[t][2](read_observations(t, observation_folders))
            ),
            tables,
        )
        return {
            _OBSERVATIONS_TABLE: observation_folders,
            **dict(zip(tables, dim_folders, strict=True)),
        }


def _scan_dimension_observations(
    df: DataFrame, tables: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one DataFrame of observations per scan, with the dimension name in ``part``."""
    usage_date = F.col("usage_date")
    df = df.withColumns(
        {"usage_month": month_of("usage_date"), "usage_day": usage_date}
    )
    shared_dims = {}
    for table in tables:
        columns = _DIMENSIONS[table][1]
        if table in _SHARED_SCAN_DIMENSIONS:
            shared_dims[table] = columns
        else:
            yield last_seen(df, "usage_month", *columns).withColumn(PART, F.lit(table))
    if shared_dims:
        grouping_sets = [("usage_month", *columns) for columns in shared_dims.values()]
        grouping_columns = (
            column for columns in shared_dims.values() for column in columns
        )
        labels = (
            F.when(F.grouping(columns[0]) == 0, table)
            for table, columns in shared_dims.items()
        )
        yield df.groupingSets(grouping_sets, "usage_month", *grouping_columns).agg(
            F.max(usage_date).alias("usage_date"), F.coalesce(*labels).alias(PART)
        )


def _month(first_day: str) -> DateRange:
    return DateRange.month_of(date.fromisoformat(first_day))
