"""Data quality checks for a persisted star schema: key uniqueness and referential integrity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.money import coalesce_zero
from meterhouse.functions.text import fold
from meterhouse.operators.frames import join_on_record_id, union_all
from meterhouse.operators.lookup import Lookup
from meterhouse.runtime.scratch import checkpoint
from meterhouse.runtime.session import create_local_dataframe
from meterhouse.star.refresh import STAR_SCHEMAS, Star
from meterhouse.warehouse.table_set import TableSet

logger = logging.getLogger(__name__)

FINDINGS_TABLE = "star_findings"
FINDINGS_SCHEMAS = {
    FINDINGS_TABLE: "table_name string, key string, finding string, members bigint, referrers bigint"
}

_FACT_DIMENSIONS = {
    "dim_date": "usage_date",
    "dim_location": "location_folded",
    "dim_meter": "meter_key",
    "dim_org": "resource_group_key",
}
_BRIDGE_DIMENSIONS = {"dim_tag": "tag_key"}


class StarAudit:
    """Counts dimension rows (``members``) and referencing rows (``referrers``) per dimension key.

    Both sides are pre-aggregated by key, so the counts need no join or shuffle of raw fact rows.
    """

    def __init__(self, star: Star) -> None:
        self._star = star
        fact_df = star.read("fact_usage").withColumn(
            "location_folded", fold("usage_location")
        )
        key_dfs = [
            _unpivot_dimension_keys(
                fact_df, _FACT_DIMENSIONS, "1 AS referrers", "cost"
            ),
            _unpivot_dimension_keys(
                star.read("bridge_tag"), _BRIDGE_DIMENSIONS, "1 AS referrers"
            ),
            *(
                _unpivot_dimension_keys(star.read(table), {table: key}, "1 AS members")
                for table, key in (_FACT_DIMENSIONS | _BRIDGE_DIMENSIONS).items()
            ),
        ]
        self._keys = checkpoint(
            union_all(key_dfs)
            .groupBy("table_name", "key")
            .agg(
                F.count("members").alias("members"),
                F.count("referrers").alias("referrers"),
                F.sum("cost").alias("cost"),
            )
        )

    def findings(self) -> DataFrame:
        """Return dimension keys that are duplicated ('repeated_key') or missing ('orphan')."""
        finding = F.when(F.col("members") == 0, "orphan").otherwise("repeated_key")
        return self._keys.where("members != 1").select(
            "table_name", "key", finding.alias("finding"), "members", "referrers"
        )

    def report(self, folder: str) -> DataFrame:
        """Write the findings to a table, log their counts as warnings, and return that table."""
        report_tables = TableSet(self._star.spark, folder, FINDINGS_SCHEMAS)
        report_tables.overwrite({FINDINGS_TABLE: self.findings()})
        findings_df = report_tables.read(FINDINGS_TABLE)
        for table, finding, count in (
            findings_df.groupBy("table_name", "finding").count().collect()
        ):
            logger.warning(
                "%s: %d keys with finding %s; see %s", table, count, finding, folder
            )
        return findings_df

    def reach(self) -> DataFrame:
        """Return each table's ``row_count`` and the fact ``records`` and ``cost`` it covers."""
        is_fact_dim_key = F.col("table_name").isin(*_FACT_DIMENSIONS) & (
            F.col("members") > 0
        )
        dimension_coverage_df = self._keys.select(
            "table_name",
            F.col("members").alias("row_count"),
            F.when(is_fact_dim_key, F.col("referrers")).alias("records"),
            F.when(is_fact_dim_key, F.col("cost")).alias("cost"),
        )
        tables_df = create_local_dataframe(
            self._star.spark, zip(STAR_SCHEMAS), "table_name string"
        )
        return (
            union_all([dimension_coverage_df, self._reach_by_record(), tables_df])
            .groupBy("table_name")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("records").alias("records"),
                coalesce_zero(F.sum("cost")).alias("cost"),
            )
            .fillna(0, ["row_count", "records"])
        )

    def _reach_by_record(self) -> DataFrame:
        """Return fact and tag table coverage per record. A record with many tags counts once."""
        keys_df = (
            self._star.read("dim_tag")
            .select("tag_key", F.lit(True).alias("known"))
            .distinct()
        )
        tag_counts_df = (
            Lookup(keys_df, "tag_key")
            .join(self._star.read("bridge_tag"), spread_by="record_id", how="left")
            .groupBy("record_id")
            .agg(F.count("*").alias("tags"), F.count("known").alias("known_tags"))
        )
        fact_df = self._star.read("fact_usage").selectExpr(
            "record_id", "cost", "1L AS record"
        )
        return join_on_record_id(fact_df, tag_counts_df, "full").selectExpr("""stack(3,
                'fact_usage', record, record, cost,
                'bridge_tag', tags, if(tags > 0, record, NULL), if(tags > 0, cost, NULL),
                'dim_tag', 0L, if(known_tags > 0, record, NULL), if(known_tags > 0, cost, NULL)
            ) AS (table_name, row_count, records, cost)""")


def _unpivot_dimension_keys(
    df: DataFrame, keys: dict[str, str], *extra_exprs: str
) -> DataFrame:
    """Unpivot each row into one (``table_name``, ``key``) row per dimension."""
    stack_args = ", ".join(
        f"'{table}', cast({key} AS string)" for table, key in keys.items()
    )
    return df.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (table_name, key)", *extra_exprs
    )
