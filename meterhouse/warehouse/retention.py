"""Reclaim storage used by rows that were overwritten, purged or cleared from staging.

A run deletes only the files it wrote. Folders from earlier runs are reported for the storage owner
to delete, so an incorrect path or a corrupt version file can never cause data loss.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.money import COST_SUM_TYPE, coalesce_zero
from meterhouse.operators.frames import union_all
from meterhouse.star.refresh import BRIDGE, FACT, Star
from meterhouse.warehouse.stage import STAGED_CHARGES
from meterhouse.warehouse.store import RECORDS, TAGS, UsageStore

logger = logging.getLogger(__name__)


def reclaim_storage(
    spark: SparkSession, store_folder: str, star_folder: str, age: timedelta
) -> list[str]:
    """Vacuum this run's staging, store and star schema folders retired for at least ``age``.

    Returns the expired folders that were skipped because they contain files this run did not write.
    Live rows are unaffected, so it is safe to interrupt and retry. ``age`` must exceed the running
    time of any active reader or writer.
    """
    store = UsageStore(spark, store_folder)
    skipped_paths = [
        path
        for table_set in (store.stage, store, Star(spark, star_folder))
        for path in table_set.retired_folders(age)
        if not table_set.files.remove_own(path)
    ]
    if skipped_paths:
        logger.warning(
            "left %d retired folders that this run did not write", len(skipped_paths)
        )
    return skipped_paths


def storage_report(store: UsageStore, star: Star) -> DataFrame:
    """Return ``live_rows``, their ``cost`` and physical rows (``held``) per charge or tag table."""
    tables_by_name = {
        RECORDS: (store, RECORDS),
        TAGS: (store, TAGS),
        "usage_stage": (store.stage, STAGED_CHARGES),
        FACT: (star, FACT),
        BRIDGE: (star, BRIDGE),
    }
    count_dfs = []
    for name, (table_set, table) in tables_by_name.items():
        live_df = table_set.read(table)
        table_name_col = F.lit(name).alias("table_name")
        cost = (
            coalesce_zero(F.sum("cost"))
            if "cost" in live_df.columns
            else F.lit(None).cast(COST_SUM_TYPE)
        )
        count_dfs.append(
            live_df.agg(
                table_name_col, F.count("*").alias("live_rows"), cost.alias("cost")
            )
        )
        count_dfs.append(
            table_set.held(table).agg(table_name_col, F.count("*").alias("held"))
        )
    sum_exprs = (F.sum(name).alias(name) for name in ("live_rows", "cost", "held"))
    return union_all(count_dfs).groupBy("table_name").agg(*sum_exprs)
