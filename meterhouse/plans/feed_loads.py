"""Load the store from a backlog of typed feed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.cleanse import cleanse, parse_tags, validate_charges
from meterhouse.operators.restatement import (
    BatchRanges,
    day_owners,
    collect_date_ranges,
    filter_to_owning_batch,
)
from meterhouse.runtime.scratch import checkpoint
from meterhouse.sources.tables import TABLE_SCHEMAS
from meterhouse.warehouse.store import UsageStore
from meterhouse.warehouse.table_set import TableSet

INVALID_CHARGES_TABLE = "unfit_charges"
QUARANTINE_SCHEMAS = {
    INVALID_CHARGES_TABLE: f"{TABLE_SCHEMAS['usage_feed']}, reason string"
}


def apply_batches(
    store: UsageStore, feed: DataFrame, batches: DataFrame, quarantine_folder: str
) -> int:
    """Apply overlapping batches as if in fetch order and return the number of records committed.

    Batches with no rows in their date range are skipped. An invalid row within the range is
    quarantined and its whole batch is rejected. Only the latest accepted batch covering a day is
    used, so each day is written once, however often it was restated.
    """
    in_range_rows = BatchRanges(batches).keep(feed)
    quarantine = TableSet(store.spark, quarantine_folder, QUARANTINE_SCHEMAS)
    quarantine.overwrite(
        {
            INVALID_CHARGES_TABLE: validate_charges(in_range_rows).where(
                F.isnotnull("reason")
            )
        }
    )

    non_empty_ids = in_range_rows.select("batch_id").distinct()
    rejected_ids = quarantine.read(INVALID_CHARGES_TABLE).select("batch_id").distinct()
    accepted_batches = batches.join(non_empty_ids, "batch_id").join(
        rejected_ids, "batch_id", "left_anti"
    )
    owning_batches = checkpoint(day_owners(accepted_batches))

    store.stage.reset()
    charges = parse_tags(cleanse(filter_to_owning_batch(feed, owning_batches)))
    store.stage.add(charges.withColumnRenamed("batch_id", "source_id"))
    return store.commit(collect_date_ranges(owning_batches), "feed batches")
