"""Row-level security by subscription, and per-viewer reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.text import fold
from meterhouse.operators.lookup import Lookup, with_group_totals
from meterhouse.reports.model import UsageModel
from meterhouse.warehouse.table_set import TableSet

logger = logging.getLogger(__name__)

VIEWERS_TABLE = "subscription_viewers"
NO_VIEWER_SUBSCRIPTIONS_TABLE = "unseen_subscriptions"
_SCHEMAS = {
    VIEWERS_TABLE: "viewer string, subscription_guid string",
    NO_VIEWER_SUBSCRIPTIONS_TABLE: "subscription_guid string",
}
_VIEWER_ROLE_COLUMNS = ("account_owner_email", "service_administrator_id")
_ADDITIVE_MEASURES = ("cost", "quantity", "records")


class SubscriptionAccess(TableSet):
    """Access control tables: viewers per subscription, and subscriptions without viewers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, _SCHEMAS)

    def grant_from(self, records: DataFrame) -> None:
        """Grant access to each subscription's owners and administrators as of its last usage date.

        Access covers the subscription's full history. Former viewers lose all access.
        """
        role_holders = records.groupBy("subscription_guid", *_VIEWER_ROLE_COLUMNS).agg(
            F.max("usage_date").alias("last_seen")
        )
        current = (
            with_group_totals(
                role_holders,
                ["subscription_guid"],
                spread_by=_VIEWER_ROLE_COLUMNS[0],
                latest=F.max("last_seen"),
            )
            .where("last_seen = latest")
            .select(
                "subscription_guid",
                F.explode(F.array(*map(fold, _VIEWER_ROLE_COLUMNS))).alias("viewer"),
            )
        )
        coverage = current.groupBy("subscription_guid").agg(
            F.expr("any(viewer != '') AS is_seen")
        )
        viewers = current.where("viewer != ''").distinct()
        self.overwrite(
            {
                VIEWERS_TABLE: viewers,
                NO_VIEWER_SUBSCRIPTIONS_TABLE: coverage.where("NOT is_seen"),
            }
        )
        if no_viewer_count := self.read(NO_VIEWER_SUBSCRIPTIONS_TABLE).count():
            logger.warning(
                "nobody can see %d subscriptions: %s in %s",
                no_viewer_count,
                NO_VIEWER_SUBSCRIPTIONS_TABLE,
                self.folder,
            )

    def view(self, model: UsageModel, viewer: str) -> UsageModel:
        """Filter the model to a viewer's records, members and tags. Unknown viewers get no rows."""
        return model.confined_to(
            self.read(VIEWERS_TABLE).where(F.col("viewer") == fold(F.lit(viewer)))
        )

    def monthly_reports(self, model: UsageModel) -> DataFrame:
        """Return monthly measures per viewer, with ``subscriptions`` and ``visible_tags`` counts.

        Records are pre-aggregated per subscription before the join fans them out to viewers.
        """
        viewers = Lookup(self.read(VIEWERS_TABLE), "subscription_guid")
        preagg_keys = ("subscription_guid", "year_month")
        report_keys = ["viewer", "year_month"]
        resources = model.summarize(
            *preagg_keys, "instance_folded", measures=_ADDITIVE_MEASURES
        )
        measures = (
            viewers.join(resources, spread_by="instance_folded")
            .groupBy(*report_keys)
            .agg(
                F.count_distinct("subscription_guid").alias("subscriptions"),
                *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
                F.count_distinct("instance_folded").alias("instances"),
            )
        )
        tags = model.summarize(
            *preagg_keys, "tag_name", "tag_value", measures=["records"]
        )
        tag_counts = (
            viewers.join(tags, spread_by="tag_value")
            .groupBy(*report_keys)
            .agg(F.count_distinct("tag_name", "tag_value").alias("visible_tags"))
        )
        return measures.join(tag_counts, report_keys, "left").fillna(
            {"visible_tags": 0}
        )
