"""Tag-based chargeback, shared cost allocation and tag coverage reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.calendar import month_of
from meterhouse.functions.money import coalesce_zero, safe_divide
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.operators.frames import join_on_record_id
from meterhouse.operators.lookup import with_group_totals
from meterhouse.operators.tagging import with_tag_value


def compute_required_tag_coverage(
    records: DataFrame, tags: DataFrame, required_tags: Sequence[str]
) -> DataFrame:
    """Return the record count and cost missing each required tag value, per subscription and month.

    Tag names are pivoted to flag columns until after aggregation to avoid copying records per tag.
    """
    names = [fold(F.lit(name)) for name in required_tags]
    flags = [f"has_{index}" for index in range(len(required_tags))]
    record_flags = (
        tags.select("record_id", *case_fold_columns("tag_name", "tag_value"))
        .where(F.col("tag_name").isin(*names) & (F.col("tag_value") != ""))
        .groupBy("record_id")
        .agg(
            *(
                F.bool_or(name == F.col("tag_name")).alias(f)
                for name, f in zip(names, flags)
            )
        )
    )
    untagged_aggs = (
        F.struct(
            name.alias("tag_name"),
            F.expr(f"count_if({flag} IS NOT TRUE)").alias("records"),
            coalesce_zero(F.expr(f"sum(cost) FILTER (WHERE {flag} IS NOT TRUE)")).alias(
                "cost"
            ),
        )
        for name, flag in zip(names, flags)
    )
    return (
        join_on_record_id(records, record_flags, "left")
        .groupBy("subscription_guid", month_of("usage_date").alias("usage_month"))
        .agg(
            F.count("*").alias("records"),
            F.sum("cost").alias("cost"),
            F.array(*untagged_aggs).alias("gaps"),
        )
        .withColumn("gap", F.explode("gaps"))
        .selectExpr(
            "subscription_guid",
            "usage_month",
            "gap.tag_name",
            "records",
            "cost",
            "gap.records AS uncovered_records",
            "gap.cost AS uncovered_cost",
            "(records - gap.records) / records AS coverage",
        )
    )


def compute_chargeback(
    records: DataFrame, tags: DataFrame, tag_name: str = "costcenter"
) -> DataFrame:
    """Charge each record to its tagged cost centre, falling back to its account's, if any."""
    tag_center = F.col("tagged_center")
    account_center = fold("cost_center")
    basis = (
        F.when(tag_center != "", "tag")
        .when(account_center != "", "account")
        .otherwise("none")
    )
    return (
        with_tag_value(records, tags, tag_name, "tagged_center")
        .groupBy(
            month_of("usage_date").alias("usage_month"),
            "department_id",
            F.when(tag_center != "", tag_center)
            .otherwise(account_center)
            .alias("charged_to"),
            basis.alias("basis"),
        )
        .agg(F.count("*").alias("records"), F.sum("cost").alias("cost"))
    )


def allocate_shared_cost(
    records: DataFrame, tags: DataFrame, tag_name: str = "team"
) -> DataFrame:
    """Allocate each subscription's monthly untagged cost to its teams, pro rata by direct cost.

    Team '' is the shared cost pool and gets an offsetting credit, so allocations sum to zero. Only
    teams with a positive cost receive a share; if there are none, the pool stays unallocated.
    """
    team_costs = (
        with_tag_value(records, tags, tag_name, "team")
        .groupBy(
            "subscription_guid", month_of("usage_date").alias("usage_month"), "team"
        )
        .agg(F.sum("cost").alias("direct_cost"))
    )
    direct_cost = F.col("direct_cost")
    pool_cost = F.col("pool").cast("double")
    is_pool = F.col("team") == ""
    is_eligible = ~is_pool & (direct_cost > 0)
    allocated_cost = (
        F.when(is_eligible, pool_cost * safe_divide(direct_cost, "receiving"))
        .when(is_pool & F.isnotnull("receiving"), 0.0 - pool_cost)
        .otherwise(0.0)
    )
    return with_group_totals(
        team_costs,
        ["subscription_guid", "usage_month"],
        spread_by="team",
        pool=coalesce_zero(F.sum(F.when(is_pool, direct_cost))),
        receiving=F.sum(F.when(is_eligible, direct_cost)),
    ).select(*team_costs.columns, allocated_cost.alias("allocated_cost"))
