"""Graph analysis of resources connected by link tags, and of meter ids and their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.tags import linked_resource_id
from meterhouse.functions.text import case_fold_columns
from meterhouse.operators.frames import join_on_record_id
from meterhouse.operators.graph import find_nearest_labels, with_connected_components
from meterhouse.operators.lookup import Lookup, with_group_totals
from meterhouse.operators.resources import (
    aggregate_resource_costs,
    select_resource_records,
)
from meterhouse.operators.tagging import get_latest_tag_values
from meterhouse.runtime.scratch import checkpoint
from meterhouse.star.tables import METER_NAMES


def group_linked_resources(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each resource with the id, size and cost of its system (connected component)."""
    resources = Lookup(aggregate_resource_costs(records), "instance_id")
    return with_group_totals(
        with_connected_components(
            resources.table,
            "instance_id",
            _extract_resource_links(records, tags, resources),
        ),
        ["component"],
        spread_by="instance_id",
        system_id=F.min("instance_id"),
        system_size=F.count("*"),
        system_cost=F.sum("cost"),
    ).select("instance_id", "system_id", "system_size", "system_cost")


def propagate_teams(
    records: DataFrame, tags: DataFrame, tag_name: str = "team"
) -> DataFrame:
    """Return each resource's team, falling back to the nearest linked resource that has one."""
    resources = Lookup(aggregate_resource_costs(records), "instance_id")
    seed_labels = get_latest_tag_values(records, tags, tag_name, "label").toDF(
        "node", "label"
    )
    teams = find_nearest_labels(
        _extract_resource_links(records, tags, resources), seed_labels
    ).selectExpr("node AS instance_id", "label AS team", "int(hops) AS hops")
    return resources.table.join(teams, "instance_id", "left").select(
        "instance_id", "team", "hops", "cost"
    )


def meter_family_members(records: DataFrame) -> DataFrame:
    """Return each pair of meter id and meter with its family (connected component) and totals."""
    edges = checkpoint(
        records.groupBy("meter_id", *case_fold_columns(*METER_NAMES))
        .agg(F.sum("cost").alias("cost"))
        .withColumn("source", F.to_json(F.array("meter_id")))
        .withColumn("target", F.to_json(F.array(*METER_NAMES)))
    )
    family_aggs = {
        "family_id": F.min("meter_id"),
        "family_ids": F.count_distinct("source"),
        "family_meters": F.count_distinct("target"),
        "family_cost": F.sum("cost"),
    }
    members = with_connected_components(edges, "source", edges)
    return with_group_totals(
        members, ["component"], spread_by="target", **family_aggs
    ).select("meter_id", *METER_NAMES, *family_aggs)


def _extract_resource_links(
    records: DataFrame, tags: DataFrame, resources: Lookup
) -> DataFrame:
    """Return the distinct links between resources, excluding targets that were never billed."""
    link_tags = tags.select("record_id", linked_resource_id("tag_name").alias("linked"))
    links = (
        join_on_record_id(
            select_resource_records(records, "record_id"),
            link_tags.where("linked != ''"),
        )
        .selectExpr("instance_id AS source", "linked AS instance_id")
        .distinct()
    )
    billed_links = resources.join(links, spread_by="source", how="left_semi")
    return billed_links.selectExpr("source", "instance_id AS target")
