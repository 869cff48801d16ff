"""SQL interface to the warehouse: eleven views and the scalar functions, all session-scoped."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame

# Cost per resource name and team. Subscription names are joined last, after aggregation.
RESOURCE_COST_BY_TEAM_SQL = """
WITH teams AS (
    SELECT DISTINCT record_id, folded(tag_value) AS team
    FROM record_tags
    WHERE folded(tag_name) = 'team'
),
totals AS (
    SELECT /*+ MERGE(teams) */
           subscription_guid, folded(resource_name(instance_id)) AS resource_name, team,
           count(*) AS records, sum(cost) AS cost
    FROM usage_records JOIN teams USING (record_id)
    GROUP BY 1, 2, 3
)
SELECT subscription_guid, folded(subscription_name) AS subscription_name, resource_name, team,
       records, cost
FROM (SELECT *, pmod(hash(resource_name), 32) AS shard FROM totals)
JOIN (SELECT *, explode(sequence(0, 31)) AS shard FROM subscriptions)
    USING (subscription_guid, shard)
"""


def create_sql_objects(records: DataFrame, tags: DataFrame) -> None:
    """Register the temporary functions and views defined in ``warehouse_objects.sql``.

    Views are evaluated lazily, and the functions are inlined into the query plan.
    """
    records.createOrReplaceTempView("usage_records")
    tags.createOrReplaceTempView("usage_tags")
    script = (
        resources.files(__package__)
        .joinpath("warehouse_objects.sql")
        .read_text("utf-8")
    )
    for statement in filter(str.strip, script.split(";\n")):
        records.sparkSession.sql(statement)
