"""Tests for star schema name resolution, refresh, audit, merge and SQL views."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterhouse.dates import DateRange
from meterhouse.star import organisation, queries, tables
from meterhouse.star.audit import StarAudit
from meterhouse.star.org_changes import merge_org_dimension
from meterhouse.star.refresh import Star
from meterhouse.star.sql_views import create_sql_objects
from meterhouse.warehouse.stage import from_tag_arrays
from meterhouse.warehouse.store import UsageStore
from meterhouse.warehouse.table_set import part_of
from tests.builders import charge, guid, march, rows


def make_department_charge(department_id, day, name):
    return charge(
        department_id=department_id, usage_date=march(day), department_name=name
    )


def test_current_names_picks_latest_and_breaks_ties_by_min_normalized_name(make):
    records = make.records(
        *(
            make_department_charge(1, 1, "ALPHA"),
            make_department_charge(1, 2, "Beta"),
            make_department_charge(1, 3, "alpha "),
        ),
        *(make_department_charge(2, 1, "Zeta"), make_department_charge(2, 1, "beta")),
        *(make_department_charge(3, 1, "Gone"), make_department_charge(3, 2, "")),
    )
    names_df = organisation.current_names(records, organisation.DEPARTMENT)
    assert rows(names_df) == [(1, "ALPHA"), (2, "beta"), (3, "")]


def test_refresh_overwrites_all_tables_and_audit_finds_key_violations(
    spark, make, folder
):
    star = Star(spark, f"{folder}/star")
    star.refresh(*make.history(charge(usage_location="earlier", tags={"earlier": "x"})))
    star.refresh(
        *make.history(
            charge(
                meter_category="a:b",
                meter_subcategory="c",
                tags={"a:b": "c", "a": "b:c"},
            ),
            charge(
                cost=2,
                meter_category="a",
                meter_subcategory="b:c",
                tags={"hidden-a": ""},
            ),
            charge(cost=4, usage_date=march(2)),
        )
    )
    star.overwrite(
        {"dim_date": star.read("dim_date").where(F.col("usage_date") == march(1))}
    )

    audit = StarAudit(Star(spark, star.folder))
    assert rows(audit.report(f"{folder}/audit").drop("key")) == [
        ("dim_date", "orphan", 0, 1),
        ("dim_meter", "repeated_key", 2, 2),
        ("dim_tag", "repeated_key", 2, 2),
    ]
    assert rows(audit.reach()) == [
        ("bridge_tag", 2, 1, 1),
        ("dim_date", 1, 2, 3),
        ("dim_location", 1, 3, 7),
        ("dim_meter", 3, 3, 7),
        ("dim_org", 1, 3, 7),
        ("dim_tag", 2, 1, 1),
        ("fact_usage", 3, 3, 7),
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_dimensions_distinguish_null_from_empty_string(spark, make, folder, copies):
    records, tags = make.history(
        charge(
            usage_location=None,
            meter_category=None,
            meter_subcategory=None,
            meter_name=None,
        ),
        charge(
            usage_date=None, usage_location="West", meter_name="a", resource_group=None
        ),
        charge(
            usage_date=march(-3),
            usage_location="west ",
            meter_category=None,
            meter_name="A",
        ),
        charge(usage_date=march(2)),
    )
    records = records.crossJoin(spark.range(copies)).drop("id")
    star = Star(spark, folder)
    star.refresh(records, tags)
    for table, build_dim in {
        "dim_date": tables.date_dimension,
        "dim_location": tables.location_dimension,
        "dim_meter": tables.meter_dimension,
        "dim_org": organisation.org_dimension,
    }.items():
        assert rows(star.read(table)) == rows(
            build_dim(records), *star.read(table).columns
        ), table


def test_incremental_refresh_reuses_unchanged_partitions_and_matches_rebuild(
    spark, make, folder
):
    store, star = UsageStore(spark, f"{folder}/store"), Star(spark, f"{folder}/star")
    january, february = march(-40), march(-10)
    days = (january, february, march(1))
    store.import_history(
        *make.history(*(charge(usage_date=d, tags={"on": str(d)}) for d in days))
    )
    star.refresh_from(store)
    previous_folders = star.version.folders

    store.purge(DateRange.month_of(january))
    restated = charge(cost=5, account_name="New", tags='[{"name":"a","value":"b"}]')
    store.stage.add(from_tag_arrays(make.stage(restated)))
    store.commit([DateRange.month_of(march(1))], "test")
    rebuilt = Star(spark, f"{folder}/rebuilt")
    rebuilt.refresh(store.records(), store.tags())

    for _ in range(2):
        star = Star(spark, star.folder)
        star.refresh_from(store)
        assert all(
            rows(star.read(table)) == rows(rebuilt.read(table))
            for table in star.schemas
        )
        for table in ("fact_usage", "bridge_tag"):
            reused_folders = set(star.folders(table)) & set(previous_folders[table])
            assert list(map(part_of, reused_folders)) == ["2024-02-01"]


def test_restatement_reverts_name_without_scanning_other_partitions(
    spark, make, folder
):
    store = UsageStore(spark, f"{folder}/store")
    star = Star(spark, f"{folder}/star")
    old = charge(usage_date=march(-10), account_name="Old", tags={"a": "kept"})
    store.import_history(
        *make.history(old, charge(account_name="Mistake", tags={"a": "gone"}))
    )
    star.refresh_from(store, reuse=False)

    store.stage.add(
        from_tag_arrays(make.stage(charge(account_id=2, account_name="Other")))
    )
    store.commit([DateRange.month_of(march(1))], "test")
    for path in Path(store.folder).glob("data/*/*/part=2024-02*/*.parquet"):
        path.write_text("made-up damage, which fails any job that opens the file")
    star.refresh_from(store)
    assert rows(star.read("dim_org"), "account_id", "account_name") == [
        (1, "Old"),
        (2, "Other"),
    ]
    assert rows(star.read("dim_tag"), "tag_value") == [("kept",)]


def test_refreshed_tables_can_be_queried_by_name(spark, sample):
    stats = queries.refresh_star_schema(spark, sample("sf0.001").folder)
    assert all(
        spark.table(name).count() == n
        for name, n in rows(stats, "table_name", "row_count")
    )


def test_org_dimension_merge_matches_rebuild_and_is_idempotent(spark, make, folder):
    def org_charge(number, group, name):
        return charge(
            subscription_guid=guid(number), resource_group=group, subscription_name=name
        )

    star = Star(spark, folder)
    before = make.records(
        org_charge(1, "a", "Old"), org_charge(2, "b", "same"), org_charge(3, "c", "")
    )
    star.overwrite({"dim_org": organisation.org_dimension(before)})
    after = make.records(
        org_charge(1, "a", "New"), org_charge(2, "B", "SAME"), org_charge(4, "d", "")
    )
    source_df = organisation.org_dimension(after)

    changes = rows(
        merge_org_dimension(star, source_df), "resource_group", "change_type"
    )
    assert changes == [
        ("B", "unchanged"),
        ("a", "update"),
        ("c", "delete"),
        ("d", "insert"),
    ]
    assert rows(star.read("dim_org")) == rows(source_df)

    version = star.version
    assert set(rows(merge_org_dimension(star, source_df), "change_type")) == {
        ("unchanged",)
    }
    assert star.version == version


@pytest.fixture(scope="module")
def view_twins(awkward):
    """Create the SQL views and return the expected DataFrame for each view name."""
    records, tags = awkward.records, awkward.tags
    create_sql_objects(records, tags)
    return {
        "usage_facts": tables.build_usage_fact(records),
        "record_tags": tables.build_tag_bridge(tags),
        "tags": tables.tag_dimension(tags),
        "meters": tables.meter_dimension(records),
        "usage_dates": tables.date_dimension(records),
        "locations": tables.location_dimension(records),
        "departments": organisation.current_names(records, organisation.DEPARTMENT),
        "accounts": organisation.current_names(records, organisation.ACCOUNT),
        "subscriptions": organisation.current_names(records, organisation.SUBSCRIPTION),
        "resource_groups": organisation.resource_groups(records),
        "organisation": organisation.org_dimension(records),
    }


def test_sql_views_match_dataframe_equivalents(spark, view_twins):
    for view, expected_df in view_twins.items():
        assert spark.table(view).dtypes == expected_df.dtypes, view
        assert rows(spark.table(view)) == rows(expected_df), view
