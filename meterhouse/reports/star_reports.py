"""Reports and drill-through from the written star alone, as the command line offers them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterhouse.dates import ALL_TIME, DateRange
from meterhouse.functions.money import format_amount
from meterhouse.operators.tagging import Tag
from meterhouse.reports.access import SubscriptionAccess
from meterhouse.reports.attributes import HIERARCHIES
from meterhouse.reports.model import MEASURES, UsageModel
from meterhouse.reports.statements import read_statement, write_statement
from meterhouse.star.refresh import Star

# Maps each charge amount column to its output column name and decimal places.
_CHARGE_FORMATS = {
    "extended_cost": ("cost_text", 2),
    "consumed_quantity": ("quantity_text", 3),
}


@dataclass(frozen=True)
class Selection:
    """Report filters, optionally restricted to the records that ``viewer`` can access."""

    days: DateRange = ALL_TIME
    keep: Mapping[str, Iterable] = field(default_factory=dict)
    drop: Mapping[str, Iterable] = field(default_factory=dict)
    tags: Sequence[Tag] = ()
    viewer: str | None = None

    def on_star(self, spark: SparkSession, star_folder: str) -> UsageModel:
        """Build a model from a persisted star schema with these filters applied."""
        model = UsageModel.of_star(Star(spark, star_folder))
        if self.viewer is not None:
            model = load_star_access(spark, star_folder).view(model, self.viewer)
        model = model.during(self.days).keep(**self.keep).drop(**self.drop)
        return model.tagged(*self.tags) if self.tags else model


def load_star_access(spark: SparkSession, star_folder: str) -> SubscriptionAccess:
    """Load the access control table stored alongside a star schema."""
    return SubscriptionAccess(spark, f"{star_folder}/access")


def report(
    spark: SparkSession,
    star_folder: str,
    selection: Selection,
    by: Sequence[str] = (),
    hierarchy: str | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate selected records by attributes, optionally rolling up one of ``HIERARCHIES``."""
    model = selection.on_star(spark, star_folder)
    if hierarchy is None:
        return model.summarize(*by, measures=measures)
    return model.rollup(*by, measures=measures, depth=HIERARCHIES[hierarchy])


def export_drill_through(
    spark: SparkSession,
    star_folder: str,
    selection: Selection,
    measure: str,
    output: str,
) -> DataFrame:
    """Export a measure's drill-through rows as CSV and return them read back from the output.

    Each row includes the ``selection.keep`` attributes, which identify its report cell.
    """
    df = selection.on_star(spark, star_folder).drill_through(measure, *selection.keep)
    for name, (alias, decimals) in _CHARGE_FORMATS.items():
        if name in df.columns:
            df = df.withColumn(name, format_amount(name, decimals)).withColumnRenamed(
                name, alias
            )
    write_statement(df, output)
    return read_statement(spark, output, df.schema)
