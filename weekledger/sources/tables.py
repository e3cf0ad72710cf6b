"""Declared schemas of the warehouse tables and their loaders.

Tables are read with the declared schema so a column whose type drifted fails
the scan instead of silently changing a report. The fact is the only large
table; the budget table grows with centers x days; the rest are dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weekledger.operators.dedupe import dedupe_lines

REVENUE_LINES = T.StructType([
    T.StructField("invoice_no", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("center_id", T.LongType()),
    T.StructField("guest_code", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_type_value", T.StringType()),
    T.StructField("tier_id", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 4)),
    T.StructField("discount", T.DecimalType(18, 4)),
    T.StructField("quantity", T.DecimalType(12, 2)),
    T.StructField("is_service", T.BooleanType()),
    T.StructField("is_retail", T.BooleanType()),
    T.StructField("is_loyalty_payment", T.BooleanType()),
    T.StructField("is_birthday_discount", T.BooleanType()),
    T.StructField("is_partner_loyalty", T.BooleanType()),
    T.StructField("is_first_visit", T.BooleanType()),
    T.StructField("partner_card", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CENTERS = T.StructType([
    T.StructField("center_id", T.LongType()),
    T.StructField("reporting_center_name", T.StringType()),
    T.StructField("center_code", T.StringType()),
    T.StructField("reporting_brand_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("sub_region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("store_size", T.IntegerType()),
    T.StructField("opening_date", T.DateType()),
    T.StructField("closing_date", T.DateType()),
    T.StructField("is_reporting_branch", T.BooleanType()),
    T.StructField("is_corporate", T.IntegerType()),
    T.StructField("is_icu", T.BooleanType()),
])

CENTER_BUDGETS = T.StructType([
    T.StructField("center_name", T.StringType()),
    T.StructField("budget_date", T.DateType()),
    T.StructField("daily_service_budget", T.DecimalType(18, 2)),
    T.StructField("daily_retail_budget", T.DecimalType(18, 2)),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category_type", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("item_sub_category", T.StringType()),
])

ITEM_TYPES = T.StructType([
    T.StructField("item_type_value", T.StringType()),
    T.StructField("item_type_name", T.StringType()),
])

TIERS = T.StructType([
    T.StructField("tier_id", T.StringType()),
    T.StructField("tier_name", T.StringType()),
])

SCHEMAS = {
    "revenue_lines": REVENUE_LINES,
    "centers": CENTERS,
    "center_budgets": CENTER_BUDGETS,
    "item_catalog": ITEM_CATALOG,
    "item_types": ITEM_TYPES,
    "tiers": TIERS,
}


class SchemaMismatch(ValueError):
    pass


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless every declared column is present with the declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: {have[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str, verify: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` under its declared schema.

    With ``verify`` the file schema (footer only, no data scan) is compared
    first and a mismatch raises ``SchemaMismatch``.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    declared = SCHEMAS[name]
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Tables:
    """The six warehouse tables of one data set, read lazily.

    ``clean`` says the fact already holds one row per (invoice_no, line_no),
    e.g. the output of the fact-load job; reports then skip the de-duplication
    shuffle. ``lines_path`` points the fact at such a table partitioned by
    ``payment_month``: reports then add month bounds to their date filters,
    so whole months outside a window are pruned before any file is opened.
    """

    spark: SparkSession
    folder: str
    clean: bool = False
    lines_path: str | None = None

    def dedupe(self, lines: DataFrame) -> DataFrame:
        """Collapse double-loaded lines unless the fact is known to be clean."""
        return lines if self.clean else dedupe_lines(lines)

    @property
    def month_partitioned(self) -> bool:
        return self.lines_path is not None

    @cached_property
    def lines(self) -> DataFrame:
        if self.lines_path:
            schema = T.StructType(REVENUE_LINES.fields + [T.StructField("payment_month", T.StringType())])
            return self.spark.read.schema(schema).parquet(self.lines_path)
        return read_table(self.spark, self.folder, "revenue_lines")

    @classmethod
    def over_clean_fact(cls, spark: SparkSession, folder: str, fact_path: str) -> Tables:
        """Dimensions from ``folder``, lines from a clean month-partitioned fact."""
        return cls(spark, folder, clean=True, lines_path=fact_path)

    @cached_property
    def centers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "centers")

    @cached_property
    def budgets(self) -> DataFrame:
        return read_table(self.spark, self.folder, "center_budgets")

    @cached_property
    def items(self) -> DataFrame:
        return read_table(self.spark, self.folder, "item_catalog")

    @cached_property
    def item_types(self) -> DataFrame:
        return read_table(self.spark, self.folder, "item_types")

    @cached_property
    def tiers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "tiers")


def load_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Accept a folder of Parquet tables or an already built ``Tables``."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
