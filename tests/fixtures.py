"""Small hand-built tables for tests (all content made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from weekledger.sources.tables import SCHEMAS

LINE_DEFAULTS = dict(
    invoice_no=1, line_no=1, payment_date=date(2024, 10, 15), center_id=1, guest_code=100, item_id=1,
    item_type_value="SVC", tier_id="T-GRN", revenue=Decimal("100.0000"), discount=Decimal("0.0000"),
    quantity=Decimal("1.00"), is_service=True, is_retail=False, is_loyalty_payment=False,
    is_birthday_discount=False, is_partner_loyalty=False, is_first_visit=False, partner_card=None,
    loaded_at=datetime(2024, 10, 16, 2, 0, tzinfo=timezone.utc),
)
CENTER_DEFAULTS = dict(
    center_id=1, reporting_center_name="Alpha", center_code="C1", reporting_brand_name="Brand A",
    region="North", sub_region="N1", category="A", store_size=100, opening_date=date(2010, 1, 4),
    closing_date=None, is_reporting_branch=True, is_corporate=1, is_icu=False,
)
BUDGET_DEFAULTS = dict(center_name="Alpha", budget_date=date(2024, 10, 15),
                       daily_service_budget=Decimal("50.00"), daily_retail_budget=Decimal("50.00"))
ITEMS = [dict(item_id=1, item_name="Cut", item_category_type="Hair", item_category=" Hair - Cut",
              item_sub_category="Cut"),
         dict(item_id=2, item_name="Cream", item_category_type="Retail Skin", item_category="Skin - Cream ",
              item_sub_category="Cream")]
ITEM_TYPES = [dict(item_type_value="SVC", item_type_name="Service"),
              dict(item_type_value="RTL", item_type_name="Retail"),
              dict(item_type_value="DPK", item_type_name="Day Package")]
TIERS = [dict(tier_id="T-GRN", tier_name="Green"), dict(tier_id="T-GLD", tier_name="Gold"),
         dict(tier_id="T-NON", tier_name="Non-loyalty")]


def _rows(schema, defaults: dict, rows: list[dict]) -> list[tuple]:
    names = [f.name for f in schema.fields]
    return [tuple({**defaults, **r}.get(n) for n in names) for r in rows]


def write_tables(spark, folder: str, lines: list[dict], centers: list[dict] | None = None,
                 budgets: list[dict] | None = None, items: list[dict] | None = None,
                 item_types: list[dict] | None = None, tiers: list[dict] | None = None) -> str:
    """Write the six tables under ``folder`` and return it."""
    tables = {
        "revenue_lines": (LINE_DEFAULTS, lines),
        "centers": (CENTER_DEFAULTS, centers if centers is not None else [{}]),
        "center_budgets": (BUDGET_DEFAULTS, budgets if budgets is not None else []),
        "item_catalog": ({}, items if items is not None else ITEMS),
        "item_types": ({}, item_types if item_types is not None else ITEM_TYPES),
        "tiers": ({}, tiers if tiers is not None else TIERS),
    }
    for name, (defaults, rows) in tables.items():
        schema = SCHEMAS[name]
        spark.createDataFrame(_rows(schema, defaults, rows), schema).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
