"""Denormalize the star schema into a single reporting table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from salesmart.model import PRODUCT_MASTER, MasterTable
from salesmart.operators.calendar import calendar_attributes
from salesmart.operators.joins import lookup
from salesmart.operators.products import assign_cost_break, add_band_labels

LINE_COLUMNS = ["sales_order_key", "order_date", "quantity", "sales_amount", "margin"]
PERIOD_COLUMNS = ["week_name", "month_name", "quarter_name"]
MASTER_COLUMNS = {
    "Product": ["cost_break_id", "item_class", "product_name", "category"],
    "Reseller": ["reseller_name", "city"],
    "Salesperson": ["salesperson_name"],
    "Region": ["region_name", "territory_group"],
}


def sales_star(lines: DataFrame, masters: Mapping[MasterTable, DataFrame]) -> DataFrame:
    """Enrich typed lines with calendar periods and master attributes (null for unmatched keys)."""
    attribute_columns = []
    for master, master_df in masters.items():
        if master == PRODUCT_MASTER:
            master_df = add_band_labels(assign_cost_break(master_df))
        columns = MASTER_COLUMNS[master.name]
        lines = lookup(
            lines, master_df.select(master.key, *columns).distinct(), master.key
        )
        attribute_columns += columns
    enriched = calendar_attributes(lines, "order_date")
    return enriched.select(*LINE_COLUMNS, *PERIOD_COLUMNS, *attribute_columns)
