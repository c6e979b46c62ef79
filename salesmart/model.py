"""The warehouse data model: input table schemas, keys and relationships."""

from collections import ChainMap
from collections.abc import Iterable
from typing import NamedTuple

# For each landed table, maps column names (in file order) to their source file headers.
HEADERS = {
    "reseller_sales": {
        "sales_order_number": "SalesOrderNumber",
        "order_date": "OrderDate",
        "product_key": "ProductKey",
        "reseller_key": "ResellerKey",
        "employee_key": "EmployeeKey",
        "sales_territory_key": "SalesTerritoryKey",
        "quantity": "Quantity",
        "unit_price": "Unit Price",
        "sales_amount": "Sales",
        "cost_amount": "Cost",
    },
    "products": {
        "product_key": "ProductKey",
        "product_name": "Product",
        "standard_cost": "Standard Cost",
        "color": "Color",
        "subcategory": "Subcategory",
        "category": "Category",
        "background_color_format": "Background Color Format",
        "font_color_format": "Font Color Format",
    },
    "territories": {
        "sales_territory_key": "SalesTerritoryKey",
        "region_name": "Region",
        "country": "Country",
        "territory_group": "Group",
    },
    "resellers": {
        "reseller_key": "ResellerKey",
        "reseller_name": "Reseller",
        "business_type": "Business Type",
        "city": "City",
        "state_province": "State-Province",
        "country_region": "Country-Region",
    },
    "salespeople": {
        "employee_key": "EmployeeKey",
        "employee_id": "EmployeeID",
        "salesperson_name": "Salesperson",
        "title": "Title",
        "upn": "UPN",
    },
    "salesperson_territories": {
        "employee_key": "EmployeeKey",
        "sales_territory_key": "SalesTerritoryKey",
    },
    "sales_targets": {
        "employee_id": "EmployeeID",
        "target_amount": "Target",
        "target_month": "TargetMonth",
    },
}

# The file stem of each landed table, also used as its table name in the warehouse.
FILE_STEMS = {
    "reseller_sales": "Sales",
    "products": "Product",
    "territories": "Region",
    "resellers": "Reseller",
    "salespeople": "Salesperson",
    "salesperson_territories": "SalespersonRegion",
    "sales_targets": "Targets",
}

# Header overrides for derived columns that do not use the PascalCase form of their name.
DERIVED_HEADERS = {
    "cost_break_id": "costbreakid",
    "cost_break": "costbreak",
    "price_family": "pricefamily",
    "item_class": "itemclass",
    "calendar_date": "Date",
    "month_number": "Month",
    "quarter_label": "Quarter",
}

SALES_COLUMNS = list(HEADERS["reseller_sales"])
PRODUCT_COLUMNS = list(HEADERS["products"])

# The composite key of a place; enrichment populates the geo columns once per distinct place.
PLACE_COLUMNS = ["city", "state_province", "country_region"]
GEO_COLUMNS = {"latitude": "double", "longitude": "double", "city_shape": "string"}


class MasterTable(NamedTuple):
    """A dimension table referenced by sales lines. The join key has the same name on both sides."""

    name: str
    table: str
    key: str


PRODUCT_MASTER = MasterTable("Product", "products", "product_key")
MASTER_TABLES = (
    PRODUCT_MASTER,
    MasterTable("Reseller", "resellers", "reseller_key"),
    MasterTable("Salesperson", "salespeople", "employee_key"),
    MasterTable("Region", "territories", "sales_territory_key"),
)


def file_header(column: str) -> str:
    """Return a column's header in source file style, e.g. ``Unit Price`` or ``TotalSales``."""
    known_headers = ChainMap(DERIVED_HEADERS, *HEADERS.values())
    return known_headers.get(column) or "".join(
        word[:1].upper() + word[1:] for word in column.split("_")
    )


def _string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


_AREA_FIELDS = (
    "country string, area_name string, area_admin_level int, tags map<string,string>"
)
_MEMBERS_FIELD = (
    "members array<struct<member_type string, member_ref bigint, member_role string, "
    "points array<struct<lon double, lat double>>>>"
)

SCHEMAS = {
    **{table: _string_schema(columns) for table, columns in HEADERS.items()},
    "resellers": (
        f"{_string_schema(HEADERS['resellers'])}, latitude double, longitude double, city_shape string"
    ),
    "change_log": (
        "change_id bigint, changed_at timestamp_ntz, entity string, change_kind string, "
        f"old_key string, new_sale struct<sales_order_key string, {_string_schema(SALES_COLUMNS)}>, "
        f"new_product struct<{_string_schema(PRODUCT_COLUMNS)}, cost_break_id string>"
    ),
    "gazetteer": (
        "place_id bigint, city string, state_province string, country string, "
        "latitude double, longitude double, importance double"
    ),
    "map_relations": f"relation_id bigint, {_AREA_FIELDS}, {_MEMBERS_FIELD}",
    "damaged_relations": f"relation_id bigint, {_MEMBERS_FIELD}",
    "address_texts": "text_id bigint, address_text string",
    "address_nodes": f"node_id bigint, {_AREA_FIELDS}, lon double, lat double",
    "defects": (
        "id bigint, table_name string, line_number int, contents string, error_message string"
    ),
}
