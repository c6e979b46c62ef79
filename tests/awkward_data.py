"""Generate small input tables in which nearly every row is an edge case.

All data, including the corrupted text, is synthetic. Values are drawn from small pools to produce
key collisions, duplicate rows, many changes per key, and geometries that touch in every way.
"""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from salesmart.model import PLACE_COLUMNS, PRODUCT_COLUMNS
from tests.support import build_arrow_table, change, square, way

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "na",
    " x ",
    'say "hi"',
    '"',
    "a,b",
    "a\tb",
    "a\nb",
    "é\\",
    "#1",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "$",
    "-",
    "1e3",
    "1.2.3",
    "12 €",
    "($5)",
    "١٢",
    "5\n",
    "\t5",
    "- 5",
    "$ 5 ",
    "+.5",
    "-$7.",
    "0.00005",
    "-0.00004",
    "1,0,0",
    "100000000000000",
    "99999999999999.99995",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "2.5",
    "2.",
    " 3 ",
    "+4",
    "007",
    "-2",
    "2147483648",
    "1 pcs",
    "4\t",
]
EDGE_CASE_DATES = [
    None,
    "",
    "NaN",
    "2021-03-05",
    "Sep 9, 2021",
    "February 29, 2021",
    "MARCH 05, 2021",
    "Mayo 1, 2021",
    "x, may 1, 2021",
    "May 1, 2021 ",
    "May 1, 21",
    "May 0, 2021",
    "December 31, 2018",
    "January 1, 2021",
]
COSTS = [
    None,
    "free",
    "1.2.3",
    "$0",
    "25",
    "25.004",
    "25.00004",
    "-$40.5",
    "USD 1,200.50",
    "$300",
]
CITIES = [
    "Élan",
    "ÉLAN",
    " Élan",
    "Elan",
    "Eland",
    "Oakby",
    "Oakbury",
    "Ab",
    "",
    "NA",
    None,
]
STATES = ["North", "North", "north ", "South", None]
COUNTRIES = ["Canada", "Canada", "United States", "Germany", None]
POSTCODES = ["a1 b2", "A1B2", "123-4", "123", "-9", "", "0123", None]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def key(self, max_key: int) -> str | None:
        return self.mostly(
            str(self.random.randint(1, max_key)), [None, "01", "1 ", "NaN", "", "1.1"]
        )

    def amount(self) -> str | None:
        return self.mostly(
            f"${self.random.randint(-500, 300000) / 100:,.2f}", EDGE_CASE_AMOUNTS
        )

    def day(self, *days: int) -> str | None:
        value = date(
            self.pick([2020, 2021, 2022]), self.pick([1, 2, 3, 12]), self.pick(days)
        )
        return self.mostly(f"{value:%A, %B} {value.day}, {value.year}", EDGE_CASE_DATES)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + [rows[0]] * 3
        return self.random.sample(rows, len(rows))

    def order(self) -> str | None:
        return self.mostly(
            f"SO{self.random.randint(1, 120)}", [None, "", "SO1.1", "SO1"]
        )

    def sale(self) -> dict:
        return {
            "sales_order_number": self.order(),
            "order_date": self.day(1, 3, 15, 28),
            "product_key": self.key(14),
            "reseller_key": self.key(70),
            "employee_key": self.key(11),
            "sales_territory_key": self.key(4),
            "quantity": self.mostly(str(self.random.randint(0, 9)), EDGE_CASE_NUMBERS),
            **{
                name: self.amount()
                for name in ("unit_price", "sales_amount", "cost_amount")
            },
        }

    def product(self, key: str | None) -> dict:
        text_fields = {name: self.pick(EDGE_CASE_STRINGS) for name in PRODUCT_COLUMNS}
        return text_fields | {"product_key": key, "standard_cost": self.pick(COSTS)}

    def place(self, *columns: str) -> dict:
        return dict(zip(columns, map(self.pick, (CITIES, STATES, COUNTRIES))))

    def address(self) -> str:
        return ", ".join(filter(None, self.place(*PLACE_COLUMNS).values()))

    def position(self, *columns: str, missing: float = 0.1) -> dict:
        return {
            name: self.mostly(self.random.randint(-4, 8) / 8, [None], missing)
            for name in columns
        }

    def change(self, change_id: int) -> dict:
        entity = self.mostly(
            self.pick(["Sales", "Sales", "Product"]),
            ["Reseller", "SalesOrders", "CostBreaks", "CostBreaks", "sales"],
        )
        kind = self.mostly(
            self.pick(["insert", "update", "update"]), ["delete"] * 5 + ["merge"], 0.2
        )
        if entity == "Sales":
            row = self.sale() | {"sales_order_key": "wrong", "product_key": self.key(2)}
            row["sales_order_number"] = self.mostly(
                f"SO{self.random.randint(1, 6)}", [None, "SO999"]
            )
            old_key = self.mostly(
                f"SO{self.random.randint(1, 9)}.{self.key(2) or ''}", [None, "."]
            )
        elif entity == "Product":
            row = self.product(self.key(9)) | {"cost_break_id": "9"}
            old_key = self.key(9)
        else:
            kind, row = "delete", None
            old_key = self.order() if entity == "SalesOrders" else self.key(9)
        return change(change_id, entity, kind, old_key, self.mostly(row, [None]))

    def member(self) -> dict | None:
        x = self.random.randint(-2, 3) / 4
        y = self.random.randint(-2, 3) / 4
        size = self.pick([0.25, 0.5])
        random_points = [
            (self.random.randint(-2, 4) / 4, self.random.randint(-2, 4) / 4)
            for _ in range(5)
        ]
        points = self.mostly(
            square(x, y, size),
            [random_points, random_points[:3], random_points[:2], []],
            0.4,
        )
        points = self.pick(
            [points, points[::-1], points[:-1], [None, *points, (0.0, None)]]
        )
        role = self.mostly("outer", ["inner", None], 0.2)
        kind = self.mostly("way", ["node"])
        member = way(*points, role=role, kind=kind)
        return self.mostly(member, [None, member | {"points": None}])

    def feature(self, city_tag: str) -> dict:
        place = self.place(city_tag, "area_name", "country")
        tags = {
            city_tag: place.pop(city_tag),
            "addr:postcode": self.pick(POSTCODES),
            "boundary": self.pick(["administrative", "postal_code"]),
        }
        admin_level = self.mostly(4, [6, None])
        return place | {
            "area_admin_level": admin_level,
            "tags": self.mostly(tags, [None, {}]),
        }

    def tables(self) -> dict[str, list[dict]]:
        def make_keys(count: int, *extra_keys: str) -> list[str]:
            return [*map(str, range(1, count + 1)), *extra_keys]

        def pick_employee_id() -> str | None:
            return self.pick(["001", "002", "003", "004", "1", "ü", "", None])

        def make_text_fields(*columns: str) -> dict:
            return {name: self.pick(EDGE_CASE_STRINGS) for name in columns}

        tables_allowing_duplicates = {
            "reseller_sales": [self.sale() for _ in range(700)],
            "products": [self.product(key) for key in make_keys(13, "NaN", "")],
            "territories": [
                {
                    "sales_territory_key": key,
                    "country": self.pick(COUNTRIES),
                    **make_text_fields("territory_group"),
                }
                for key in make_keys(5)
            ],
            "resellers": [
                {
                    "reseller_key": key,
                    "city_shape": self.pick([None, None, "", "POINT(1 2)"]),
                }
                | make_text_fields("reseller_name")
                | self.place(*PLACE_COLUMNS)
                | self.position("latitude", "longitude", missing=0.4)
                for key in make_keys(69)
            ],
            "salespeople": [
                {
                    "employee_key": key,
                    "employee_id": pick_employee_id(),
                    **make_text_fields("salesperson_name"),
                }
                for key in make_keys(10, "01", "boss")
            ],
            "salesperson_territories": [
                {"employee_key": self.key(11), "sales_territory_key": self.key(5)}
                for _ in range(18)
            ],
            "sales_targets": [
                {
                    "employee_id": pick_employee_id(),
                    "target_amount": self.amount(),
                    "target_month": self.day(1, 1, 1, 1, 15),
                }
                for _ in range(150)
            ],
            "change_log": [self.change(i * 7 - 300) for i in range(300)],
            "address_nodes": [
                {
                    "node_id": i,
                    **self.feature("addr:city"),
                    **self.position("lon", "lat"),
                }
                for i in range(400)
            ],
        }
        return {
            name: self.with_copies(rows)
            for name, rows in tables_allowing_duplicates.items()
        } | {
            "gazetteer": [
                {"place_id": i - 9, "importance": self.pick([None, 0.5, 0.5, -1.0])}
                | self.place("city", "state_province", "country")
                | self.position("latitude", "longitude")
                for i in range(70)
            ],
            "map_relations": [
                {
                    "relation_id": i - 9,
                    "members": self.mostly(
                        [self.member() for _ in range(i % 4)], [None]
                    ),
                    **self.feature("name"),
                }
                for i in range(120)
            ],
            "address_texts": [
                {
                    "text_id": i,
                    "address_text": self.mostly(self.address(), EDGE_CASE_STRINGS, 0.3),
                }
                for i in range(60)
            ],
        }


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all input tables to a folder and return its path."""
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        pq.write_table(build_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write an empty version of every input table to a folder and return its path."""
    for name in _EdgeCaseGenerator(0).tables():
        pq.write_table(build_arrow_table(name, []), folder / f"{name}.parquet")
    return str(folder)
