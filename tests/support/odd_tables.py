"""Generate random tables of edge cases. All values, including malformed ones, are synthetic.

ID cardinality is kept low so that requests frequently conflict with, depend on or undo each other.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tillbook.schema import SALE_COLUMNS
from tillbook.sources.flat_files import HEADER

CATEGORIES = [
    ("1", "Books"),
    ("2", 'Bed, "Bath"'),
    ("3", "Books"),
    ("01", "books "),
    ("10", None),
    ("11", None),
    ("", ""),
]
PAYMENT_METHODS = [
    ("1", "Cash"),
    ("2", "Chèque"),
    ("3", None),
    ("4", "Cash"),
    ("9999999", "Tab"),
]

NUMBER_TEXTS = (
    "007|3.|.5|+2| 4 |25.5|100.49|100.5|-0.4|-.5|0|-1|0.004|0.005|999.5|9999.49|999999.994|"
    f"999999.995|12.344{'9' * 60}|{'0' * 90}1|{'9' * 50}|"
    "1e2|1,5|1 2|--1|.|+| |\t1|1\n|٣|NaN|0x1|1.2.3"
).split("|")
DATE_TEXTS = (
    "5-aug-2022| 29-Feb-2024 |01-JAN-0001|31-DEC-9999|10-OCT-1582|29-FEB-2023|29-FEB-1900|"
    "31-APR-2024|00-JAN-2024|01-JAN-0000|01-JAN-24|01-JUNE-2024|2024-01-01|001-JAN-2024|"
    "01-XYZ-2024|01-ſEP-2024|01-JAN-2024\n|1-JAN-2024 0:00| "
).split("|")

# Maps each column to (typical values, edge cases).
_STORED_VALUES = {
    "customer_id": (
        ["C1", "C1", "C1"] + [f"C{n}" for n in range(2, 40)],
        [None, "", "c1", "C1 "],
    ),
    "gender": (["Male", "Female"], [None, "", "male", "Male ", "A\r\nB"]),
    "age": ([18, 25, 26, 34, 61], [None, 0, 5, 100, 101, -1, -15, 2**31 - 1, -(2**31)]),
    "category_id": (["1", "2", "3"], [None, "", "01", "10", "11", "4", "20", "21"]),
    "quantity": ([1, 2, 3], [None, 0, -2, 9999]),
    "price": (
        [Decimal(text) for text in ("10.50", "600.00", "0.50", "12.34", "15.01")],
        [None, *map(Decimal, ("0.00", "-0.50", "-24.90", "999999.99", "100.00"))],
    ),
    "payment_method_id": (["1", "2"], [None, "", "3", "4", "5", "20", "21"]),
    "invoice_date": (
        [date(2023, 1, 31) + timedelta(days=29 * n) for n in range(25)],
        [
            None,
            date(1, 1, 1),
            date(1582, 10, 10),
            date(2020, 2, 29),
            date(9999, 12, 31),
        ],
    ),
    "shopping_mall": (
        ["North", "South, East", '"Old" Yard'],
        [
            None,
            "",
            "north",
            "Tülvenk",
            "Tu\N{COMBINING DIAERESIS}lvenk",
            "星😀" * 15,
            "～",
            "a\nb",
        ],
    ),
    "category": (["Books", 'Bed, "Bath"', "Toys"], [None, "", "books ", "😀", "～"]),
    "payment_method": (["Cash", "Chèque", "Card"], [None, "", "cash"]),
}
_INPUT_TEXTS = {
    "customer_id": (["C1", "C2", "C3"], ["C1234567", "ÇÇÇÇ", " "]),
    "gender": (["Male", "Female"], ["male", "Male ", "Female "]),
    "age": (["0", "30", "100"], NUMBER_TEXTS),
    "category_id": (["1", "2", "20", "21"], ["01", "10", "4", "1 ", "x" * 16]),
    "quantity": (["1", "2"], NUMBER_TEXTS),
    "price": (["9.99", "600", "10.50"], NUMBER_TEXTS),
    "payment_method_id": (["1", "2", "20", "21"], ["3", "5", "x" * 12]),
    "invoice_date": (["05-AUG-2022", "1-JAN-2025"], DATE_TEXTS),
    "shopping_mall": (
        ["North", "South, East", '"Old" Yard'],
        ["星" * 8, "星" * 9, '"', '""', "a\\"],
    ),
    "category": (["Books", 'Bed, "Bath"', "Toys"], ["x" * 16, "books "]),
    "payment_method": (["Cash", "Chèque"], ["Chèque Card", "cash"]),
}
_FLAT_COLUMNS = HEADER.split(",")
_LINE_CORRUPTIONS = (
    lambda line: line[: len(line) // 2],
    lambda line: line + ",",
    lambda line: line + "\r",
    lambda line: f"{line}\n{line}",
    lambda line: '"' + line,
    lambda line: line.replace(",", ";"),
    lambda line: line.replace(",", ', "x"', 1),
    lambda line: line + "x" * 3000,
    lambda line: '"' + 'a""' * 3000 + '"' + "," * 9,
    lambda line: "\N{ZERO WIDTH NO-BREAK SPACE}" + line,
    lambda line: HEADER,
    lambda line: "",
    lambda line: " ",
    lambda line: "," * 9,
)


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int, n_ids: int, hot_share: float) -> None:
        super().__init__(seed)
        self.n_ids, self.hot_share = n_ids, hot_share

    def either(
        self, typical_values: list, edge_cases: list, edge_rate: float
    ) -> object:
        return self.choice(edge_cases if self.random() < edge_rate else typical_values)

    def invoice_id(self) -> str | None:
        number = 0 if self.random() < self.hot_share else self.randrange(self.n_ids)
        return self.either([f"I{number}"], [None, "", "i1", "I1 ", "I1234567"], 0.04)

    def stored(self, columns: list[str]) -> list:
        return [self.either(*_STORED_VALUES[column], 0.15) for column in columns[1:]]

    def text(self, column: str, edge_rate: float = 0.06) -> str | None:
        if column == "invoice_id":
            return self.invoice_id()
        return self.either(
            [self.either(*_INPUT_TEXTS[column], edge_rate)], [None, ""], edge_rate
        )

    def calls(self, count: int, make_args) -> list[tuple]:
        """Generate requests with ``seq`` collisions across tables and times around a DST change."""
        rows = []
        for position in self.sample(range(-600, 600), count):
            timestamp = datetime(2024, 3, 10, 2) + timedelta(
                hours=self.choice([-24, -1, 0, 1, 23, 24, 25]),
                microseconds=self.choice([0, 0, 1, -1]),
            )
            rows.append(
                (position * 2**52, *make_args(), self.either([timestamp], [None], 0.05))
            )
        return rows

    def update(self) -> list:
        column = self.choice([*SALE_COLUMNS, "invoice_id", "category_id"])
        name = self.either(
            [column], [column.upper(), None, "", "age ", "prıce", "a" * 31], 0.1
        )
        return [
            self.invoice_id(),
            name,
            self.either([self.text(column, 0.15)], ["1" * 101], 0.01),
        ]

    def member(self) -> list:
        return [
            self.either(
                [str(self.randrange(15, 40))], [None, "", "1", "01", "12345678"], 0.2
            ),
            self.either(
                [f"N{self.randrange(25)}"],
                [None, "", "Books", "Cash", "é" * 6, "20"],
                0.3,
            ),
        ]

    def mixed_call(self) -> list:
        """Generate the fields of a request for a mixed batch.

        Most requests are valid so that batches can commit. Fields that belong to other request
        kinds are populated too.
        """
        kinds = ["category", "payment", *["insert", "delete"] * 2, *["update"] * 4]
        kind = self.either(kinds, [None, "", "Insert", "delete "], 0.02)
        sale = {column: self.text(column, 0.01) for column in SALE_COLUMNS}
        member_id, name = self.member()
        if kind in ("category", "payment"):
            sale["category_id"] = sale["payment_method_id"] = member_id
        batch_id = self.either([self.randrange(500)], [None], 0.2)
        return [kind, *sale.values(), *self.update()[1:], name, name, batch_id]

    def line(self) -> str:
        fields = [self.text(column) or "" for column in _FLAT_COLUMNS]
        quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        line = ",".join(
            quoted_field if set(field) & set(',"') or self.random() < 0.1 else field
            for field, quoted_field in zip(fields, quoted_fields)
        )
        return self.choice(_LINE_CORRUPTIONS)(line) if self.random() < 0.25 else line

    def search(self) -> list:
        column = self.choice(SALE_COLUMNS)
        value = self.text(column, 0.2)
        return [
            self.either([column, column.title()], [None, "1=1 OR age", " age"], 0.1),
            self.either(
                ["=", "=", "!=", "<>", "^=", "<", "<=", ">", ">="],
                [None, "==", "= "],
                0.1,
            ),
            value if len(value or "") < 20 else "12.345",
        ]


def generate_edge_case_tables(
    seed: int, n_ids: int = 300, hot_share: float = 0.1
) -> dict[str, list[tuple]]:
    """Generate all input tables.

    About ``hot_share`` of the invoice IDs in feeds and requests are the hot key ``I0``.
    """
    generator = _EdgeCaseGenerator(seed, n_ids, hot_share)
    invoice_ids = [f"I{number}" for number in range(n_ids * 2 // 3)] + ["", "I1234567"]
    invoices = [
        (invoice_id, *generator.stored(SALE_COLUMNS)) for invoice_id in invoice_ids
    ]
    invoices += [(f"D{n}", *generator.choice(invoices[:8])[1:]) for n in range(12)]
    staged = [
        (generator.invoice_id(), *generator.stored(_FLAT_COLUMNS)) for _ in range(200)
    ]
    file_names = ["a.csv", "A.csv", "", "dir/b=1 %20.csv", "_hidden"]
    return {
        "invoices": invoices,
        "categories": CATEGORIES,
        "payment_methods": PAYMENT_METHODS,
        "staged_invoices": staged + generator.choices(staged, k=80),
        "import_lines": [
            (n, generator.choice(file_names), generator.line()) for n in range(400)
        ],
        "insert_requests": generator.calls(
            300,
            lambda: [
                *map(generator.text, SALE_COLUMNS),
                generator.either([generator.randrange(150)], [None], 0.2),
            ],
        ),
        "update_requests": generator.calls(700, generator.update),
        "delete_requests": generator.calls(200, lambda: [generator.invoice_id()]),
        "category_requests": generator.calls(80, generator.member),
        "payment_requests": generator.calls(80, generator.member),
        "search_requests": [(n, *generator.search()) for n in range(150)],
        "batch_requests": generator.calls(1000, generator.mixed_call),
    }
