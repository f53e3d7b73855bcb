"""Brute-force Python reference model of the star schema that applies requests sequentially."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

from tests.support.tables import load

KINDS = ("category", "payment", "insert", "update", "delete")
_TYPES = {
    "invoice_id": 7,
    "customer_id": 7,
    "gender": 6,
    "age": (3, 0),
    "category_id": 15,
    "quantity": (4, 0),
    "price": (8, 2),
    "payment_method_id": 11,
    "invoice_date": date,
    "shopping_mall": 25,
}


class RequestRejected(Exception):
    """Raised when a request fails validation. ``args`` holds the error code and message."""


def _require(condition: object, message: str, code: int | None = None) -> None:
    if not condition:
        raise RequestRejected(code, message)


def read_value(text: str | None, type_spec: object) -> object:
    if not text:
        return None
    if isinstance(type_spec, int):
        _require(len(text.encode()) <= type_spec, "INVALID_VALUE")
        return text
    text = text.strip(" ")
    if type_spec is date:
        _require(
            re.fullmatch(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", text), "INVALID_VALUE"
        )
        try:
            return datetime.strptime(text, "%d-%b-%Y").date()
        except ValueError:
            raise RequestRejected(None, "INVALID_VALUE") from None
    precision, scale = type_spec
    _require(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text), "INVALID_VALUE")
    unscaled = floor(abs(Fraction(text)) * 10**scale + Fraction(1, 2))
    _require(unscaled < 10**precision, "INVALID_VALUE")
    unscaled = -unscaled if text[0] == "-" else unscaled
    return Decimal(unscaled).scaleb(-scale) if scale else unscaled


def _check_rules(row: dict, code: int) -> None:
    for column, is_valid, message in (
        (
            "gender",
            lambda v: v in ("Male", "Female"),
            "Gender must be either Male or Female",
        ),
        ("age", lambda v: 0 <= v <= 100, "Age must be in the range of 0 - 100"),
        ("quantity", lambda v: v > 0, "Quantity must be greater than 0"),
        ("price", lambda v: v > 0, "Price must be greater than 0"),
    ):
        _require(
            row[column] is None or is_valid(row[column]),
            f"Invalid data: {message}",
            code,
        )


@dataclass
class Outcome:
    kind: str
    request: dict
    code: int | None = None
    message: str | None = None
    before: tuple | None = None
    after: tuple | None = None

    @property
    def seq(self) -> int:
        return self.request["seq"]


class SlowStar:
    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.sales = {row["invoice_id"]: row for row in load(data_dir, "invoices")}
        self.categories = dict(row.values() for row in load(data_dir, "categories"))
        self.payments = dict(row.values() for row in load(data_dir, "payment_methods"))
        self.outcomes: list[Outcome] = []

    @property
    def fact(self) -> list[tuple]:
        return [tuple(row.values()) for row in self.sales.values()]

    @property
    def changes(self) -> list[Outcome]:
        return [outcome for outcome in self.outcomes if outcome.message is None]

    def run(self, *kinds: str, up_to: float = float("inf")) -> SlowStar:
        outcomes = [
            Outcome(kind, request)
            for kind in kinds or KINDS
            for request in load(self.data_dir, f"{kind}_requests")
            if request["seq"] <= up_to
        ]
        for outcome in sorted(
            outcomes, key=lambda outcome: (outcome.seq, KINDS.index(outcome.kind))
        ):
            self.outcomes.append(self._call(outcome))
        return self

    def _call(self, outcome: Outcome) -> Outcome:
        try:
            _require(outcome.kind in KINDS, "UNKNOWN_KIND")
            before, after = getattr(self, f"_{outcome.kind}")(outcome.request)
        except RequestRejected as error:
            outcome.code, outcome.message = error.args
        else:
            if before:
                outcome.before = tuple(self.sales.pop(before["invoice_id"]).values())
            if after:
                outcome.after = tuple(after.values())
                self.sales[after["invoice_id"]] = after
        return outcome

    def _batches(self, table: str) -> list[list[dict]]:
        batches = defaultdict(list)
        for request in sorted(load(self.data_dir, table), key=lambda r: r["seq"]):
            unbatched_seq = request["seq"] if request["batch_id"] is None else None
            batches[request["batch_id"], unbatched_seq].append(request)
        return list(batches.values())

    def run_mixed_batches(self) -> list[tuple]:
        """Apply each mixed batch atomically and return one result tuple per batch.

        Each tuple holds the first ``seq``, batch ID, request count, commit status, ``seq`` and
        message of the first failure, and the net change in row count and revenue.
        """

        def get_revenue(row: tuple | None) -> Decimal:
            return row[5] * row[6] if row and None not in row[5:7] else Decimal(0)

        results = []
        for requests in self._batches("batch_requests"):
            snapshot = dict(self.sales), dict(self.categories), dict(self.payments)
            outcomes = [
                self._call(Outcome(request["kind"], request)) for request in requests
            ]
            batch_info = requests[0]["seq"], requests[0]["batch_id"], len(requests)
            if failure := next(
                (outcome for outcome in outcomes if outcome.message), None
            ):
                self.sales, self.categories, self.payments = snapshot
                self.outcomes.append(failure)
                results.append((*batch_info, False, failure.seq, failure.message, 0, 0))
            else:
                self.outcomes += outcomes
                revenue_delta = sum(
                    get_revenue(outcome.after) - get_revenue(outcome.before)
                    for outcome in outcomes
                )
                results.append(
                    (
                        *batch_info,
                        True,
                        None,
                        None,
                        len(self.sales) - len(snapshot[0]),
                        revenue_delta,
                    )
                )
        return results

    def run_batches(self) -> list[tuple]:
        """Apply each insert batch atomically.

        Return ``(first_seq, batch_id, n_requests, committed, rows_added)`` for each batch.
        """
        results = []
        for requests in self._batches("insert_requests"):
            batch_id = requests[0]["batch_id"]
            try:
                rows = [self._insert(request)[1] for request in requests]
                _require(
                    max(Counter(row["invoice_id"] for row in rows).values()) == 1,
                    "repeated",
                )
            except RequestRejected:
                rows = []
            self.sales |= {row["invoice_id"]: row for row in rows}
            results.append(
                (requests[0]["seq"], batch_id, len(requests), bool(rows), len(rows))
            )
        return results

    def _add_member(
        self, members: dict, fields: list, max_bytes: int, errors: tuple[str, str]
    ) -> tuple:
        member_id = read_value(fields[0], 7)
        name = read_value(fields[1], max_bytes)
        _require(member_id not in members, errors[0], -20001)
        _require(name is None or name not in members.values(), errors[1], -20001)
        _require(member_id is not None, "PRIMARY_KEY")
        members[member_id] = name
        return None, None

    def _category(self, request: dict) -> tuple:
        errors = "Invalid data: Category id exists", "Insert fail. Category name exist."
        fields = [request["category_id"], request["category_name"]]
        return self._add_member(self.categories, fields, 15, errors)

    def _payment(self, request: dict) -> tuple:
        errors = (
            "Invalid data: Payment method id exists",
            "Insert fail. Payment method exists.",
        )
        fields = [request["payment_method_id"], request["payment_method"]]
        return self._add_member(self.payments, fields, 11, errors)

    def _insert(self, request: dict) -> tuple:
        row = {
            column: read_value(request[column], spec) for column, spec in _TYPES.items()
        }
        category_exists = row["category_id"] in self.categories
        _require(category_exists, "Invalid data: Category ID does not exist", -20001)
        is_new = row["invoice_id"] not in self.sales
        _require(is_new, "Invalid data: Invoice ID already exists", -20001)
        _check_rules(row, -20001)
        _require(row["invoice_id"] is not None, "PRIMARY_KEY")
        payment_method_id = row["payment_method_id"]
        _require(
            payment_method_id is None or payment_method_id in self.payments,
            "FOREIGN_KEY",
        )
        return None, row

    def _stored(self, request: dict) -> dict:
        row = self.sales.get(read_value(request["invoice_id"], 7))
        _require(row, "Invalid data: Invoice ID does not exists", -20001)
        return row

    def _update(self, request: dict) -> tuple:
        raw_column = read_value(request["column_name"], 30) or ""
        raw_value = read_value(request["new_value"], 100)
        old_row = self._stored(request)
        column = raw_column.lower()
        _require(raw_column.isascii() and column in _TYPES, "UNKNOWN_COLUMN")
        value = read_value(raw_value, _TYPES[column])
        new_row = old_row | {column: value}
        _check_rules(new_row, -20002)
        if column == "invoice_id":
            _require(
                value is not None and self.sales.get(value, old_row) is old_row,
                "PRIMARY_KEY",
            )
        dimensions = {
            "category_id": self.categories,
            "payment_method_id": self.payments,
        }
        if column in dimensions:
            _require(value is None or value in dimensions[column], "FOREIGN_KEY")
        return old_row, new_row

    def _delete(self, request: dict) -> tuple:
        row = self._stored(request)
        category_exists = row["category_id"] in self.categories
        _require(category_exists, "Cannot delete: Category does not exist", -20001)
        payment_method_exists = row["payment_method_id"] in self.payments
        _require(
            payment_method_exists,
            "Cannot delete: Payment method does not exist",
            -20001,
        )
        return row, None
