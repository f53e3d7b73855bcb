"""Finding sales by one comparison of a column with a typed-in value.

Columns and comparisons are looked up in fixed lists, and the value is parsed as data, so no search
text ever becomes code. Text compares by bytes, numbers unrounded, and null matches nothing.

Many searches are never tried one by one. Their values, the bounds, are sorted per column, and a
sale's place among the bounds tells which searches it matches. Cost therefore follows the matches.
"""

from __future__ import annotations

import json
import operator
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.distributed.groups import with_group_totals
from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.ordering import with_running_columns
from tillbook.functions import rules
from tillbook.functions.measures import MONEY, amount_sum, money_or_zero
from tillbook.functions.parsing import (
    COMPARABLE_NUMBER,
    blank_to_null,
    comparable_number,
    parse_date,
    sale_column,
)
from tillbook.schema import SALE_COLUMNS, SALE_FIELDS, Date, Number, Text
from tillbook.session import get_shuffle_partitions
from tillbook.sources.layout import MONTH_COLUMN, month_partition
from tillbook.sources.scratch import materialize

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "^=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
# The comparisons that hold for a value below, at and above the bound.
_BELOW, _AT, _ABOVE = (
    [sign for sign, holds in COMPARISONS.items() if holds(side, 0)]
    for side in (-1, 0, 1)
)
_MONTH_COMPARISONS = {"=": "=", "<": "<=", "<=": "<=", ">": ">=", ">=": ">="}
_FIELDS = {field.name: field for field in SALE_FIELDS}
_VALUE_KEY_COLUMNS = ["column", "number", "text"]

MAX_SEARCHES_IN_PLAN = 10_000


def validate_searches(searches: DataFrame) -> DataFrame:
    """Add ``column``, the ``reason`` why a search is refused, if it is, and its bound.

    The bound is ``text`` for a text column. For the others it is the whole ``number`` of
    thousandths or of days. A blank value is no reason to refuse a search, but gives no bound.
    """
    column = F.col("column")
    value = F.col("search_value")

    def holds(kind: type) -> Column:
        return column.isin(
            [field.name for field in SALE_FIELDS if isinstance(field, kind)]
        )

    number = F.when(holds(Number), (comparable_number(value) * 1000).cast("bigint"))
    reason = (
        F.when(column.isNull(), rules.UNKNOWN_COLUMN)
        .when(
            ~F.col("comparison").isin(*COMPARISONS).eqNullSafe(True),
            rules.UNKNOWN_COMPARISON,
        )
        .when(
            F.expr("search_value != '' AND text IS NULL AND number IS NULL"),
            rules.INVALID_VALUE,
        )
    )
    return (
        searches.withColumn("column", sale_column(F.col("column_name")))
        .withColumn("text", F.when(holds(Text), blank_to_null(value)))
        .withColumn("number", number.when(holds(Date), F.unix_date(parse_date(value))))
        .withColumn("reason", reason)
    )


def get_rejected_searches(searches: DataFrame) -> DataFrame:
    """The searches that can't be run as written, each with its ``reason``."""
    return (
        validate_searches(searches)
        .filter("reason IS NOT NULL")
        .select(*searches.columns, "reason")
    )


def find_sales(
    sales: DataFrame, column: str, comparison: str, value: str | None
) -> DataFrame:
    """Run one search as a filter that reaches the files; raise ``ValueError`` if it is refused.

    On a fact that is laid out by month, a search by date also skips the other months' folders.
    """
    sent = {"column_name": column, "comparison": comparison, "search_value": value}
    search = sales.sparkSession.range(0, 1, 1, 1).withColumns(
        {name: F.lit(text).cast("string") for name, text in sent.items()}
    )
    checked = validate_searches(search).first()
    if checked.reason:
        raise ValueError(f"{checked.reason}: {column!r} {comparison!r} {value!r}")
    if not value:
        return sales.filter(F.lit(False)).select(*SALE_COLUMNS)

    bound = _bound_literal(checked.column, _get_bound(checked))
    matches = sales.filter(COMPARISONS[comparison](F.col(checked.column), bound))
    by_month = checked.column == "invoice_date" and MONTH_COLUMN in sales.columns
    if by_month and comparison in _MONTH_COMPARISONS:
        in_reach = COMPARISONS[_MONTH_COMPARISONS[comparison]]
        matches = matches.filter(in_reach(F.col(MONTH_COLUMN), month_partition(bound)))
    return matches.select(*SALE_COLUMNS)


def run_searches(
    sales: DataFrame, searches: DataFrame, max_in_plan: int = MAX_SEARCHES_IN_PLAN
) -> DataFrame:
    """One row per usable search and sale that it matches: ``search_id`` and the ten columns.

    The bounds of up to ``max_in_plan`` searches travel with one scan, which shuffles nothing. More
    are sorted together with the fact's values.
    """
    usable = _get_runnable_searches(searches)
    first = usable.limit(max_in_plan + 1).collect()
    matches = (
        _scan(sales, first)
        if 0 < len(first) <= max_in_plan
        else _join_by_rank(sales, usable)
    )
    return matches.select("search_id", *SALE_COLUMNS)


def summarise_searches(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Each search's ``reason`` for refusal, if any, and the number and amount of its matches.

    Both come from running totals over each column's distinct values, so no match is produced.
    """
    usable = _get_runnable_searches(searches)
    measures = {
        "sales": F.count("is_sale"),
        "priced": F.count_if(F.expr("quantity IS NOT NULL AND price IS NOT NULL")),
        "amount": money_or_zero(amount_sum()),
    }
    totals = skew_aware_join(
        usable,
        _cumulative_totals_by_value(sales, usable, measures),
        _VALUE_KEY_COLUMNS,
        "inner",
    ).select(
        "search_id",
        _sum_matching_ranges("sales").alias("n_matches"),
        F.when(
            _sum_matching_ranges("priced") > 0,
            _sum_matching_ranges("amount").cast(MONEY),
        ).alias("amount"),
    )
    outcomes = validate_searches(searches).select("search_id", "reason")
    return outcomes.join(totals, "search_id", "left").fillna({"n_matches": 0})


def _get_runnable_searches(searches: DataFrame) -> DataFrame:
    """The searches that may match. Of ``number`` and ``text``, the unused one is a constant."""
    usable = validate_searches(searches).filter("reason IS NULL AND search_value != ''")
    return usable.select("search_id", "comparison", *_VALUE_KEY_COLUMNS).fillna(
        {"text": "", "number": 0}
    )


def _get_bound(search: Row) -> str | int:
    return search.text if isinstance(_FIELDS[search.column], Text) else search.number


def _bound_literal(column: str, bound: str | int) -> Column:
    """A bound as a literal that its column can be compared with."""
    if isinstance(_FIELDS[column], Date):
        return F.date_from_unix_date(F.lit(bound))
    if isinstance(_FIELDS[column], Number):
        return F.lit(Decimal(bound).scaleb(-3)).cast(COMPARABLE_NUMBER)
    return F.lit(bound)


def _search_value_sql(column: str) -> str:
    """SQL for a column's value as the ``number`` and ``text`` that its bounds have."""
    field = _FIELDS[column]
    if isinstance(field, Text):
        return f"0L, {column}"
    if isinstance(field, Date):
        return f"bigint(unix_date({column})), ''"
    return f"bigint({column} * 1000), ''" if field.decimals else f"{column} * 1000L, ''"


def _array_literal(values: Sequence[str] | Sequence[int]) -> Column:
    """A constant array, handed over as one piece of text however long it is."""
    kind = "string" if isinstance(values[0], str) else "bigint"
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _scan(sales: DataFrame, searches: Sequence[Row]) -> DataFrame:
    """Find each value's ``place`` among its column's bounds by bisection, one projection a step.

    The columns' bounds lie in one list, each run followed by a gap. Place 2i + 1 is at entry i,
    and 2i just below it. The plan has the same size however many columns are searched.
    """
    by_column = defaultdict(list)
    for search in searches:
        by_column[search.column].append(search)
    bounds, runs = [], {}
    for column, own in by_column.items():
        distinct = sorted({(column, search.number, search.text) for search in own})
        runs[column] = range(len(bounds), len(bounds) + len(distinct))
        bounds += [*distinct, (None, 0, "")]
    _, numbers, texts = zip(*bounds)
    numbers = _array_literal(numbers)
    texts = _array_literal(texts)

    cells = ", ".join(
        f"{run.start}, {run.stop}, {_search_value_sql(column)}"
        for column, run in runs.items()
    )
    rows = sales.filter(
        reduce(
            operator.or_, [_pushdown_predicate(*group) for group in by_column.items()]
        )
    )
    rows = rows.selectExpr(
        "*", f"stack({len(runs)}, {cells}) AS (at, stop, number, text)"
    )
    rows = rows.dropna(subset=["number", "text"])
    at, stop, number, text = map(F.col, ("at", "stop", "number", "text"))
    for power in reversed(range(max(map(len, runs.values())).bit_length())):
        probe = at + (2**power - 1)
        is_below = (probe < stop) & ((numbers[probe] < number) | (texts[probe] < text))
        rows = rows.withColumn("at", F.when(is_below, probe + 1).otherwise(at))
    is_at = (at < stop) & (numbers[at] == number) & (texts[at] == text)
    placed = rows.withColumn("place", 2 * at + is_at.cast("int"))
    return placed.withColumn(
        "search_id", F.explode(_matching_ids(searches, bounds, runs))
    )


def _pushdown_predicate(column: str, searches: Sequence[Row]) -> Column:
    """A condition that reaches the files and holds wherever any of a column's searches does."""
    value, conditions = F.col(column), []
    if lower := [
        _get_bound(search) for search in searches if search.comparison in _ABOVE
    ]:
        conditions.append(value >= _bound_literal(column, min(lower)))
    if upper := [
        _get_bound(search) for search in searches if search.comparison in _BELOW
    ]:
        conditions.append(value <= _bound_literal(column, max(upper)))
    if exact := [_get_bound(search) for search in searches if search.comparison == "="]:
        conditions.append(
            value.between(
                _bound_literal(column, min(exact)), _bound_literal(column, max(exact))
            )
        )
    return reduce(operator.or_, conditions)


def _matching_ids(
    searches: Sequence[Row], bounds: list[tuple], runs: dict[str, range]
) -> Column:
    """The IDs of the searches that match at ``place``.

    Searches that match from a place on, up to a place or at one place are each sorted by it, so
    that the matching ones are a slice.
    """
    place_of = {bound: 2 * i + 1 for i, bound in enumerate(bounds)}
    from_place, up_to_place, at_place = [], [], []
    for search in searches:
        own = place_of[search.column, search.number, search.text]
        strict = search.comparison not in _AT
        if search.comparison in _ABOVE:
            from_place.append((own + strict, search.search_id))
        if search.comparison in _BELOW:
            up_to_place.append((own - strict, search.search_id))
        if search.comparison == "=":
            at_place.append((own, search.search_id))

    slices = []
    for entries in filter(None, (from_place, up_to_place, at_place)):
        (keys, ids), starts, lengths = zip(*sorted(entries)), [], []
        for places in (range(2 * run.start, 2 * run.stop + 2) for run in runs.values()):
            for place in places:
                start = bisect_left(keys, places[0] if entries is from_place else place)
                end = bisect_right(
                    keys, places[-1] if entries is up_to_place else place
                )
                starts.append(start + 1)
                lengths.append(end - start)
        start, length = (
            _array_literal(table)[F.col("place")].cast("int")
            for table in (starts, lengths)
        )
        slices.append(F.slice(_array_literal(ids), start, length))
    return F.concat(*slices)


def _unpivot_searched_columns(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Each sale once for every searched column in which it has a value, with that ``_POINT``."""
    columns = sorted(
        row.column for row in searches.select("column").distinct().collect()
    )
    cells = [f"'{column}', {_search_value_sql(column)}" for column in columns] or [
        "'', bigint(NULL), ''"
    ]
    stack = f"stack({len(cells)}, {', '.join(cells)}) AS (column, number, text)"
    return sales.selectExpr("*", "true AS is_sale", stack).dropna(
        subset=_VALUE_KEY_COLUMNS
    )


def _cumulative_totals_by_value(
    sales: DataFrame, searches: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    """Each distinct value or bound with its measures, their sums ``_so_far`` and ``_in_all``."""
    points = union_all(
        [
            _unpivot_searched_columns(sales, searches),
            searches.select(*_VALUE_KEY_COLUMNS),
        ]
    ).groupBy(*_VALUE_KEY_COLUMNS)
    points = materialize(
        points.agg(*[m.alias(name) for name, m in measures.items()]), "points"
    )
    in_all = {f"{name}_in_all": F.sum(name) for name in measures}
    so_far = {f"{name}_so_far": F.col(name) for name in measures}
    points = with_group_totals(points, _VALUE_KEY_COLUMNS[:1], in_all)
    return with_running_columns(
        points, _VALUE_KEY_COLUMNS[:1], _VALUE_KEY_COLUMNS[1:], totals=so_far
    )


def _bound_ranges(measure: str) -> list[tuple[Column, Column, Column]]:
    """Below, at and above a search's bound: if it matches, and the running sum at both ends."""
    so_far = F.col(f"{measure}_so_far")
    edges = [F.lit(0), so_far - F.col(measure), so_far, F.col(f"{measure}_in_all")]
    sides = [F.col("comparison").isin(signs) for signs in (_BELOW, _AT, _ABOVE)]
    return list(zip(sides, edges, edges[1:]))


def _sum_matching_ranges(measure: str) -> Column:
    return sum(
        F.when(holds, end - start).otherwise(0)
        for holds, start, end in _bound_ranges(measure)
    )


def _join_by_rank(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Rank the fact's distinct values, and join each search to the ranks that it matches.

    Every rank has a sale, so there are no more such pairs than matches. Long stretches of ranks
    are cut into pieces and spread over the tasks before they are spelled out.
    """
    piece = 10_000
    has_sales = F.least(F.count("is_sale"), F.lit(1))
    ranks = materialize(
        _cumulative_totals_by_value(sales, searches, {"n": has_sales}), "ranks"
    )
    stretches = [
        F.when(
            holds,
            F.struct((start + 1).cast("bigint").alias("first"), end.alias("last")),
        )
        for holds, start, end in _bound_ranges("n")
    ]
    wanted = (
        skew_aware_join(searches, ranks, _VALUE_KEY_COLUMNS, "inner")
        .select("search_id", "column", F.inline(F.array(*stretches)))
        .filter("first <= last")
        .withColumn("start", F.explode(F.expr(f"sequence(first, last, {piece})")))
        .repartition(get_shuffle_partitions(sales.sparkSession), "search_id", "start")
        .withColumn(
            "rank",
            F.explode(F.expr(f"sequence(start, least(last, start + {piece - 1}))")),
        )
    )
    ranked = ranks.filter("n > 0").selectExpr(*_VALUE_KEY_COLUMNS, "n_so_far AS rank")
    cells = skew_aware_join(
        _unpivot_searched_columns(sales, searches), ranked, _VALUE_KEY_COLUMNS, "inner"
    )
    wanted = materialize(wanted.select("search_id", "column", "rank"), "wanted-ranks")
    return skew_aware_join(cells, wanted, ["column", "rank"], "inner")
