"""Finding and redacting secrets through a trigram inverted index, in DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.membership import annotate_matching
from tillbook.llm.trigrams import MATCH_ALL, Query, trigram_query
from tillbook.sources.scratch import materialize

PLACEHOLDER = "[SECRET]"


class Rule(NamedTuple):
    """A kind of secret: a Java regular expression that can't match empty text.

    The secret itself is ``secret_group``, which must end where the match does. A match whose secret
    is shorter than ``min_length`` is dropped, but still uses up its text.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of some common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\r\n]*)",
        1,
        16,
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,100}:([^\s/@]{1,200})(?=@)", 1, 4),
)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: the leftmost matches of each rule that don't overlap each other.

    A span has the ``kind``, the ``start`` and exclusive ``end`` of the whole match, and the
    ``secret_start``, all in code points from 0. Spans are ordered by start and then as the rules
    are. A rule runs only on the documents that the index admits, or on all if it has no mandatory
    trigram.

    A null or empty text has no spans. Each input row gives one row, whatever its ID, and other
    columns are ignored.
    """
    spans = F.transform(
        _find_spans(rules),
        lambda span: F.struct(
            *[
                span[name].alias(name)
                for name in ("kind", "start", "end", "secret_start")
            ]
        ),
    )
    rows = _with_candidate_rules(docs.select("doc_id", "text"), rules)
    return rows.select("row.doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """All documents with all their columns, and ``placeholder`` in ``text`` for every secret.

    Secrets that overlap share one placeholder. Texts without a secret, null ones included, stay
    exactly as they are.
    """
    text = F.col("row.text").cast("string")
    redacted = _let(
        _find_spans(rules),
        lambda spans: F.when(F.array_size(spans) == 0, text).otherwise(
            _redact_spans(F.make_valid_utf8(text), spans, placeholder)
        ),
    )
    rows = _with_candidate_rules(docs, rules)
    return rows.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """The postings ``(trigram, block, documents)`` of the lower-cased texts' byte trigrams.

    ``documents`` is a bitmap of the 64 IDs from ``64 * block`` on. Rows that share an ID share its
    bit, and null counts as 0. With ``trigrams``, only those are indexed.
    """
    texts = docs.select(
        _posting_id(F.col("doc_id")), F.lower("text").cast("binary").alias("bytes")
    )
    found = texts.select(
        "*",
        F.explode(F.expr("sequence(1, greatest(length(bytes) - 2, 1))")).alias("at"),
    ).select("posting_id", F.expr("string(substring(bytes, at, 3)) AS trigram"))
    is_wanted = (
        F.octet_length("trigram") == 3
        if trigrams is None
        else F.col("trigram").isin(*trigrams)
    )
    return (
        found.filter(is_wanted)
        .groupBy("trigram", F.shiftright("posting_id", 6).alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(posting_id & 63))) AS documents"))
    )


def search_index(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Each ``posting_id`` that satisfies any of the numbered queries, with their ``numbers``."""
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))
    blocks = index.groupBy("block").agg(postings.alias("postings"))

    def bitmap(query: Query) -> Column:
        def intersection(clause: frozenset[str]) -> Column:
            bitmaps = [
                F.try_element_at("postings", F.lit(trigram))
                for trigram in sorted(clause)
            ]
            return F.coalesce(reduce(lambda a, b: a.bitwiseAND(b), bitmaps), F.lit(0))

        return reduce(
            lambda a, b: a.bitwiseOR(b), map(intersection, sorted(query, key=sorted))
        )

    answers = {number: f"documents_{number}" for number in queries}
    numbers = [
        F.when(F.getbit(name, "bit") == 1, number) for number, name in answers.items()
    ]
    return (
        blocks.select(
            "block", *[bitmap(queries[n]).alias(name) for n, name in answers.items()]
        )
        .withColumn("bit", F.explode(F.expr("sequence(0, 63)")))
        .filter(f"getbit({' | '.join(answers.values())}, bit) = 1")
        .select(
            F.expr("shiftleft(block, 6) + bit AS posting_id"),
            F.array_compact(F.array(*numbers)).alias("numbers"),
        )
    )


def _posting_id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.try_cast("bigint"), F.lit(0)).alias("posting_id")


def _with_candidate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each document as the struct ``row``, with the ``numbers`` of indexed rules it may match."""
    rows = docs.select(_posting_id(F.col("doc_id")), F.struct("*").alias("row"))
    queries = {number: trigram_query(rule.pattern) for number, rule in enumerate(rules)}
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    if not indexed:
        return rows
    trigrams = {
        trigram for query in indexed.values() for clause in query for trigram in clause
    }
    candidates = search_index(build_trigram_index(docs, sorted(trigrams)), indexed)
    return annotate_matching(
        rows, materialize(candidates, "candidates"), ["posting_id"]
    )


def _find_spans(rules: Sequence[Rule]) -> Column:
    text, found = F.col("row.text").cast("string"), []
    for number, rule in enumerate(rules):
        is_candidate = (
            F.lit(True)
            if trigram_query(rule.pattern) == MATCH_ALL
            else F.coalesce(F.array_contains("numbers", number), F.lit(False))
        )
        matches = _find_rule_spans(F.make_valid_utf8(text), rule, number)
        found.append(
            F.when(is_candidate & text.rlike(rule.pattern), matches).otherwise(
                F.array()
            )
        )
    return F.sort_array(F.concat(*found))


def _find_rule_spans(text: Column, rule: Rule, number: int) -> Column:
    """A rule's spans. A match ends at the summed lengths of the matches and gaps up to it."""
    parts = F.struct(
        F.split(text, rule.pattern).alias("gaps"),
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("matches"),
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.secret_group).alias(
            "secrets"
        ),
    )

    def spans(part: Column) -> Column:
        def ends(length: Callable[[Column], Column]) -> Column:
            steps = F.transform(
                part["matches"], lambda m, i: length(part["gaps"][i]) + length(m)
            )
            return _prefix_scan(steps, lambda a, b: a + b)

        located = F.arrays_zip(
            part["matches"].alias("match"),
            part["secrets"].alias("secret"),
            ends(F.length).alias("end"),
            ends(F.octet_length).alias("end_byte"),
        ).cast("array<struct<match: string, secret: string, end: int, end_byte: int>>")
        return F.transform(
            F.filter(located, lambda m: F.length(m["secret"]) >= rule.min_length),
            lambda m: F.struct(
                (m["end"] - F.length(m["match"])).alias("start"),
                F.lit(number).alias("number"),
                F.lit(rule.kind).alias("kind"),
                m["end"].alias("end"),
                (m["end"] - F.length(m["secret"])).alias("secret_start"),
                F.struct(
                    (m["end_byte"] - F.octet_length(m["secret"])).alias("start"),
                    m["end_byte"].alias("end"),
                ).alias("secret_bytes"),
            ),
        )

    return _let(parts, spans)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Cut by bytes, which takes no longer at the end of a long text than at its start."""

    def assemble(data: Column, secrets: Column, covered: Column) -> Column:
        def lead_in(secret: Column, i: Column) -> Column:
            done = F.coalesce(F.get(covered, i - 1), F.lit(0))
            between = F.substring(data, done + 1, secret["start"] - done).cast("string")
            return F.when(
                secret["start"] >= done, F.concat(between, F.lit(placeholder))
            )

        rest = F.substring(data, F.element_at(covered, -1) + 1, F.length(data)).cast(
            "string"
        )
        return F.concat(F.array_join(F.transform(secrets, lead_in), ""), rest)

    return _let(
        F.sort_array(spans["secret_bytes"]),
        lambda secrets: _let(
            _prefix_scan(secrets["end"], F.greatest),
            lambda reach: _let(
                text.cast("binary"), lambda data: assemble(data, secrets, reach)
            ),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where lambdas use it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running results over a non-empty array of counts, by doubling: n log n steps, not n * n."""
    levels = F.sequence(F.lit(0), F.log2(F.array_size(values)).cast("int"))
    strides = F.transform(levels, lambda level: F.pow(2, level).cast("int"))
    return F.aggregate(
        strides,
        values,
        lambda partial, stride: F.transform(
            partial,
            lambda x, i: combine(x, F.coalesce(F.get(partial, i - stride), F.lit(0))),
        ),
    )
