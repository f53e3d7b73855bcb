"""Validate requests to insert dimension members, enforcing unique IDs and unique names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.claims import find_losing_contenders
from tillbook.distributed.joins import skew_aware_join
from tillbook.functions import rules
from tillbook.functions.parsing import coerce
from tillbook.schema import Dimension

_EXPLODE_KEYS_EXPR = (
    "explode(if(name_key IS NULL, array(id_key), array(id_key, name_key))) AS key"
)


def _with_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ID and name keys in a shared key space. A null name has no key, so it never collides."""
    return df.selectExpr(
        "*",
        f"'id ' || {dimension.id_column} AS id_key",
        f"'name ' || {dimension.name_column} AS name_key",
    )


def validate_member_requests(
    members: DataFrame, requests: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the requests with ``sent_id``, ``sent_name`` and an ``error_message`` if rejected."""
    raw_requests = requests.selectExpr(
        "*",
        f"{dimension.id_column} AS sent_id",
        f"{dimension.name_column} AS sent_name",
    )
    calls = _with_keys(coerce(raw_requests, dimension.fields), dimension)
    existing_keys = (
        _with_keys(members, dimension).selectExpr(_EXPLODE_KEYS_EXPR).distinct()
    )

    candidates = calls.filter("bad_columns IS NULL AND id_key IS NOT NULL")
    for key in ("id_key", "name_key"):
        candidates = skew_aware_join(
            candidates, existing_keys.toDF(key), key, "left_anti"
        )
    claims = candidates.selectExpr("seq AS turn", _EXPLODE_KEYS_EXPR)
    accepted_claims = claims.join(find_losing_contenders(claims), "turn", "left_anti")

    key_owners = accepted_claims.selectExpr("key", "false", "turn").union(
        existing_keys.selectExpr("key", "true", "NULL")
    )
    for prefix in ("id", "name"):
        lookup = key_owners.toDF(f"{prefix}_key", f"{prefix}_stored", f"{prefix}_turn")
        calls = skew_aware_join(calls, lookup, f"{prefix}_key")
    error = (
        F.when(F.col("bad_columns").isNotNull(), rules.INVALID_VALUE)
        .when(F.expr("id_stored OR id_turn < seq"), rules.ID_EXISTS[dimension.kind])
        .when(
            F.expr("name_stored OR name_turn < seq"), rules.NAME_EXISTS[dimension.kind]
        )
        .when(F.col("id_key").isNull(), rules.PRIMARY_KEY)
    )
    return calls.withColumns({"kind": F.lit(dimension.kind), "error_message": error})
