"""Posted JSON sale bodies to typed sales, with every rejected body kept.

A body is accepted when it is a JSON object whose ``id`` is a string (kept as
is) or an integer (its decimal text).  Field names are case-sensitive and
unknown fields are ignored.  ``shopId`` and ``productId`` must fit BIGINT,
``quantity`` INT and ``price`` DOUBLE.  A numeric field that is absent or null
becomes 0 (the numeric fields are primitives).  A JSON number is taken,
with fractions truncated toward zero for integer fields; a string holding an
optionally signed decimal integer is taken as that number, and for ``price``
any decimal number in a string is taken.

Rejected bodies get the first reason that applies, in this order:
``malformed`` (null, empty or not JSON), ``not_object``, ``missing_id``,
``bad_number`` (a value of the wrong kind), ``out_of_range``.

Parsing uses ``try_parse_json`` into a VARIANT and typed ``variant_get`` calls,
all JVM-side expressions; nothing goes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed"
NOT_OBJECT = "not_object"
MISSING_ID = "missing_id"
BAD_NUMBER = "bad_number"
OUT_OF_RANGE = "out_of_range"

_INTEGER_KINDS = "'TINYINT', 'SMALLINT', 'INT', 'BIGINT'"
_NUMERIC = "({k} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') OR {k} LIKE 'DECIMAL(%')"
# An optionally signed decimal integer; any decimal number (for price).
_INT_TEXT = r"^[+-]?[0-9]+\\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
# Integer fields and their types.
_INT_FIELDS = {"shop": ("shopId", "BIGINT"), "product": ("productId", "BIGINT"), "quantity": ("quantity", "INT")}
_PATHS = {"id": "id", **{n: p for n, (p, _) in _INT_FIELDS.items()}, "price": "price"}


def _absent(n: str) -> str:
    return f"({n}_v IS NULL OR {n}_k = 'VOID')"


def _int_value(n: str, target: str) -> str:
    text = f"try_variant_get({n}_v, '$', 'string')"
    return (f"CASE WHEN {_absent(n)} THEN CAST(0 AS {target}) "
            f"WHEN {_NUMERIC.format(k=n + '_k')} "
            f"THEN try_cast(try_variant_get({n}_v, '$', 'decimal(38,18)') AS {target}) "
            f"WHEN {n}_k = 'STRING' AND {text} RLIKE '{_INT_TEXT}' "
            f"THEN try_cast(try_cast({text} AS DECIMAL(38,0)) AS {target}) END")


def _int_problem(n: str) -> str:
    int_text = f"({n}_k = 'STRING' AND try_variant_get({n}_v, '$', 'string') RLIKE '{_INT_TEXT}')"
    return (f"CASE WHEN {_absent(n)} THEN NULL "
            f"WHEN {_NUMERIC.format(k=n + '_k')} OR {int_text} THEN CASE WHEN {n}_n IS NULL THEN 'range' END "
            f"ELSE 'bad' END")


_PRICE_TEXT = f"(price_k = 'STRING' AND try_variant_get(price_v, '$', 'string') RLIKE '{_DECIMAL_TEXT}')"
_PRICE_VALUE = (f"CASE WHEN {_absent('price')} THEN CAST(0 AS DOUBLE) "
                f"WHEN {_NUMERIC.format(k='price_k')} THEN try_variant_get(price_v, '$', 'double') "
                f"WHEN {_PRICE_TEXT} THEN try_cast(try_variant_get(price_v, '$', 'string') AS DOUBLE) END")
_PRICE_PROBLEM = (f"CASE WHEN {_absent('price')} THEN NULL "
                  f"WHEN {_NUMERIC.format(k='price_k')} OR {_PRICE_TEXT} "
                  f"THEN CASE WHEN price_n IS NULL OR abs(price_n) = double('Infinity') OR isnan(price_n) THEN 'bad' END ELSE 'bad' END")
_ID = (f"CASE WHEN id_k IN ('STRING', {_INTEGER_KINDS}) THEN variant_get(id_v, '$', 'string') "
       f"WHEN id_k LIKE 'DECIMAL(%,0)' THEN CAST(variant_get(id_v, '$', 'DECIMAL(38,0)') AS STRING) END")


def parse_posts(posts: DataFrame, body: str = "body") -> DataFrame:
    """Add id, shop_id, product_id, quantity, price and ``reason`` (null when accepted).

    Built in named stages (parse, field variants, their kinds, values,
    problems, reason) so that each variant is parsed and inspected once per row.
    The result leaves through a one-row generator: a later filter on
    ``reason`` then stays above it instead of being pushed down and inlining
    the whole parse into the filter condition.
    """
    keep = [f"`{c}`" for c in posts.columns]
    problems = [f"{n}_p" for n in [*_INT_FIELDS, "price"]]
    reason = (f"CASE WHEN `{body}` IS NULL OR trim(`{body}`) = '' OR _v IS NULL THEN '{MALFORMED}' "
              f"WHEN NOT coalesce(_kind LIKE 'OBJECT%', false) THEN '{NOT_OBJECT}' "
              f"WHEN _id IS NULL THEN '{MISSING_ID}' "
              f"WHEN array_contains(array({', '.join(problems)}), 'bad') THEN '{BAD_NUMBER}' "
              f"WHEN array_contains(array({', '.join(problems)}), 'range') THEN '{OUT_OF_RANGE}' END")
    return (posts
            .selectExpr("*", f"try_parse_json(concat('[', `{body}`, ',\"', md5(`{body}`), '\"]')) AS _whole")
            # The parser stops after one value.  Inside an array that a digest closes, anything after it shows.
            .selectExpr("*", f"CASE WHEN try_variant_get(_whole, '$[1]', 'string') = md5(`{body}`) "
                        "AND variant_get(_whole, '$[2]', 'variant') IS NULL THEN variant_get(_whole, '$[0]', 'variant') END AS _v")
            .selectExpr("*", "schema_of_variant(_v) AS _kind",
                        *[f"variant_get(_v, '$.{p}', 'variant') AS {n}_v" for n, p in _PATHS.items()])
            .selectExpr("*", *[f"schema_of_variant({n}_v) AS {n}_k" for n in _PATHS])
            .selectExpr("*", f"{_ID} AS _id", f"{_PRICE_VALUE} AS price_n",
                        *[f"{_int_value(n, t)} AS {n}_n" for n, (_, t) in _INT_FIELDS.items()])
            .selectExpr("*", f"{_PRICE_PROBLEM} AS price_p", *[f"{_int_problem(n)} AS {n}_p" for n in _INT_FIELDS])
            .selectExpr(*keep, "inline(array(named_struct('id', _id, 'shop_id', shop_n, "
                        "'product_id', product_n, 'quantity', quantity_n, 'price', price_n, "
                        f"'reason', {reason})))"))


def accepted_sales(parsed: DataFrame, *keep: str) -> DataFrame:
    """Accepted bodies as sales: ``keep`` columns, then id, shop_id, product_id, quantity, price."""
    return (parsed.where(F.col("reason").isNull())
            .select(*keep, "id", "shop_id", "product_id", "quantity", "price"))


def rejected_bodies(parsed: DataFrame, *keep: str) -> DataFrame:
    """Rejected bodies: ``keep`` columns and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")
