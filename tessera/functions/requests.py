"""Request handling as column expressions: statistics of a list and JSON multiplication bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def list_stats(values: Column) -> tuple[Column, Column, Column]:
    """Minimum, maximum and mean (sum / count) of an array; all null for a null or empty array."""
    has = values.isNotNull() & (F.size(values) > 0)
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return (
        F.when(has, F.array_min(values)),
        F.when(has, F.array_max(values)),
        F.when(has, total / F.size(values)),
    )


def _whole_json(body: Column) -> Column:
    """``body`` parsed as one JSON value, or null if anything else follows it.

    The parser stops after the first value, so the body is put into an array with an end mark after it.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"#end"]')))
    ends = F.try_variant_get(pair, "$[1]", "string") == "#end"
    return F.when(ends, F.try_variant_get(pair, "$[0]", "variant"))


def _json_number(doc: Column, key: str) -> tuple[Column, Column]:
    node = F.try_variant_get(doc, f"$.{key}", "variant")
    kind = F.schema_of_variant(node)
    ok = node.isNotNull() & (kind.isin(*_NUMERIC_VARIANTS) | kind.startswith("DECIMAL"))
    return ok, F.try_variant_get(doc, f"$.{key}", "double")


def json_operands(body: Column) -> tuple[Column, Column, Column]:
    """``(valid, xin, yin)`` from a JSON body that must be an object with numbers under xin and yin.

    Key order, spacing and extra keys do not matter and integers count as doubles; a missing
    key, a null or quoted value, or text that is not JSON makes ``valid`` false.
    """
    doc = _whole_json(body)
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    x_ok, x = _json_number(doc, "xin")
    y_ok, y = _json_number(doc, "yin")
    valid = is_object & F.coalesce(x_ok & y_ok, F.lit(False))
    return valid, F.when(valid, x), F.when(valid, y)


def multiply_operands(transport: Column, xin: Column, yin: Column, body: Column) -> tuple[Column, Column, Column]:
    """``(xin, yin, error)`` of a Multiply call: REST reads its JSON body, gRPC takes unset as 0.0, RMI needs both."""
    valid, x, y = json_operands(body)
    rest, grpc = transport == "rest", transport == "grpc"
    return (
        F.when(rest, x).when(grpc, F.coalesce(xin, F.lit(0.0))).otherwise(xin),
        F.when(rest, y).when(grpc, F.coalesce(yin, F.lit(0.0))).otherwise(yin),
        F.when(rest, ~valid).when(grpc, F.lit(False)).otherwise(xin.isNull() | yin.isNull()),
    )


def json_operand_problem(body: Column) -> Column:
    """Why a JSON multiplication body cannot be answered, or null when it can.

    The first cause that applies: ``not_json`` (not a JSON object), ``missing_key``, ``null_operand``
    (a JSON null), ``non_numeric`` (a quoted or other non-number value).
    """
    doc = _whole_json(body)
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    kinds = [F.schema_of_variant(F.try_variant_get(doc, f"$.{k}", "variant")) for k in ("xin", "yin")]
    missing = reduce_or([k.isNull() for k in kinds])
    null_value = reduce_or([k == "VOID" for k in kinds])
    numeric = [k.isin(*_NUMERIC_VARIANTS) | k.startswith("DECIMAL") for k in kinds]
    return (
        F.when(~is_object, F.lit("not_json"))
        .when(missing, F.lit("missing_key"))
        .when(null_value, F.lit("null_operand"))
        .when(~(numeric[0] & numeric[1]), F.lit("non_numeric"))
    )


def reduce_or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
