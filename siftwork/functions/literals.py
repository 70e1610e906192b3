"""Parse Python literals stored in string columns. The input is never executed."""

import ast
import json
import warnings

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LITERAL_KINDS = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "none",
    list: "list",
    tuple: "tuple",
    dict: "dict",
}

# Every supported literal matches this prefix, so other values can be filtered in the JVM before reaching the UDF.
LITERAL_START = r"""\A\s*(?:[-+.0-9'"(\[{#\\]|True|False|None|[rRuU]['"])"""


def _has_only_string_keys(value: object) -> bool:
    if isinstance(value, dict):
        return all(
            isinstance(key, str) and _has_only_string_keys(item)
            for key, item in value.items()
        )
    return not isinstance(value, (list, tuple)) or all(
        map(_has_only_string_keys, value)
    )


def read_literal(literal: str) -> tuple[str, str | None] | None:
    """Parse a literal into ``(kind, value)``. The value is a string's content, null for ``None``, or compact JSON.

    Return ``None`` for non-literals and for literals that JSON or UTF-8 cannot represent, such as sets and infinities.
    """
    try:
        value = ast.literal_eval(literal)
        if value is None:
            return "none", None
        if not _has_only_string_keys(value):
            return None
        text = value
        if not isinstance(value, str):
            text = json.dumps(
                value, ensure_ascii=False, allow_nan=False, separators=(",", ":")
            )
        text.encode()
    except (
        ValueError,
        SyntaxError,
        TypeError,
        OverflowError,
        RecursionError,
        MemoryError,
    ):
        return None
    return LITERAL_KINDS[type(value)], text


def parse_literal(col: Column) -> Column:
    """Return ``struct(kind, value)`` or null, calling ``read_literal`` once per distinct value in each batch."""

    @F.arrow_udf("struct<kind: string, value: string>")
    def parse_literals(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            parsed = [read_literal(text) for text in encoded.dictionary.to_pylist()]
        return pa.array(
            parsed, pa.struct([("kind", pa.string()), ("value", pa.string())])
        ).take(encoded.indices)

    return parse_literals(F.when(col.rlike(LITERAL_START), col))


def as_variant(parsed: Column, kind: str) -> Column:
    """Convert a ``parse_literal`` result to a variant if it matches ``kind``; otherwise return null."""
    return F.try_parse_json(F.when(parsed["kind"] == kind, parsed["value"]))


def typed_item(variant: Column, path: str, sql_type: str) -> Column:
    """Extract the value at ``path`` if it has type ``sql_type``. No coercion: ``'7'`` and ``7.0`` are not bigints."""
    actual_type = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    return F.when(
        actual_type == sql_type.upper(), F.try_variant_get(variant, path, sql_type)
    )


def typed_items(variant: Column, path: str, sql_type: str) -> Column:
    """Apply ``typed_item`` to each element of a variant array and drop null results."""
    items = F.try_variant_get(variant, "$", "array<variant>")
    return F.array_compact(
        F.transform(items, lambda item: typed_item(item, path, sql_type))
    )
