"""Strict JSON reading with Spark's variant type.

Spark's JSON readers are lenient: ``from_json`` accepts single quotes and ``try_parse_json`` ignores
text after the first value. Wrapping the text as ``[<text>,"<mark>"]`` and requiring a two-element
array whose second element is the mark makes the parse strict: the text must be exactly one
standard JSON value (no trailing prose, trailing commas, NaN, single quotes, leading zeros or fences).
All of it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Ends the wrapper around a text; long enough to occur in no text by chance.
_MARK = "end-of-json-9f2c61d07be84a35"
# Spark's cast also takes "0.8d", "NaN" and "Infinity", which are no numbers here.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrapped_parse(text: Column | str) -> Column:
    """Parse ``[<text>,"<mark>"]`` as a variant (null when that is not valid JSON). A text that holds the mark
    itself could end the wrapper early, so it is not read."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f',"{_MARK}"]')))
    return F.when(~F.contains(_c(text), F.lit(_MARK)), wrapped)


def unwrap_strict(wrapped: Column) -> Column:
    """From :func:`wrapped_parse`: the value when the text was exactly one standard JSON value, else
    null. The wrapper must have exactly two elements, the second being the mark."""
    ok = F.try_variant_get(wrapped, "$[2]", "variant").isNull() & (
        F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARK)
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def strict_json(text: Column | str) -> Column:
    """The variant of ``text`` when it is one complete standard JSON value, else null.

    As a single expression the parse may be repeated where the result is used several times; jobs
    over large inputs use :func:`with_strict_json`, which parses once per row.
    """
    return unwrap_strict(wrapped_parse(text))


def with_strict_json(df, text: Column, name: str, keep: list[str]):
    """``df`` restricted to ``keep`` plus ``name``: the strict JSON value of ``text``, parsed once per row."""
    once = compute_once(df, wrapped_parse(text), "_wrapped", keep)
    return once.select(*keep, unwrap_strict(F.col("_wrapped")).alias(name))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def as_variant_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def all_objects(arr: Column) -> Column:
    """True when every element of an array<variant> is a JSON object (true for an empty array)."""
    return F.forall(arr, lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)))


def field(v: Column, key: str) -> Column:
    """The variant under ``key`` of an object variant (null when absent)."""
    return F.try_variant_get(v, f"$.{key}" if key.isidentifier() else f"$['{key}']", "variant")


def string_if_string(f: Column) -> Column:
    """A variant holding a JSON string, as a string; null for any other JSON type."""
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def integer_if_integer(f: Column) -> Column:
    """A variant holding a JSON integer that fits 64 bits, as a bigint; null otherwise."""
    return F.when(F.schema_of_variant(f) == "BIGINT", F.variant_get(f, "$", "bigint"))


def string_field(v: Column, key: str) -> Column:
    """The value under ``key`` when it is a JSON string, else null (numbers are not turned into text)."""
    f = field(v, key)
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def number_field(v: Column, key: str) -> Column:
    """The value under ``key`` as a double when it is a JSON number, else null."""
    f = field(v, key)
    s = F.schema_of_variant(f)
    numeric = (s == "BIGINT") | (s == "DOUBLE") | (s == "FLOAT") | s.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(f, "$", "double"))


def numeric_field(v: Column, key: str) -> Column:
    """A JSON number, or a string holding a number such as "0.8", as a double; else null."""
    f = field(v, key)
    text = F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))
    return F.coalesce(number_field(v, key), F.when(text.rlike(_NUMBER), text.try_cast("double")))


def compute_once(df, expr: Column, name: str, keep: list[str]):
    """Select ``keep`` plus ``expr`` as ``name``, evaluated exactly once per row.

    Catalyst pushes filters through projections by substituting the projected expression, which would
    re-run an expensive parse inside the filter. A one-element ``inline`` is a generator, and filters
    on its output stay above it, so the parse runs once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(expr.alias(name)))))
