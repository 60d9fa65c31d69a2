"""Expressions over decoded JSON values held as Spark variants.

Feed attributes are decoded into ``map<string, variant>`` so that key order,
key case and the JSON type of each value survive. These helpers answer the
questions the jobs ask of a value: is it present, is it a number, what is its
text, and how would a Python program print it.

Type tests read the variant's type name (cheap) and values are extracted only
when the type matches, so no cast ever fails on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
FLOAT_TYPES = ["DOUBLE", "FLOAT"]


def vtype(v: Column) -> Column:
    """Type name of a variant value, e.g. STRING, BIGINT, DECIMAL(3,1), VOID."""
    return F.schema_of_variant(v)


def json_of(v: Column) -> Column:
    """Compact JSON text of a variant (strings quoted, objects with sorted keys)."""
    return F.to_json(v)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def is_integer(v: Column) -> Column:
    return F.coalesce(vtype(v).isin(*INTEGER_TYPES), F.lit(False))


def _is_number_type(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL")


def is_number(v: Column) -> Column:
    """True when the value is a JSON number (not a numeric string, not a boolean)."""
    return F.coalesce(_is_number_type(vtype(v)), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(vtype(v) == "BOOLEAN", F.lit(False))


def as_string(v: Column) -> Column:
    """The string of a JSON string value, else NULL."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """The value of a JSON number as a double, else NULL."""
    return F.when(is_number(v), F.variant_get(v, "$", "double"))


def as_boolean(v: Column) -> Column:
    return F.when(is_boolean(v), F.variant_get(v, "$", "boolean"))


def is_present(v: Column) -> Column:
    """A value is present when it exists and is neither JSON null nor the empty string.

    0, false and a single space are present.
    """
    return F.coalesce(v.cast("string") != "", F.lit(False))


def _without_scale(t: Column) -> Column:
    return t.startswith("DECIMAL") & t.endswith(",0)")


def _whole_decimal(v: Column, t: Column | None = None) -> Column:
    # A JSON number written with a fraction (1.0) decodes as DECIMAL(p,0) once
    # trailing zeros are dropped; Python keeps such a number a float. Integers
    # decode so only when they are too large for a BIGINT.
    return (_without_scale(vtype(v) if t is None else t)
            & (F.abs(F.variant_get(v, "$", "double")) < F.lit(2.0 ** 63)))


def plain_double_text(d: Column) -> Column:
    """Shortest decimal text of a double without an exponent, as far as 36 decimals tell it."""
    shortest = d.cast("string")
    narrow = F.when(F.abs(d) < 100, shortest.try_cast("decimal(38,36)").cast("string"))
    text = F.coalesce(narrow, shortest.try_cast("decimal(38,20)").cast("string"))
    return F.coalesce(F.regexp_replace(text, r"\.?0+$", ""), shortest)


def python_number_text(v: Column) -> Column:
    """A JSON number as Python prints it: integers as digits, others as the shortest float."""
    d = F.variant_get(v, "$", "double")
    size = F.abs(d)
    shortest = d.cast("string")
    power = F.regexp_extract(shortest, r"E-?(\d+)$", 1)
    exponent = F.concat(F.regexp_replace(F.regexp_extract(shortest, r"^([^E]+)E", 1), r"\.0$", ""),
                        F.when(size < 1, F.lit("e-")).otherwise(F.lit("e+")),
                        F.when(F.length(power) < 2, F.concat(F.lit("0"), power)).otherwise(power))
    integer = is_integer(v) | (_without_scale(vtype(v)) & ~_whole_decimal(v))
    return (F.when(integer, v.cast("string"))
            .when((d == F.rint(d)) & (size < 1e16), F.concat(d.try_cast("decimal(38,0)").cast("string"), F.lit(".0")))
            .when((size >= 1e-4) & (size < 1e16), plain_double_text(d))
            .otherwise(exponent))


def number_text(v: Column, t: Column | None = None) -> Column:
    """Shortest decimal text of a JSON number, floats keeping a trailing .0; t is its type name, if known."""
    j = v.cast("string")
    return F.when(_whole_decimal(v, t), F.concat(j, F.lit(".0"))).otherwise(j)


def value_text(v: Column) -> Column:
    """Text of a JSON value: strings unchanged, numbers as digits, others compact JSON.

    SQL NULL and JSON null give NULL.
    """
    return number_text(v)


def python_text(v: Column) -> Column:
    """Text a Python program prints for the decoded value (``str(value)``).

    Strings raw, integers as digits, floats keeping ``.0``, booleans as
    True/False, null or missing as None.
    """
    return (F.when(v.isNull() | is_json_null(v), F.lit("None"))
            .when(is_string(v), F.variant_get(v, "$", "string"))
            .when(is_boolean(v), F.when(F.variant_get(v, "$", "boolean"), F.lit("True"))
                  .otherwise(F.lit("False")))
            .when(is_number(v), python_number_text(v))
            .otherwise(json_of(v)))


def is_truthy(v: Column) -> Column:
    """Python truthiness of a decoded value: non-empty text, non-zero number, true."""
    t = vtype(v)
    return F.coalesce(
        F.when(v.isNull() | is_json_null(v), F.lit(False))
        .when(t == "STRING", F.variant_get(v, "$", "string") != "")
        .when(is_number(v), F.variant_get(v, "$", "double") != 0)
        .when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(t.isin("OBJECT<>", "ARRAY<VOID>") | (json_of(v).isin("[]", "{}")), F.lit(False))
        .otherwise(F.lit(True)),
        F.lit(False))


def _double_key(d: Column) -> Column:
    """Text of a double, in digits where it is whole."""
    digits = F.when(d == F.rint(d), d.try_cast("decimal(38,0)").cast("string"))
    return F.coalesce(digits, d.cast("string"))


def _comparable_number(v: Column, t: Column) -> Column:
    """Equal texts for equal numbers: exact digits for whole ones, else the double's own text."""
    whole = t.isin(*INTEGER_TYPES) | _without_scale(t)
    return F.when(whole, v.cast("string")).otherwise(_double_key(F.variant_get(v, "$", "double")))


#: The parts of JSON text: a string, a number, or what stands between them.
_JSON_PART = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][-+.0-9eE]*|[^-"0-9]+'


def _comparable_nested(text: Column) -> Column:
    """JSON text of an object or array with every number inside written by its value."""
    parts = F.transform(F.regexp_extract_all(text, F.lit(_JSON_PART), F.lit(0)), lambda part: (
        F.when(part.rlike("^-?[0-9]+[.eE]"), _double_key(part.try_cast("double"))).otherwise(part)))
    return F.when(text.rlike("[0-9][.eE]"), F.array_join(parts, "")).otherwise(text)


def comparable_value(v: Column, t: Column) -> Column:
    """Type-tagged text for comparing values of type name t: numbers by value, strings exactly."""
    return (F.when(t == "STRING", F.concat(F.lit("s"), v.cast("string")))
            .when(_is_number_type(t), F.concat(F.lit("n"), _comparable_number(v, t)))
            .when(v.isNull() | (t == "VOID"), F.lit("z"))
            .when(t == "BOOLEAN", F.concat(F.lit("b"), v.cast("string")))
            .otherwise(F.concat(F.lit("j"), _comparable_nested(json_of(v)))))


def json_string_literal(s: Column) -> Column:
    """A string as a quoted, escaped JSON string."""
    listed = F.to_json(F.array(s))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _typed_entries(attrs: Column) -> Column:
    """The attributes as (k, v, t), each with its value's type name, which is read only once."""
    return F.transform(F.map_entries(attrs), lambda e: F.struct(
        e.getField("key").alias("k"), e.getField("value").alias("v"), vtype(e.getField("value")).alias("t")))


def sorted_attributes_json(attrs: Column) -> Column:
    """The attribute map as JSON text with keys sorted; values written unchanged."""
    entries = F.transform(_typed_entries(attrs), lambda e: F.struct(
        e.getField("k").alias("k"),
        F.coalesce(F.when(_is_number_type(e.getField("t")), number_text(e.getField("v"), e.getField("t")))
                   .otherwise(json_of(e.getField("v"))), F.lit("null")).alias("v")))
    body = F.array_join(F.transform(F.sort_array(entries), lambda e: F.concat(
        json_string_literal(e.getField("k")), F.lit(":"), e.getField("v"))), ",")
    return F.when(attrs.isNull(), F.lit("{}")).otherwise(F.concat(F.lit("{"), body, F.lit("}")))


def comparable_attributes(attrs: Column) -> Column:
    """Attributes as a key-sorted array of (key, comparable value) pairs.

    Two attribute objects are equal as JSON values (key order ignored,
    numbers by value) exactly when these arrays are equal.
    """
    entries = F.transform(_typed_entries(attrs), lambda e: F.struct(
        e.getField("k").alias("k"), comparable_value(e.getField("v"), e.getField("t")).alias("v")))
    return F.sort_array(entries)
