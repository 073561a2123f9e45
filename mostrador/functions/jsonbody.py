"""Strict JSON-object parsing and typed field access on request bodies.

Bodies are parsed once into a VARIANT; fields are then read with
``try_variant_get`` inside the JVM, keeping the work in whole-stage code.
A field is *absent* (SQL NULL), *null* (JSON null), or has one JSON kind:
string, number, boolean, object or array.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.text import PLAIN_DECIMAL_PATTERN

# try_parse_json stops after the first value.  The body is therefore read as
# the first element of an array that must end with this one.
_END = "end of body"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let the session read objects whose keys repeat, at any depth, with the last value of each key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(body: Column) -> Column:
    """The body as a VARIANT when it is exactly one JSON object, else NULL.

    Needs :func:`keep_last_of_repeated_keys`; otherwise an object whose keys
    repeat counts as invalid.
    """
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{_END}"]')))
    at = lambda i, kind: F.try_variant_get(both, f"$[{i}]", kind)
    v = at(0, "variant")
    whole = F.schema_of_variant(v).startswith("OBJECT") & (at(1, "string") == _END) & at(2, "variant").isNull()
    return F.when(whole, v)


def object_keys(v: Column) -> Column:
    """Sorted (binary order) top-level keys of an object VARIANT."""
    return F.array_sort(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")))


def field(v: Column, key: str) -> Column:
    """The VARIANT value of top-level ``key``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


def present(v: Column, key: str) -> Column:
    """True when the key is in the object (its value may be JSON null)."""
    return field(v, key).isNotNull()


_KINDS = {
    "VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "TINYINT": "number", "SMALLINT": "number",
    "INT": "number", "BIGINT": "number", "FLOAT": "number", "DOUBLE": "number", "DECIMAL": "number",
    "OBJECT": "object", "ARRAY": "array",
}


def kind(fv: Column) -> Column:
    """JSON kind of a field VARIANT: string, number, boolean, null, object, array; NULL if absent.

    The variant's type name is computed once and looked up in a constant map,
    which keeps the generated code small when many fields are read.
    """
    lookup = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    return F.try_element_at(lookup, F.regexp_extract(F.schema_of_variant(fv), r"^[A-Z]+", 0))


def is_null_value(fv: Column) -> Column:
    return kind(fv) == "null"


def text(fv: Column) -> Column:
    """The field as text when it is a JSON string, else NULL."""
    return F.when(kind(fv) == "string", F.try_variant_get(fv, "$", "string"))


def scalar_text(fv: Column) -> Column:
    """A string field as is, or a number or boolean as its decimal text; else NULL."""
    k = kind(fv)
    return F.when(k.isin("string", "number", "boolean"), F.try_variant_get(fv, "$", "string"))


def number(fv: Column, dtype: str = "decimal(38,10)") -> Column:
    """A JSON number, or a string holding a plain decimal, as ``dtype``; else NULL."""
    return _number(fv, dtype)


def _number(fv: Column, dtype: str) -> Column:
    k = kind(fv)
    s = F.try_variant_get(fv, "$", "string")
    as_text = F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s)
    return (
        F.when(k == "number", F.try_variant_get(fv, "$", dtype))
        .when(k == "string", as_text.try_cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )


def integer(fv: Column) -> Column:
    """A number (or numeric string) with an integral value, as bigint; else NULL."""
    d = _number(fv, "decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def boolean(fv: Column) -> Column:
    return F.when(kind(fv) == "boolean", F.try_variant_get(fv, "$", "boolean"))


def string_array(fv: Column) -> Column:
    """An array field as array<string> (elements as text); NULL when not an array."""
    return F.when(kind(fv) == "array", F.try_variant_get(fv, "$", "array<string>"))
