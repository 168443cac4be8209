"""Typed access to untrusted JSON payloads.

Payloads are decoded once with ``from_json`` and a declared schema.  Fields whose
JSON kind decides validity (a device id must be a JSON string, a time a JSON
integer) are declared as VARIANT, so a quoted number, a fraction, a word or a JSON
null stays recognisable instead of being coerced; the other fields are read as
text.  The payload is read as the first of two elements of an array; the second is a
check value made from the payload.  So text after the object, a second object, an array,
a bare value or a payload that closes the array itself is not taken for an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END = "~end"  # name of the check value after the payload


def decode_object(payload: Column, kinded: list[str], text: list[str]) -> Column:
    """Struct of the payload's fields: ``kinded`` as VARIANT, ``text`` as STRING; NULL
    when the payload is not exactly one JSON object."""
    fields = ", ".join([f"`{k}`: VARIANT" for k in kinded] + [f"`{t}`: STRING" for t in text] + [f"`{END}`: STRING"])
    end = F.crc32(payload).cast("string")
    found = F.from_json(F.concat(F.lit("["), payload, F.lit(f',{{"{END}":"'), end, F.lit('"}]')), f"array<struct<{fields}>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[END] == end), F.get(found, F.lit(0)))


def is_json_object(decoded: Column) -> Column:
    """True when the decoded payload was a JSON object."""
    return decoded.isNotNull()


def json_kind(value: Column) -> Column:
    """SQL type name of a VARIANT value's JSON kind: STRING, BIGINT, DECIMAL(..),
    DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>; NULL when absent."""
    return F.schema_of_variant(value)


def json_string(value: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(json_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_long(value: Column) -> Column:
    """The value when it is a JSON integer that fits a BIGINT, else NULL.  Quoted
    numbers, fractions (even 1.0), words and nulls are not integers."""
    return F.when(json_kind(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
