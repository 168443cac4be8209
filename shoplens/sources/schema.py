"""Flat schemas written as ``name TYPE, ...`` text, built without a running session."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

_TYPES = {
    "STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(), "BINARY": BinaryType(), "DATE": DateType(),
    "TIMESTAMP": TimestampType(), "BOOLEAN": BooleanType(), "DECIMAL(18,2)": DecimalType(18, 2),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def struct(ddl: str) -> StructType:
    """StructType of ``"a STRING, b BIGINT, c ARRAY<STRING>"`` (types listed above)."""
    fields = []
    for part in ddl.split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[kind.strip().upper()]))
    return StructType(fields)
