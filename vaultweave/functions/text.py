"""Canonical string representations used as hash input. Stored hashes depend on them, so they must never change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

from vaultweave.functions.times import in_utc

_NESTED_TYPES = (StructType, ArrayType, MapType)


def as_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string without normalizing it: binary as hex, timestamps in UTC, nested types as JSON."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return in_utc(value).cast("string")
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(value, {"timeZone": "UTC"})
    return value.cast("string")


def normalized(text: Column | str, *, case_sensitive: bool = False) -> Column:
    """Trim spaces (but not tabs), convert empty strings to null, and uppercase unless ``case_sensitive`` is set."""
    trimmed = F.nullif(F.trim(text), F.lit(""))
    return trimmed if case_sensitive else F.upper(trimmed)


def comparable(
    value: Column, data_type: DataType, *, case_sensitive: bool = False
) -> Column:
    """Convert a value of any type to the canonical string used for change detection.

    Nested values are normalized recursively and serialized as JSON to keep field boundaries unambiguous.
    A null struct equals one whose fields are all empty, and the order of map entries does not matter.
    """

    def normalize(child: Column, child_type: DataType) -> Column:
        return comparable(child, child_type, case_sensitive=case_sensitive)

    if isinstance(data_type, StructType):
        fields = sorted(data_type.fields, key=lambda field: field.name.lower())
        return F.to_json(
            F.struct(
                *(
                    normalize(value[f.name], f.dataType).alias(f.name.lower())
                    for f in fields
                )
            )
        )
    if isinstance(data_type, ArrayType):
        return F.to_json(
            F.transform(value, lambda item: normalize(item, data_type.elementType))
        )
    if isinstance(data_type, MapType):
        entries = F.map_entries(
            F.transform_values(
                value, lambda _, item: normalize(item, data_type.valueType)
            )
        )
        return F.to_json(F.sort_array(entries))
    return normalized(as_text(value, data_type), case_sensitive=case_sensitive)


def hex_hashes(df: DataFrame) -> DataFrame:
    """Convert every binary column to lowercase hex for human-readable output."""
    binary_columns = [
        field.name for field in df.schema if isinstance(field.dataType, BinaryType)
    ]
    return df.withColumns({name: F.lower(F.hex(name)) for name in binary_columns})
