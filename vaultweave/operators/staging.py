"""Staging: add derived columns, hash keys and a ghost record to a source table without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from vaultweave.columns import ColumnNames, column, columns_except, get_column_types
from vaultweave.conventions import (
    DEFAULT_CONVENTIONS,
    HASH_KEY_PREFIX,
    HASHDIFF_PREFIX,
    Conventions,
)
from vaultweave.errors import MetadataError
from vaultweave.functions import hash_key, in_utc, timestamp
from vaultweave.functions.entries import parse_literal_or_expression

# Derived column placeholder for the run timestamp, which, unlike wall-clock time, is stable across retries.
RUN_TIME = "@run_time"


@dataclass(frozen=True)
class AllExcept:
    """Hash all source columns except ``excluded``, in schema order."""

    excluded: ColumnNames = ()


# A derived column definition: a prefixed string literal, a SQL expression, a number, a boolean or a Column.
Derivation = str | float | bool | Column

# Hash key inputs: a column name, comma-separated names, a list of names or SQL expressions, or an exclusion rule.
HashFields = str | Sequence[str] | AllExcept

# (load time, record source) column pairs that some tables use instead of the vault defaults.
AuditColumns = Sequence[tuple[str, str]]


def stage(
    source_df: DataFrame,
    *,
    derived: Mapping[str, Derivation] | None = None,
    hashed: Mapping[str, HashFields] | None = None,
    include_source_columns: bool = True,
    ghost: bool = True,
    run_time: datetime | Column | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    other_audit_columns: AuditColumns = (),
) -> DataFrame:
    """Prepare ``source_df`` for loading into the vault, preserving every row.

    ``derived`` columns are literals (``'!crm'``), ``RUN_TIME`` or SQL expressions over the source.
    ``hashed`` columns are hash keys over source and derived columns. Output columns have lowercase names and
    are ordered source, derived, hashed; later columns override earlier ones with the same name. Time zone-aware
    load times are converted to naive UTC timestamps to match run times.
    """
    derived_columns = {
        name.lower(): _derive_column(rule, run_time)
        for name, rule in (derived or {}).items()
    }
    derived_df = _override_columns(source_df, derived_columns)
    hash_keys = {
        name.lower(): hash_key(
            derived_df, _resolve_key_fields(fields, source_df, derived_df), conventions
        )
        for name, fields in (hashed or {}).items()
    }
    staged_df = _override_columns(derived_df, hash_keys)
    if not include_source_columns:
        if not (derived_columns or hash_keys):
            raise MetadataError(
                "a stage without source columns needs derived or hashed columns"
            )
        staged_df = staged_df.drop(
            *columns_except(staged_df, [*derived_columns, *hash_keys])
        )
    load_time_columns = {
        conventions.load_time,
        *(load_time for load_time, _ in other_audit_columns),
    }
    if tz_columns := [
        name
        for name, dtype in staged_df.dtypes
        if name in load_time_columns and dtype == "timestamp"
    ]:
        staged_df = staged_df.withColumns(
            {name: in_utc(column(name)) for name in tz_columns}
        )
    return (
        staged_df.union(build_ghost_record(staged_df, conventions, other_audit_columns))
        if ghost
        else staged_df
    )


def build_ghost_record(
    df: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    other_audit_columns: AuditColumns = (),
) -> DataFrame:
    """Build the placeholder record for missing business keys, with the same schema as ``df``.

    Rows without a business key hash to the ghost key, so this record prevents inner joins from dropping them.
    """
    audit = {}
    for load_time, record_source in (conventions.audit_columns, *other_audit_columns):
        audit |= {
            load_time: timestamp(conventions.ghost_time),
            record_source: F.lit(conventions.ghost_source),
        }
    values = (
        _ghost_value(field, conventions, audit).cast(field.dataType).alias(field.name)
        for field in df.schema
    )
    return df.sparkSession.range(1, numPartitions=1).select(*values)


def _ghost_value(
    field: StructField, conventions: Conventions, audit: Mapping[str, Column]
) -> Column:
    name = field.name.lower()
    if name.startswith((HASH_KEY_PREFIX, HASHDIFF_PREFIX)):
        if isinstance(field.dataType, BinaryType):
            return conventions.ghost_hash()
        if isinstance(field.dataType, StringType):
            return F.lit(conventions.ghost_key)
    return audit.get(name, F.lit(None))


def _override_columns(df: DataFrame, overrides: Mapping[str, Column]) -> DataFrame:
    """Append the columns in ``overrides``, dropping any existing columns with the same names."""
    retained_columns = {
        name.lower(): column(name) for name in columns_except(df, overrides)
    }
    return df.select(
        *(
            value.alias(name)
            for name, value in {**retained_columns, **overrides}.items()
        )
    )


def _derive_column(rule: Derivation, run_time: datetime | Column | None) -> Column:
    if isinstance(rule, list | tuple | set | Mapping):
        raise MetadataError(
            f"a derived column is one constant or expression, not {rule!r}"
        )
    if not isinstance(rule, str):
        return F.lit(rule)
    if rule == RUN_TIME:
        if run_time is None:
            raise MetadataError(f"a stage that uses {RUN_TIME} needs a run time")
        return timestamp(run_time) if isinstance(run_time, datetime) else run_time
    return parse_literal_or_expression(rule)


def _resolve_key_fields(
    fields: HashFields, source_df: DataFrame, derived_df: DataFrame
) -> Sequence[str]:
    if isinstance(fields, AllExcept):
        return columns_except(source_df, get_column_types(derived_df, fields.excluded))
    return (
        [field.strip() for field in fields.split(",")]
        if isinstance(fields, str)
        else fields
    )
