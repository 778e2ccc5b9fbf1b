"""Naming conventions and constants shared by all tables in a vault."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of effectivity and multi-active satellites, and the sentinel end date for open intervals.
START_DATE = "start_date"
END_DATE = "end_date"
IS_DELETED = "is_deleted"
END_OF_TIME = datetime(9999, 12, 31)

# Column name prefixes for hash keys, hashdiffs, natural keys and integer keys.
HASH_KEY_PREFIX = "hk_"
HASHDIFF_PREFIX = "hd_"
NATURAL_KEY_PREFIX = "nk_"
INTEGER_KEY_PREFIX = "sk_"

# Number of the load that wrote a row. Derived from the partition directory, not stored in the data files.
LOAD_NO = "dv_load_no"

# Timestamp of the run that wrote a row, used in logs and reports.
RUN_TIME_COLUMN = "run_time"

# Snapshot timestamp of a row in a point-in-time or bridge table.
AS_OF = "as_of"

# Change type column for current-state tables, and its possible values.
ACTION = "dv_action"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


@dataclass(frozen=True)
class Conventions:
    """Vault-wide settings. Changing the ghost key or a hashdiff token changes stored hashes."""

    # Audit column names for the load timestamp and record source.
    load_time: str = "last_updated"
    record_source: str = "dv_source"

    # Hash key, load time and record source of the ghost record.
    ghost_key: str = "00000000000000000000000000000000"
    ghost_time: datetime = datetime(1900, 1, 1)
    ghost_source: str = "System"

    # Separator and null placeholder used to build hashdiffs.
    hashdiff_separator: str = "||"
    hashdiff_null: str = "^^"

    # Whether satellites drop rows below their high-water mark, and business hubs include natural and integer keys.
    # Individual models can override these flags, and individual tables can override the audit column names.
    high_water_mark: bool = True
    natural_key: bool = False
    integer_key: bool = False

    def __post_init__(self) -> None:
        if len(bytes.fromhex(self.ghost_key)) != 16:
            raise ValueError(f"ghost_key must be 32 hex digits, not {self.ghost_key!r}")
        object.__setattr__(self, "load_time", self.load_time.lower())
        object.__setattr__(self, "record_source", self.record_source.lower())

    @property
    def audit_columns(self) -> tuple[str, str]:
        """The load time and record source columns, which every vault table has."""
        return self.load_time, self.record_source

    def ghost_hash(self) -> Column:
        """Return the ghost key as a 16-byte binary literal."""
        return F.lit(bytes.fromhex(self.ghost_key))

    def is_ghost(self, key: str) -> Column:
        """Return a predicate that is true where the hash key column ``key`` equals the ghost key."""
        return F.col(key) == self.ghost_hash()

    def is_ghost_row(self, key: str) -> Column:
        """Return a predicate that matches a stage's ghost record but not source rows with an empty business key."""
        return self.is_ghost(key) & F.col(self.record_source).eqNullSafe(
            self.ghost_source
        )


DEFAULT_CONVENTIONS = Conventions()
