"""Column expressions for keys, hashdiffs, string conversion and timestamps. All run natively in the JVM."""

from vaultweave.functions.keys import hash_key, integer_key, natural_key
from vaultweave.functions.payload import comparable_payload, hashdiff
from vaultweave.functions.text import as_text, comparable, hex_hashes, normalized
from vaultweave.functions.times import hour_start, in_utc, micros_between, timestamp

__all__ = [
    "as_text",
    "comparable",
    "comparable_payload",
    "hash_key",
    "hashdiff",
    "hex_hashes",
    "hour_start",
    "in_utc",
    "integer_key",
    "micros_between",
    "natural_key",
    "normalized",
    "timestamp",
]
