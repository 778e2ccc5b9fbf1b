"""Structured Streaming jobs that write to tables with exactly-once semantics."""

from vaultweave.streaming.batches import StreamRun, arriving_files
from vaultweave.streaming.enrichment import key_directory, stream_enriched
from vaultweave.streaming.loads import (
    stream_into_vault,
    stream_upserts,
    watch_landing_folder,
)
from vaultweave.streaming.monitor import monitor_arrivals

__all__ = [
    "StreamRun",
    "arriving_files",
    "key_directory",
    "monitor_arrivals",
    "stream_enriched",
    "stream_into_vault",
    "stream_upserts",
    "watch_landing_folder",
]
