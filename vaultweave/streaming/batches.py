"""Helpers for reading file streams and starting queries that write each micro-batch as a table load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def arriving_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
) -> DataFrame:
    """Return a streaming DataFrame over the files arriving in ``folder``, oldest file first.

    ``maxFileAge`` is raised because by default Spark silently skips files a week older than the latest it has seen.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d").load(
        folder
    )


@dataclass(frozen=True)
class StreamRun:
    """A stream's ``checkpoint`` location and trigger ``interval``. Without an interval, ``availableNow`` is used."""

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, load_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start the query, calling ``load_batch`` with each micro-batch and its load ID.

        After a restart Spark may replay the last batch. It keeps the same load ID, so tables can detect the retry.
        The ID includes the checkpoint's query ID, so batches from different streams never collide.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            load_batch(batch_df, f"stream {query_id} batch {batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
