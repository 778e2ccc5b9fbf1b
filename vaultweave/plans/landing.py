"""Raw line ingestion: route valid lines to a staging table and invalid lines to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.conventions import DEFAULT_CONVENTIONS, Conventions
from vaultweave.plans.raw_models import Stage
from vaultweave.sources.lines import BODY, REJECT_REASON, LineFormat
from vaultweave.sources.table import Table


class LandingZone:
    """The staging and quarantine tables for one feed, both stored under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        line_format: LineFormat,
        stage: Stage,
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ) -> None:
        self.staged = Table(spark, f"{folder}/{stage.name}")
        self.quarantine = Table(spark, f"{folder}/{stage.name}.quarantine")
        self._line_format = line_format
        self._stage = stage
        self._conventions = conventions

    def load(self, lines_df: DataFrame, load_id: str | None = None) -> None:
        """Write each line to exactly one of the two tables, passing through columns other than ``body``.

        If a load fails between the two writes, retrying with the same ``load_id`` performs only the missing write.
        """
        # Parse once and cache for both writes. The raw body is only needed for rejected lines.
        rejected_body = F.when(F.isnotnull(REJECT_REASON), F.col(BODY))
        parsed_df = (
            self._line_format.parse(lines_df).withColumn(BODY, rejected_body).persist()
        )
        try:
            rejected_df = parsed_df.where(F.isnotnull(REJECT_REASON))
            self.quarantine.append(
                rejected_df.select(*lines_df.columns, REJECT_REASON), load_id
            )
            valid_df = parsed_df.where(F.isnull(REJECT_REASON)).drop(
                BODY, REJECT_REASON
            )
            self.staged.append(
                self._stage.apply(valid_df, conventions=self._conventions), load_id
            )
        finally:
            parsed_df.unpersist()
        self.quarantine.fold_small_loads()
        self.staged.fold_small_loads()

    def load_new(self, lines_df: DataFrame, id_column: str) -> None:
        """Incrementally load the lines whose ``id_column`` value is not yet staged or quarantined."""
        for table in (self.staged, self.quarantine):
            if table.exists():
                lines_df = lines_df.join(table.read(), id_column, "left_anti")
        self.load(lines_df)
