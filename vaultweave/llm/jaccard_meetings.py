"""Generate candidate buckets from sets whose frequency-ordered prefixes share a shingle bundle.

Sets that share a prefix bundle go into a bucket keyed by their smallest id, the *hub*. Near-duplicates share many
bundles but few hubs, so each set is shuffled to a few buckets rather than once per prefix bundle.

Each bucket is hash-partitioned into bands, and each pair of bands forms a tile processed by one task. *Open* sets
are compared with all other sets in the bucket, while *closed* sets are compared only with open ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.documents import materialize_and_release_shuffles, settled
from vaultweave.llm.jaccard_tiles import LINKS_SCHEMA, make_tile_verifier
from vaultweave.llm.shingles import JaccardThreshold
from vaultweave.operators.clusters import clusters
from vaultweave.operators.skew import skew_safe_join


@dataclass(frozen=True)
class TilingOptions:
    """Performance settings for tiling. They do not affect results.

    ``sets`` and ``bundles`` are approximate limits per band. ``orders`` is the number of additional prefix filters.
    """

    sets: int = 512
    bundles: int = 250_000
    orders: int = 2

    def bands_for(self, condition: Column) -> Column:
        """Return an aggregate for the number of bands needed by a bucket's sets that match ``condition``.

        The ``load`` column must hold each set's bundle count.
        """
        total_load = F.sum(F.when(condition, F.col("load")))
        return F.ceil(
            F.greatest(F.count_if(condition) / self.sets, total_load / self.bundles)
        )


class PrefixJoin:
    """Prefix-filtered self-join of ``leaders``.

    Each leader must have ``size``, ``rows``, ``bundles``, ``weights`` and ``prefix_length``.
    """

    def __init__(
        self, leaders: DataFrame, similarity: JaccardThreshold, tiling: TilingOptions
    ) -> None:
        self._leaders = leaders
        self._similarity = similarity
        self._tiling = tiling
        prefix_bundle = F.explode(_get_prefix_bundles()).alias("bundle")
        with settled(
            leaders.select("leader", F.size("bundles").alias("load"), prefix_bundle)
        ) as postings:
            hubs = postings.groupBy("bundle").agg(
                F.min("leader").alias("hub"), F.count("*").alias("holders")
            )
            shared_postings = skew_safe_join(
                postings, hubs.where("holders > 1"), "bundle", "inner"
            )
            self._visits = materialize_and_release_shuffles(
                shared_postings.select("leader", "load", "hub").distinct()
            )

    def all_links(self) -> DataFrame:
        """Return ``LINKS_SCHEMA`` rows covering every link once. A bucket's tile count is quadratic in its bands."""
        return self._verify(self._visits.withColumn("is_open", F.lit(True)))

    def connecting_links(self) -> DataFrame:
        """Return enough links to form the same components as :meth:`all_links`, using about one tile per band.

        The first pass opens one band per bucket, which connects most of a large group of near-duplicates. Links within
        a component are redundant, so the second pass opens only the sets outside each bucket's largest component.
        """
        band_counts = self._visits.groupBy("hub").agg(
            self._tiling.bands_for(F.lit(True)).alias("bands")
        )
        members = skew_safe_join(self._visits, band_counts, "hub", "inner")
        members = materialize_and_release_shuffles(
            members.withColumn(
                "is_open", F.pmod(F.xxhash64("leader", "hub"), "bands") == 0
            )
        )
        sampled_links = self._verify(members)
        large_buckets = members.where("bands > 1")
        if large_buckets.isEmpty():
            return sampled_links
        components = clusters(
            large_buckets,
            sampled_links.select("leader", "root").toDF("high", "low"),
            key="leader",
        )
        labeled_members = materialize_and_release_shuffles(
            large_buckets.join(components, "leader")
        )
        largest = labeled_members.groupBy("hub", "master_leader").count().groupBy("hub")
        largest = largest.agg(
            F.max_by("master_leader", F.struct("count", "master_leader")).alias(
                "largest"
            )
        )
        second_pass_df = skew_safe_join(
            labeled_members, largest, "hub", "inner"
        ).withColumn("is_open", F.expr("master_leader != largest"))
        return sampled_links.union(
            self._verify(materialize_and_release_shuffles(second_pass_df))
        )

    def _verify(self, members: DataFrame) -> DataFrame:
        is_open = F.col("is_open")
        leader_hash = F.xxhash64("leader")
        band_counts = self._tiling.bands_for(is_open).alias(
            "open"
        ), self._tiling.bands_for(~is_open).alias("closed")
        band = F.when(is_open, F.pmod(leader_hash, "open")).otherwise(
            F.col("open") + F.pmod(leader_hash, "closed")
        )
        n_bands_to_compare = F.col("open") + F.when(is_open, F.col("closed")).otherwise(
            0
        )
        assignment = F.struct(
            "hub", band.alias("band"), n_bands_to_compare.alias("reach")
        )
        banded_df = skew_safe_join(
            members,
            members.groupBy("hub").agg(*band_counts).where("open > 0"),
            "hub",
            "inner",
        )
        tiles = (
            self._leaders.join(
                banded_df.groupBy("leader").agg(
                    F.collect_list(assignment).alias("seats")
                ),
                "leader",
            )
            .select(
                *self._leaders.columns,
                F.col("seats.hub").alias("hubs"),
                F.inline("seats"),
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
            .withColumns(
                {"low": F.least("band", "other"), "high": F.greatest("band", "other")}
            )
            .groupBy("hub", "low", "high")
        )
        return materialize_and_release_shuffles(
            tiles.applyInArrow(
                make_tile_verifier(self._similarity, self._tiling.orders), LINKS_SCHEMA
            )
        )


def _get_prefix_bundles() -> Column:
    """Return the bundles covering a set's first ``prefix_length`` shingles."""

    def extend_prefix(acc: Column, weight: Column) -> Column:
        return F.when(
            acc[1] < F.col("prefix_length"), F.array(acc[0] + 1, acc[1] + weight)
        ).otherwise(acc)

    bundle_and_shingle_counts = F.aggregate(
        "weights", F.lit([0, 0]).cast("array<long>"), extend_prefix
    )
    return F.slice("bundles", 1, bundle_and_shingle_counts[0].cast("int"))
