"""Fuzzy matching of names within one insertion, deletion or substitution, using equi-joins.

Two such names share a pattern with one wildcard gap: ``MI?LS`` for MILLS, MIELS and MILS. All names that share a
pattern are true matches, so the cost scales with the number of matching pairs, not quadratically with the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave import tuning
from vaultweave.functions import normalized
from vaultweave.operators.skew import skew_safe_join
from vaultweave.scratch import materialize

# Each gap initially spans a third of a name. If another name shares the pattern, the gap is split into single
# characters. The number of splits is capped so that the cost stays linear in the length of very long names.
_WIDE_GAPS = 3
_NARROW_GAPS = 512

# Keys that share a name are salted into buckets (tiles) of about this size for pair generation.
_TILE_SIZE = 256


def generate_gap_patterns(distinct_names: DataFrame) -> DataFrame:
    """Explode ``distinct_names``, which must be unique on ``name``, into one row per candidate ``pattern``.

    Patterns are hashed. Those known to match no other name are pruned, which leaves most names with none.
    """
    lengths = F.explode(
        F.array(F.length("name"), F.length("name") + 1).cast("array<bigint>")
    )
    full_gaps = distinct_names.withColumn("length", lengths).withColumns(
        {"start": F.lit(0), "end": F.col("length")}
    )
    wide_gaps = _split_gaps(full_gaps, _WIDE_GAPS)
    shared_patterns = (
        wide_gaps.groupBy("pattern").count().where("count > 1").drop("count")
    )
    candidates = materialize(
        skew_safe_join(wide_gaps, shared_patterns, "pattern", "left_semi")
    )
    # Spark estimates exploded output at the size of its input, so it might broadcast it without the merge hint.
    return (
        _split_gaps(candidates, _NARROW_GAPS)
        .select(*distinct_names.columns, "pattern")
        .hint("merge")
    )


def _split_gaps(gaps: DataFrame, max_parts: int) -> DataFrame:
    """Split each gap (``start`` to ``end`` in a pattern of size ``length``) into at most ``max_parts`` gaps."""
    width = F.col("end") - F.col("start")
    num_parts = F.least(width, F.lit(max_parts))
    start, end = (
        F.col("start") + F.floor((F.col("part") + offset) * width / num_parts)
        for offset in (0, 1)
    )
    prefix_and_suffix = F.left("name", "start"), F.right(
        "name", F.col("length") - F.col("end")
    )
    return (
        gaps.withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns({"start": start, "end": end})
        .withColumn("pattern", F.xxhash64("length", "start", *prefix_and_suffix))
        .drop("part")
    )


def find_fuzzy_pairs(df: DataFrame, *, key: str, name: str) -> DataFrame:
    """Return all key pairs (``left`` < ``right``) whose names have an edit ``distance`` of 0 or 1.

    Matching ignores case and leading or trailing spaces, and empty names never match. Distinct names are matched
    first, then joined back to their keys. Each name's keys are salted into tiles to spread pair generation for
    very common names across many tasks.
    """
    keyed_names, distinct_names = _index_names(df, key, name)
    salted_keys = skew_safe_join(keyed_names, distinct_names, "name", "inner").select(
        "name_id", F.pmod(F.xxhash64("holder"), "tiles").alias("tile"), "holder"
    )
    # Set the partition count explicitly: tiles are tiny but expand to many pairs, so sizing by bytes would use one task.
    num_partitions = tuning.get_shuffle_partitions(df.sparkSession)
    pairs = _find_similar_name_pairs(distinct_names)
    for side in ("a", "b"):
        join_keys = [f"id_{side}", f"tile_{side}"]
        per_tile = pairs.withColumn(
            f"tile_{side}", F.explode(F.sequence(F.lit(0), F.col(f"tiles_{side}") - 1))
        )
        pairs = per_tile.repartition(num_partitions, *join_keys).join(
            salted_keys.toDF(*join_keys, side), join_keys
        )
    return pairs.where("distance = 1 or a < b").select(
        F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right"), "distance"
    )


def find_fuzzy_links(df: DataFrame, *, key: str, name: str) -> DataFrame:
    """Return a compact form of :func:`find_fuzzy_pairs` whose size is linear in the number of keys per name.

    Each name is represented by its smallest key, which is linked to the name's other keys at ``distance`` 0 and to
    the representative of each name one edit away at distance 1.
    """
    keyed_names, distinct_names = _index_names(df, key, name)
    exact_links = skew_safe_join(keyed_names, distinct_names, "name", "inner").select(
        "name_id", "holder", F.lit(0)
    )
    fuzzy_links = _find_similar_name_pairs(distinct_names).select(
        "id_a", "id_b", "distance"
    )
    return (
        exact_links.union(fuzzy_links)
        .toDF("left", "right", "distance")
        .where(F.col("left") < F.col("right"))
    )


def _index_names(df: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    keyed_names = (
        df.select(F.col(key).alias("holder"), normalized(name).alias("name"))
        .dropna()
        .distinct()
    )
    num_tiles = F.ceil(F.count("*") / _TILE_SIZE).alias("tiles")
    return keyed_names, materialize(
        keyed_names.groupBy("name").agg(F.min("holder").alias("name_id"), num_tiles)
    )


def _find_similar_name_pairs(distinct_names: DataFrame) -> DataFrame:
    """Pair each name with itself and every name one edit away. The large self-join carries only IDs and hashes."""
    patterns = generate_gap_patterns(distinct_names).select("name_id", "pattern")
    candidates = (
        patterns.toDF("id_a", "pattern")
        .join(patterns.toDF("id_b", "pattern"), "pattern")
        .where("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    return (
        candidates.union(distinct_names.select("name_id", "name_id"))
        .join(distinct_names.toDF("name_a", "id_a", "tiles_a"), "id_a")
        .join(distinct_names.toDF("name_b", "id_b", "tiles_b"), "id_b")
        .select(
            "id_a",
            "tiles_a",
            "id_b",
            "tiles_b",
            F.levenshtein("name_a", "name_b", 1).alias("distance"),
        )
        .where("distance >= 0")
    )
