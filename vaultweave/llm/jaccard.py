"""Exact Jaccard self-join on word shingles, with prefix filtering under several global orderings.

Two sets are *linked* if they meet the similarity threshold. Under any global ordering of shingles, the prefixes of
linked sets overlap. The join applies this filter under several orderings and verifies only pairs that pass them all:

1. **Hash order**, over the whole corpus. This needs no statistics and drops sets with too many unique shingles in
   their prefix. Only a quarter of all shingles are shuffled.
2. **Ascending frequency**, using exact counts over the remaining sets. Boilerplate sorts last, so few sets share a
   prefix shingle unless they really are similar (``jaccard_meetings``).
3. **Additional hash orders**, on the candidate pairs (``jaccard_tiles``).

Exact duplicates are one set throughout, and sets that differ only in unique shingles are verified as one *profile*.
Large candidate buckets are split into bounded-size tiles, which return link counts and a spanning forest, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.blocks import make_blockwise_udf
from vaultweave.llm.documents import (
    DEFAULT_FIELDS,
    DocumentFields,
    materialize_and_release_shuffles,
    settled,
)
from vaultweave.llm.jaccard_meetings import PrefixJoin, TilingOptions
from vaultweave.llm.shingles import JaccardThreshold
from vaultweave.llm.sieve import sieve
from vaultweave.operators.clusters import clusters
from vaultweave.operators.skew import skew_safe_join


def find_similar_documents(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    fields: DocumentFields = DEFAULT_FIELDS,
    tiling: TilingOptions = TilingOptions(),
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes a single shingle.
    Null and blank texts have no shingles or links. ``component_id`` is the smallest non-null id in the row's
    connected component, including its own, or null if all are null. ``n_links`` counts the other rows directly
    linked to this one, including identical texts and duplicate rows. Text is never truncated. Other columns of
    ``docs`` are ignored, and empty input produces no rows.
    """
    return _compute_components(
        fields.texts(docs), similarity, tiling, PrefixJoin.all_links
    ).select(
        F.col("document.id").alias(fields.id),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    fields: DocumentFields = DEFAULT_FIELDS,
    tiling: TilingOptions = TilingOptions(),
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_similar_documents` component, with all its columns.

    Null ids sort first, and ties are broken by text hash. Rows with the same id and text are deduplicated. Null and
    blank texts with different ids are not considered duplicates. Links are not counted here, so the cost of a large
    group of near-duplicates is roughly linear in its size rather than quadratic.
    """
    components = _compute_components(
        fields.texts(docs), similarity, tiling, PrefixJoin.connecting_links
    )
    doc_counts = components.groupBy(
        "document", F.expr("document = keeper").alias("stays")
    ).count()
    duplicate_keys = materialize_and_release_shuffles(
        doc_counts.where("not stays or count > 1")
    )
    retained_docs = fields.without(docs, duplicate_keys)
    keys_to_dedup = duplicate_keys.where("stays")
    return (
        retained_docs
        if keys_to_dedup.isEmpty()
        else retained_docs.union(fields.once_each(docs, keys_to_dedup))
    )


def _compute_components(
    texts: DataFrame,
    similarity: JaccardThreshold,
    tiling: TilingOptions,
    find_links: Callable[[PrefixJoin], DataFrame],
) -> DataFrame:
    """Return each row's ``document``, ``size``, ``n_links`` found, ``component_id`` and ``keeper``.

    ``keeper`` is the smallest document key in the component.
    """
    sketch_udf = make_blockwise_udf(
        lambda: similarity.sketches,
        "size long, digest binary, prefix array<long>, spare long",
    )
    sketched_df = texts.select("document", sketch_udf("text").alias("sketch")).select(
        "document", "sketch.*"
    )
    with settled(
        sketched_df.withColumn("row", F.monotonically_increasing_id())
    ) as sketches:
        doc_digests = materialize_and_release_shuffles(
            sketches.select("document", "size", "digest")
        )
        sets = materialize_and_release_shuffles(_deduplicate_sets(sketches))
        candidates = materialize_and_release_shuffles(
            _filter_candidate_sets(sketches, sets)
        )
    with settled(_rebuild_shingle_sets(texts, candidates, similarity)) as shingle_sets:
        members = materialize_and_release_shuffles(
            _with_prefixes(
                _group_shared_shingles(shingle_sets).join(
                    candidates.drop("document"), "set_id"
                ),
                similarity,
            )
        )
    profiles = materialize_and_release_shuffles(
        members.groupBy("profile").agg(
            F.min("set_id").alias("leader"), F.sum("copies").alias("rows")
        )
    )
    leaders = members.join(
        profiles.select("leader", "rows"), F.col("set_id") == F.col("leader")
    )
    leaders = leaders.select(
        "leader", "size", "rows", "bundles", "weights", "prefix_length"
    )
    links = find_links(PrefixJoin(leaders, similarity, tiling))
    set_summaries = _summarize_set_links(
        sets,
        materialize_and_release_shuffles(
            _find_linked_sets(members, profiles, links, similarity)
        ),
        links,
    )
    return skew_safe_join(doc_digests, set_summaries, "digest").select(
        "document",
        "size",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "document.id").alias("component_id"),
        F.coalesce("keeper", "document").alias("keeper"),
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its number of ``copies`` and its smallest row id as ``set_id``."""
    return (
        sketches.where("size > 0")
        .groupBy("digest", "size", "spare")
        .agg(
            F.min("row").alias("set_id"),
            F.min("document").alias("document"),
            F.min("document.id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )


def _filter_candidate_sets(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the sets that share enough of their hash-order prefix with other sets.

    A prefix shingle is unique to a set if it first occurs in that set and its frequency equals the set's ``copies``.
    This avoids joining the counts back to the prefixes.
    """
    postings = sketches.select("row", F.explode("prefix").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("row").alias("set_id"), F.count("*").alias("copies")
    )
    unique_counts = shingle_counts.groupBy("set_id", "copies").agg(
        F.count("*").alias("own")
    )
    candidates = sets.join(unique_counts, ["set_id", "copies"], "left").where(
        "coalesce(own, 0) <= spare"
    )
    return candidates.select("document", "set_id", "size", "copies")


def _rebuild_shingle_sets(
    texts: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Recompute all ``shingles`` for each ``set_id`` from the text of one representative document."""
    prefiltered_texts = sieve(
        texts, F.xxhash64("document"), sets.select(F.xxhash64("document").alias("hash"))
    )
    set_texts = prefiltered_texts.dropDuplicates(["document"]).join(
        sets.select("document", "set_id"), "document"
    )
    return set_texts.select(
        "set_id",
        make_blockwise_udf(lambda: similarity.sets, "array<long>")("text").alias(
            "shingles"
        ),
    )


def _group_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return the shared ``bundles`` and their ``weights`` for each ``set_id``, in ascending order of frequency.

    A bundle groups shingles that occur in exactly the same sets. Its id is its smallest shingle and its weight is its
    shingle count. All shingles exclusive to two near-duplicates thus collapse to one value, regardless of text length.
    """
    postings = shingle_sets.select("set_id", F.explode("shingles").alias("shingle"))
    set_ids_hash = F.bit_xor(F.xxhash64("set_id")).alias("which")
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), set_ids_hash
    )
    shingle_groups = shingle_stats.where("holders > 1").groupBy("holders", "which")
    bundles = materialize_and_release_shuffles(
        shingle_groups.agg(
            F.min("shingle").alias("shingle"), F.count("*").alias("weight")
        ).drop("which")
    )
    bundle_postings = skew_safe_join(
        sieve(postings, F.col("shingle"), bundles.select("shingle")),
        bundles,
        "shingle",
        "inner",
    )
    sorted_bundles = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "weight"))
    )
    set_bundles = bundle_postings.groupBy("set_id").agg(sorted_bundles.alias("all"))
    return set_bundles.select(
        "set_id",
        F.col("all.shingle").alias("bundles"),
        F.col("all.weight").alias("weights"),
    )


def _with_prefixes(members: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Keep sets that can still link, adding their ``shared`` shingle count, ``prefix_length`` and ``profile``.

    Shingles unique to a set sort first in every ordering and never match, so they only shorten its prefix.
    """
    shared_count = F.aggregate(
        "weights", F.lit(0).cast("long"), lambda total, weight: total + weight
    )
    min_overlap = F.expr(f"({similarity.percent} * size + 99) div 100")
    profile = F.struct(
        "size",
        F.xxhash64("bundles").alias("hash"),
        F.xxhash64("size", "bundles").alias("check"),
    )
    candidates = members.withColumn("shared", shared_count).where(
        F.col("shared") >= min_overlap
    )
    return candidates.withColumns(
        {"prefix_length": F.col("shared") - min_overlap + 1, "profile": profile}
    )


def _find_linked_sets(
    members: DataFrame,
    profiles: DataFrame,
    links: DataFrame,
    similarity: JaccardThreshold,
) -> DataFrame:
    """Return each ``set_id`` linked to another set, with its profile ``leader`` and linked row count (``partners``)."""
    cross_profile_counts = links.groupBy("leader").agg(
        F.sum("partners").alias("outside")
    )
    meets_threshold = similarity.links(F.col("shared"), F.col("size"), F.col("size"))
    intra_profile_count = F.when(
        meets_threshold, F.col("rows") - F.col("copies")
    ).otherwise(0)
    joined_df = skew_safe_join(
        members,
        profiles.join(cross_profile_counts, "leader", "left"),
        "profile",
        "inner",
    )
    return joined_df.select(
        "set_id",
        "leader",
        (intra_profile_count + _coalesce_zero("outside")).alias("partners"),
    ).where("partners > 0")


def _summarize_set_links(
    sets: DataFrame, linked_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``keeper`` for each ``digest``."""
    edges = (
        links.select("leader", "root")
        .union(linked_sets.select("set_id", "leader"))
        .toDF("high", "low")
    )
    components = clusters(linked_sets, edges, key="set_id").select(
        "set_id", F.col("master_set_id").alias("master")
    )
    labeled_sets = materialize_and_release_shuffles(
        sets.join(linked_sets.join(components, "set_id"), "set_id", "left")
    )
    labeled_sets = labeled_sets.withColumn("master", F.coalesce("master", "set_id"))
    component_keys = labeled_sets.groupBy("master").agg(
        F.min("first_id").alias("component_id"), F.min("document").alias("keeper")
    )
    n_links = (F.col("copies") - 1 + _coalesce_zero("partners")).alias("n_links")
    return skew_safe_join(labeled_sets, component_keys, "master", "inner").select(
        "digest", n_links, "component_id", "keeper"
    )


def _coalesce_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))
