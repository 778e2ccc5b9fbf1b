"""Predict which active keys will be deleted, using a model trained on the vault's history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import columns_except
from vaultweave.conventions import DEFAULT_CONVENTIONS, IS_DELETED, Conventions
from vaultweave.functions import timestamp
from vaultweave.operators.ranking import recency_order
from vaultweave.scratch import materialize

# Number of feature hashing buckets. Hashing avoids building a vocabulary for free-text attributes.
_NUM_FEATURES = 1024

# L2 regularization strength, in units of examples. It shrinks the weights of rare values and weakens with more data.
_REGULARIZATION = 3.0


def build_deletion_examples(
    satellite: DataFrame,
    effectivity: DataFrame,
    *,
    key: str,
    cut_off: datetime,
    traits: Mapping[str, Column],
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Build one example per key that was active and had attributes at ``cut_off``; ``label`` is 1 if deleted later.

    All other columns are categorical features computed only from rows up to the cut-off: the ``traits`` of the
    version current at that time, that version's age, how often the key had changed, and whether it had been
    deleted before.
    """
    load_time_col = F.col(conventions.load_time)
    is_loaded_by_cut_off = load_time_col <= timestamp(cut_off)
    feature_struct = F.struct(
        *(feature.alias(name) for name, feature in traits.items())
    )
    age_in_days = F.datediff(F.lit(cut_off.date()), F.to_date(F.max(load_time_col)))
    features = (
        satellite.where(is_loaded_by_cut_off & ~conventions.is_ghost(key))
        .groupBy(key, load_time_col)
        .agg(
            F.max_by(
                feature_struct, recency_order(satellite, conventions.load_time)
            ).alias("_state")
        )
        .groupBy(key)
        .agg(
            F.max_by("_state", load_time_col).alias("_state"),
            F.floor(F.log2(F.count("*"))).alias("change_class"),
            F.floor(age_in_days / 90).alias("quarters_unchanged"),
        )
    )
    labels = effectivity.groupBy(key).agg(
        F.max_by(
            ~F.col(IS_DELETED),
            F.when(
                is_loaded_by_cut_off, recency_order(effectivity, conventions.load_time)
            ),
        ).alias("_was_live"),
        F.bool_or(is_loaded_by_cut_off & F.col(IS_DELETED)).alias("was_deleted_before"),
        F.bool_or(~is_loaded_by_cut_off & F.col(IS_DELETED)).cast("int").alias("label"),
    )
    return features.join(labels.where("_was_live"), key).select(
        key,
        "label",
        "_state.*",
        "change_class",
        "quarters_unchanged",
        "was_deleted_before",
    )


def predict_deletion_risk(
    examples: DataFrame, *, key: str, is_test: Column
) -> DataFrame:
    """Fit a logistic regression on the non-test examples and add ``is_test`` and ``risk``, the probability of label 1.

    Examples with identical features are pre-aggregated, so the solver iterates over a small weighted table rather
    than one row per key. If the training set lacks either class, every example gets the smoothed positive rate.
    """
    feature_indices = [
        F.pmod(F.hash(F.lit(name), name), F.lit(_NUM_FEATURES))
        for name in columns_except(examples, [key, "label"])
    ]
    examples = materialize(examples.withColumn("is_test", is_test))
    training_set = materialize(
        examples.where("not is_test")
        .groupBy("label", F.array(*feature_indices).alias("slots"))
        .count()
    )
    label_counts = dict(training_set.groupBy("label").sum("count").collect())
    training_count = sum(label_counts.values())
    if len(label_counts) < 2:
        return examples.withColumn(
            "risk", F.lit((label_counts.get(1, 0) + 1) / (training_count + 2))
        )

    all_indices = F.sequence(F.lit(0), F.lit(_NUM_FEATURES - 1))
    feature_counts = F.transform(
        all_indices,
        lambda index: F.size("slots") - F.size(F.array_remove("slots", index)),
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION / training_count,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(
        training_set.withColumn("features", array_to_vector(feature_counts))
    )
    weights = F.lit(model.coefficients.toArray())
    log_odds = sum(
        (F.get(weights, index) for index in feature_indices), F.lit(model.intercept)
    )
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds)))
