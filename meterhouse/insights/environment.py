"""Predict a resource's tag value from the resources that are already tagged.

Resources in the same group or subscription usually share an environment, and group names often
indicate it. A naive Bayes model over these features is just a table of counts. It is stored and
applied as a DataFrame, so it scales to one feature for each of millions of resource groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.keys import key_text
from meterhouse.functions.text import fold
from meterhouse.operators.lookup import Lookup, with_group_totals
from meterhouse.operators.resources import select_resource_records
from meterhouse.operators.tagging import get_latest_tag_values
from meterhouse.runtime.scratch import checkpoint

# Pseudocount added to each feature's counts, distributed according to the label priors.
SMOOTHING = 2.0
# Labels below this share of a feature's resources are treated as noise. This also stops a feature
# common to all resources from making every label a candidate for every resource.
MIN_LABEL_SHARE = 0.02


def suggest_environments(
    records: DataFrame,
    tags: DataFrame,
    tag_name: str = "env",
    min_label_share: float = MIN_LABEL_SHARE,
) -> DataFrame:
    """Return each resource's ``known_env``, ``predicted_env`` and prediction ``confidence``.

    A quarter of the resources, selected by id hash, are ``held_out`` from training so their known
    values can be used for evaluation. A feature-label pair is ignored if the label covers less than
    ``min_label_share`` of the feature's resources; 0 keeps all pairs.
    """
    features = checkpoint(_extract_features(records))
    resources = checkpoint(
        features.select("instance_id")
        .distinct()
        .join(
            get_latest_tag_values(records, tags, tag_name, "known_env"),
            "instance_id",
            "left",
        )
        .withColumn("held_out", F.md5("instance_id").rlike("^[0-3]"))
    )
    training = resources.where("known_env IS NOT NULL AND NOT held_out").selectExpr(
        "instance_id", "known_env AS label"
    )
    label_share = F.count("*") / max(training.count(), 1)
    priors = Lookup(training.groupBy("label").agg(label_share.alias("prior")), "label")
    default_label, default_prior = priors.table.orderBy(
        F.desc("prior"), "label"
    ).first() or (None, None)

    feature_weights = _compute_feature_weights(
        features.join(training, "instance_id"), priors, min_label_share
    )
    predictions = _predict(features, feature_weights)
    return resources.join(predictions, "instance_id", "left").select(
        *resources.columns,
        F.coalesce("label", F.lit(default_label)).alias("predicted_env"),
        F.coalesce("confidence", F.lit(default_prior)).alias("confidence"),
    )


def _extract_features(records: DataFrame) -> DataFrame:
    """Return the distinct ``feature`` strings for each resource."""
    group = F.col("resource_group")
    words = F.regexp_extract_all(group, F.lit(r"\p{L}+"), 0)
    features = F.concat(
        F.array(
            key_text(F.lit("subscription"), "subscription_guid"),
            key_text(F.lit("group"), "subscription_guid", group),
            key_text(F.lit("offer"), "offer_id"),
        ),
        F.transform(words, lambda word: key_text(F.lit("word"), word)),
    )
    return (
        select_resource_records(
            records, "subscription_guid", "offer_id", "resource_group"
        )
        .withColumn("resource_group", fold(group))
        .distinct()
        .select("instance_id", F.explode(features).alias("feature"))
        .distinct()
    )


def _compute_feature_weights(
    labelled_features: DataFrame, priors: Lookup, min_label_share: float
) -> Lookup:
    """Compute the log-odds lift for each observed feature-label pair."""
    counts = with_group_totals(
        labelled_features.groupBy("feature", "label").count(),
        ["feature"],
        spread_by="label",
        seen=F.sum("count"),
    ).where(F.col("count") >= min_label_share * F.col("seen"))
    lift = F.log1p(F.col("count") / (SMOOTHING * F.col("prior")))
    weights = priors.join(counts, spread_by="feature")
    return Lookup(
        weights.select("feature", "label", "prior", lift.alias("lift")), "feature"
    )


def _predict(features: DataFrame, feature_weights: Lookup) -> DataFrame:
    """Predict the most likely ``label`` for each resource with at least one known feature."""
    # Subtract the maximum score before exponentiating to avoid overflow.
    max_score = F.max("score").over(Window.partitionBy("instance_id"))
    unscored_label_odds = F.greatest(1 - F.sum("prior"), F.lit(0.0)) * F.exp(
        -F.max("score")
    )
    return (
        feature_weights.join(features, spread_by="instance_id")
        .groupBy("instance_id", "label", "prior")
        .agg((F.log("prior") + F.sum("lift")).alias("score"))
        .withColumn("odds", F.exp(F.col("score") - max_score))
        .groupBy("instance_id")
        .agg(
            F.min_by("label", F.struct(-F.col("score"), "label")).alias("label"),
            (1 / (F.sum("odds") + unscored_label_odds)).alias("confidence"),
        )
    )
