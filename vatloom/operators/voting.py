"""A weighted voting classifier built on aggregations and joins, with no model on the driver.

Each row has features, such as its supplier or a word in its text. A feature splits its vote across
the labels it occurred with, and its weight grows the more consistently it occurred with a single
label. Uninformative features are therefore downweighted without needing a stop word list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatloom.operators.joins import lookup_join
from vatloom.sources.scratch import materialize_with_metrics

# A feature's weight is its probability of giving the same label twice, raised to this power.
_SHARPENING_EXPONENT = 4
# Votes are scaled to integers so that sums, and therefore ties, don't depend on row order.
_VOTE_SCALE = 10**12
# A task holds one score per feature set and label. This limit doesn't affect the results.
SCORES_PER_TASK = 500_000


def make_feature(kind: str, *values: Column | str) -> Column:
    """Hash the values into a feature, namespaced by `kind` to keep different kinds distinct."""
    return F.xxhash64(F.lit(kind), *values)


def suggest_labels(
    training_data: DataFrame, samples: DataFrame, label_col: str
) -> DataFrame:
    """Add the predicted label (`suggestion`) and its vote share (`confidence`) to each sample.

    Both inputs need `clues`, an array of distinct features. Without training data both new columns
    are null. Samples with identical features are scored once. Eagerly runs the Spark jobs that
    compute the vote weights and count the distinct samples.
    """
    # Add a bias feature to every row, so a sample with only unseen features gets the most common label.
    exploded_feature = F.explode(F.array_append("clues", make_feature("any"))).alias(
        "clue"
    )
    observations = training_data.select(
        F.col(label_col).alias("label"), exploded_feature
    )
    votes, vote_metrics = materialize_with_metrics(
        _compute_vote_weights(observations), labels=F.max(F.size("sightings"))
    )

    keyed = samples.withColumn("case", F.unhex(F.md5(F.col("clues").cast("string"))))
    distinct_samples, sample_metrics = materialize_with_metrics(
        keyed.select("case", "clues").distinct(), cases=F.count("*")
    )
    # Votes compress so well that size-based partitioning would give each task far too many samples.
    num_scores = sample_metrics["cases"] * (vote_metrics["labels"] or 0)
    num_partitions = max(
        num_scores // SCORES_PER_TASK + 1,
        samples.sparkSession.sparkContext.defaultParallelism,
    )
    predictions = (
        # Both tables are many times larger in memory than on disk, so avoid a broadcast join.
        lookup_join(
            distinct_samples.select("case", exploded_feature),
            votes.hint("merge"),
            "clue",
            "inner",
        )
        # Shuffle a feature's votes as one row. Both aggregations below reuse this partitioning.
        .repartition(num_partitions, "case")
        .select("case", "weight", F.inline("sightings"))
        .groupBy("case", "label")
        .agg(F.expr("sum(ceil(weight * count)) AS score"))
        .groupBy("case")
        .agg(
            F.expr("max(struct(score, label)).label AS suggestion"),
            F.expr("max(score) / sum(score) AS confidence"),
        )
    )
    return lookup_join(keyed, predictions, "case").drop("case", "clues")


def _compute_vote_weights(observations: DataFrame) -> DataFrame:
    """Return each feature's label counts (`sightings`) and its `weight` per observation."""
    agreement = "squares / (seen * (seen + 1D))"
    weight = f"{_VOTE_SCALE} * pow({agreement}, {_SHARPENING_EXPONENT}) / seen"
    return (
        observations.groupBy("clue", "label")
        .count()
        .groupBy("clue")
        .agg(
            # This list has one entry per label, however frequent the feature is.
            F.collect_list(F.struct("label", "count")).alias("sightings"),
            F.sum("count").alias("seen"),
            F.sum(F.pow("count", 2)).alias("squares"),
        )
        .selectExpr("clue", "sightings", f"{weight} AS weight")
    )
