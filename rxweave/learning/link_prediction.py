"""Link prediction for interactions between untested drug pairs, based on graph features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.learning.embeddings import embed_vertices, with_cosine_similarity
from rxweave.operators.edges import build_neighbour_arcs
from rxweave.operators.overlap import find_shared_groups
from rxweave.operators.skew import lookup, with_group_size
from rxweave.workspace import materialize

REGULARIZATION = 0.01


def with_pair_features(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``features`` array to ``(src, dst)`` rows, independent of endpoint order.

    The features are embedding cosine similarity, common neighbour count, the resource allocation
    index (which favours low-degree common neighbours), and both degrees. Missing values become 0.
    """
    arcs = materialize(
        with_group_size(build_neighbour_arcs(edges), "dst", "popularity")
    )
    distinct_pairs = pairs.select("src", "dst").distinct()
    common_neighbours = (
        find_shared_groups(
            distinct_pairs, arcs.toDF("id", "partner", "popularity"), "partner"
        )
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("common"),
            # Sum as decimals so the result does not depend on row order.
            F.sum((1 / F.col("popularity")).cast("decimal(18, 12)")).alias(
                "allocation"
            ),
        )
    )
    enriched = with_cosine_similarity(pairs, embed_vertices(arcs.select("src", "dst")))
    enriched = lookup(enriched, common_neighbours, ["src", "dst"], "left")
    log_degrees = [
        F.log1p(F.zeroifnull(f"{endpoint}_partners")) for endpoint in ("src", "dst")
    ]
    features = F.array(
        F.isnotnull("closeness").cast("double"),
        F.zeroifnull("closeness"),
        F.log1p(F.zeroifnull("common")),
        F.sqrt(F.zeroifnull("allocation")),
        F.least(*log_degrees),
        F.greatest(*log_degrees),
    )
    return enriched.select(*pairs.columns, features.alias("features"))


def predict_pairs(
    assays: DataFrame, edges: DataFrame, is_training: Column
) -> DataFrame:
    """Return the assays outside the training set with their predicted interaction ``probability``.

    Assays are ``(src, dst, interacts, ...)``. A logistic regression is fitted on the training rows
    labelled 0 or 1; the labels of all other rows are never read. If either class is missing from
    the training set, every pair gets the smoothed positive rate.
    """
    featurized = materialize(with_pair_features(assays, edges))
    train_df = featurized.filter(is_training & F.col("interacts").isin(0, 1))
    test_df = featurized.filter(~is_training).drop("interacts")
    total, positives = train_df.agg(
        F.count("*"), F.count_if(F.col("interacts") == 1)
    ).first()
    if positives in (0, total):
        prior = F.lit((positives + 1) / (total + 2))
        return test_df.drop("features").withColumn("probability", prior)
    estimator = LogisticRegression(
        labelCol="interacts", regParam=REGULARIZATION, tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("features")))
    )
    # Scoring with a column expression stays within codegen and avoids sending the model to tasks.
    terms = (
        float(weight) * F.col("features")[i]
        for i, weight in enumerate(model.coefficients)
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return test_df.withColumn("probability", probability).drop("features")
