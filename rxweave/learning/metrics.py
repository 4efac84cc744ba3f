"""Metrics for evaluating scores against laboratory labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.operators.ranking import with_running_total


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute ROC AUC: the probability that a row labelled 1 scores higher than one labelled 0.

    Scores are compared exactly and ties count as half. Rows with a null score or label are
    ignored. Returns ``None`` unless both classes are present.
    """
    histogram = (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(F.col(score_col).alias("level"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("ones"),
            F.count_if(F.col(label_col) == 0).alias("zeros"),
        )
    )
    ranked = with_running_total(histogram, ["level"], F.col("zeros"), "lower")
    ranked = ranked.withColumn(
        "wins", F.col("ones") * (F.col("lower") + F.col("zeros") / 2)
    )
    num_pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return ranked.agg(F.try_divide(F.sum("wins"), num_pairs)).first()[0]
