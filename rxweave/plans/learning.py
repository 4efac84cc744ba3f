"""Models trained on the reports and evaluated against later reports or laboratory assays."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.learning.clustering import cluster_therapeutic_areas
from rxweave.learning.embeddings import embed_vertices, with_cosine_similarity
from rxweave.learning.link_prediction import predict_pairs
from rxweave.learning.metrics import area_under_roc
from rxweave.learning.recommendation import recommend
from rxweave.operators.build import get_treatment_pairs
from rxweave.operators.edges import build_neighbour_arcs
from rxweave.sources import filesystem
from rxweave.sources.tables import Tables
from rxweave.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

# Train/test split: models train on data before this date and predict from this date onwards.
CUTOFF_DATE = "2024-07-01"


def predict_interactions(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Predict the drug interaction probability for each assay on or after the cutoff."""
    tables = Tables(spark, data_dir)
    is_training = _is_before("tested_at", cutoff)
    predictions = predict_pairs(
        _load_assays(tables), tables.reported_interactions(), is_training
    )
    return predictions.select("assay_id", "probability")


def recommend_treatments(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF_DATE
) -> DataFrame:
    """Recommend the ten drugs most likely to be reported for each disease after the cutoff."""
    training = (
        Tables(spark, data_dir)
        .read("treatments")
        .filter(_is_before("received_at", cutoff))
    )
    return recommend(get_treatment_pairs(training), k=10)


def drug_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed each interacting drug as a unit vector; log and write the ROC AUC on the assays."""
    tables = Tables(spark, data_dir)
    arcs = materialize(build_neighbour_arcs(tables.reported_interactions()))
    embeddings = embed_vertices(arcs)
    auc = area_under_roc(
        with_cosine_similarity(_load_assays(tables), embeddings),
        "closeness",
        "interacts",
    )
    metrics_path = f"{resolve_output_folder(spark, output_dir)}/metrics.json"
    filesystem.write_small_text(
        spark, metrics_path, json.dumps({"area_under_roc": auc})
    )
    logger.info(
        "Area under the ROC curve on the assays: %s (written to %s)", auc, metrics_path
    )
    return embeddings.drop("packed").withColumnRenamed("id", "drug")


def disease_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster treated diseases into therapeutic areas, listing each area's typical drugs."""
    return cluster_therapeutic_areas(
        get_treatment_pairs(Tables(spark, data_dir).read("treatments"))
    )


def _load_assays(tables: Tables) -> DataFrame:
    return tables.read("pair_assays").withColumnsRenamed(
        {"drug1": "src", "drug2": "dst"}
    )


def _is_before(column: str, cutoff: str) -> Column:
    return F.col(column) < F.lit(cutoff).cast("timestamp_ntz")
