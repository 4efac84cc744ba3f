"""Queries that backfill a streaming job from full tables and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxweave.operators.formulary import Formulary
from rxweave.plans.store import open_working_store
from rxweave.sources import filesystem
from rxweave.sources.tables import Tables
from rxweave.streaming.backfill import backfill
from rxweave.streaming.catalog import (
    InteractionDeduplicator,
    InteractionBuffer,
    VertexRegistry,
)
from rxweave.streaming.event_time import ReciprocalReports, WeeklyDrugReports
from rxweave.streaming.monitors import (
    CaseAlerts,
    IncrementalComponents,
    IncrementalScores,
)
from rxweave.streaming.store import StoreUpserts
from rxweave.workspace import resolve_output_folder


def stream_vertex_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a stable ID to each disease and drug as treatment reports arrive."""
    job = VertexRegistry(spark, _new_job_dir(spark, output_dir))
    return backfill(job, _load_reports(spark, data_dir, "treatments"))


def stream_distinct_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate interaction reports by directed drug pair into an append-only log."""
    job = InteractionDeduplicator(spark, _new_job_dir(spark, output_dir))
    return backfill(job, _load_reports(spark, data_dir, "interactions"))


def stream_held_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Buffer each interaction report until both of its drugs appear in treatment reports."""
    job = InteractionBuffer(spark, _new_job_dir(spark, output_dir))
    treatments = _load_reports(spark, data_dir, "treatments")
    return backfill(job, treatments, _load_reports(spark, data_dir, "interactions"))


def stream_weekly_drug_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count interaction reports per drug and event-time week, separating out late rows."""
    job = WeeklyDrugReports(spark, _new_job_dir(spark, output_dir))
    return backfill(job, Tables(spark, data_dir).read("interactions"))


def stream_reciprocal_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the interactions reported in both directions within a week."""
    job = ReciprocalReports(spark, _new_job_dir(spark, output_dir))
    return backfill(job, _load_reports(spark, data_dir, "interactions"))


def stream_interaction_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update drug scores and flags as the release's edges arrive."""
    tables = Tables(spark, data_dir)
    job = IncrementalScores(
        spark, _new_job_dir(spark, output_dir), tables.saved_graph(), tables.focus()
    )
    return backfill(job, tables.saved_edges())


def stream_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the store, keeping each node's latest export, and return the nodes."""
    tables = Tables(spark, data_dir)
    job = StoreUpserts(
        spark, _new_job_dir(spark, output_dir), open_working_store(tables, output_dir)
    )
    return backfill(job, tables.read("triplet_feed"))


def stream_case_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cases affected by each new interaction in the feed."""
    tables = Tables(spark, data_dir)
    formulary = Formulary.from_edges(tables.saved_edges())
    cases = tables.read("case_diseases")
    job = CaseAlerts(spark, _new_job_dir(spark, output_dir), cases, formulary)
    return backfill(job, tables.read("triplet_feed"))


def stream_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update connected components as the feed's edges arrive."""
    job = IncrementalComponents(spark, _new_job_dir(spark, output_dir))
    return backfill(job, Tables(spark, data_dir).read("triplet_feed"))


def _new_job_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job directory path, failing if it already exists.

    Backfilling into a previous run's directory would double-count rows.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/job"
    filesystem.require_absent(spark, job_dir)
    return job_dir


def _load_reports(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return Tables(spark, data_dir).read(table_name).drop("origin", "note")
