"""Streaming jobs that turn raw reports into the graph's vertices and edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.functions.codes import has_codes
from rxweave.functions.vertices import type_name
from rxweave.operators.build import extract_vertex_mentions
from rxweave.operators.releases import assign_unused_ids
from rxweave.operators.skew import lookup
from rxweave.streaming.job import StreamJob
from rxweave.workspace import materialize

# Released reports stay in the buffer table for at most this many batches before compaction.
COMPACTION_BATCHES = 4

_VERTEX_KEY_COLUMNS = ["type_name", "code"]
_PAIR_COLUMNS = ["drug1", "drug2"]
_REPORT_COLUMNS = [*_PAIR_COLUMNS, "received_at"]
_KNOWN_AT_COLUMNS = ["drug1_known_at", "drug2_known_at"]


class VertexRegistry(StreamJob):
    """Assigns stable vertex ids to the diseases and drugs in a treatment stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.registry = self.table(
            "registry",
            "type_name string, code string, vertex_id bigint, "
            "first_received_at timestamp_ntz, mentions bigint",
            key=_VERTEX_KEY_COLUMNS,
            merge={"first_received_at": F.min, "mentions": F.sum},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        mentions = extract_vertex_mentions(stream, "received_at")
        return mentions.select(
            type_name("type").alias("type_name"), "code", "received_at"
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        increments = batch.groupBy(*_VERTEX_KEY_COLUMNS).agg(
            F.min("received_at").alias("first_received_at"),
            F.count("*").alias("mentions"),
        )
        vertex_id = F.col("vertex_id").alias("id")
        existing_vertices = self.registry.matching(
            batch.select(*_VERTEX_KEY_COLUMNS)
        ).select(*_VERTEX_KEY_COLUMNS, vertex_id)
        batch_vertices = materialize(
            increments.join(existing_vertices, _VERTEX_KEY_COLUMNS, "left")
        )
        used_ids = self.registry.versions().select(vertex_id)
        new_vertices = assign_unused_ids(
            batch_vertices.filter(F.isnull("id")), _VERTEX_KEY_COLUMNS, used_ids
        )
        upserts = batch_vertices.filter(F.isnotnull("id")).unionByName(new_vertices)
        self.registry.add(upserts.withColumnRenamed("id", "vertex_id"), tag)

    def result(self) -> DataFrame:
        return self.registry.read()


class InteractionDeduplicator(StreamJob):
    """Deduplicates an interaction stream by directed pair, logging each pair's first arrival time.

    The log is the job's only state: each batch is aggregated by pair and anti-joined against the
    log to drop pairs that were already seen.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.log = self.table(
            "log", "drug1 string, drug2 string, first_received_at timestamp_ntz"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_codes(*_PAIR_COLUMNS)).select(*_REPORT_COLUMNS)

    def apply(self, batch: DataFrame, tag: str) -> None:
        pairs = batch.groupBy(*_PAIR_COLUMNS).agg(
            F.min("received_at").alias("first_received_at")
        )
        existing_pairs = self.log.matching(batch.select(*_PAIR_COLUMNS))
        self.log.add(pairs.join(existing_pairs, _PAIR_COLUMNS, "left_anti"), tag)

    def result(self) -> DataFrame:
        return self.log.read()


class InteractionBuffer(StreamJob):
    """Buffers interaction reports and releases them as edges once both drugs appear in treatments.

    Takes a treatment stream and an interaction stream, each in arrival order. Release times are
    derived from row timestamps, so it does not matter which stream runs ahead. A buffered report
    is released in the batch where its last missing drug first appears. Every few batches, the
    buffer table is compacted to keep only the pending reports.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        report_schema = "drug1 string, drug2 string, received_at timestamp_ntz"
        self.drugs = self.table("drugs", "drug string, known_at timestamp_ntz")
        self.edges = self.table("edges", f"{report_schema}, released_at timestamp_ntz")
        self.held = self.table("held", report_schema)

    def prepare(self, treatments: DataFrame, interactions: DataFrame) -> DataFrame:
        drugs = treatments.filter(has_codes("drug")).select("drug", "received_at")
        reports = interactions.filter(has_codes(*_PAIR_COLUMNS)).select(
            *_PAIR_COLUMNS, "received_at"
        )
        return drugs.unionByName(reports, allowMissingColumns=True)

    def apply(self, batch: DataFrame, tag: str) -> None:
        treatments = batch.filter(F.isnotnull("drug"))
        batch_drugs = treatments.groupBy("drug").agg(
            F.min("received_at").alias("known_at")
        )
        existing_drugs = self.drugs.matching(treatments.select("drug"))
        new_drugs = materialize(batch_drugs.join(existing_drugs, "drug", "left_anti"))

        reports_to_retry = _with_known_at(self.held.read(), new_drugs).dropna(
            "all", subset=_KNOWN_AT_COLUMNS
        )
        new_reports = batch.filter(F.isnull("drug")).select(
            *_REPORT_COLUMNS, F.lit(True).alias("is_new")
        )
        reports = new_reports.union(
            reports_to_retry.select(*_REPORT_COLUMNS, F.lit(False))
        )
        referenced_drugs = reports.select(
            F.explode(F.array(*_PAIR_COLUMNS)).alias("drug")
        )
        drugs = materialize(self.drugs.matching(referenced_drugs).union(new_drugs))
        reports = _with_known_at(reports, drugs)

        released_reports = reports.filter(_both_drugs_known())
        released_at = F.greatest("received_at", *_KNOWN_AT_COLUMNS)
        # Write order matters: on replay, each remaining write sees the same state as the first attempt.
        self.edges.add(released_reports.withColumn("released_at", released_at), tag)
        newly_pending = reports.filter(F.col("is_new") & ~_both_drugs_known()).select(
            *_REPORT_COLUMNS
        )
        if self.held.change_sets() < COMPACTION_BATCHES:
            self.held.add(newly_pending, tag)
        else:
            still_pending = self._lacking(self.drugs.read().union(new_drugs))
            self.held.replace(still_pending.union(newly_pending), tag)
        self.drugs.add(new_drugs, tag)

    def waiting(self) -> DataFrame:
        """Return the buffered reports that still reference an unknown drug."""
        return self._lacking(self.drugs.read())

    def result(self) -> DataFrame:
        """Return each pair's report count, count of reports ever buffered, and first release time."""
        reports = self.edges.read().unionByName(
            self.waiting(), allowMissingColumns=True
        )
        was_buffered = ~F.col("released_at").eqNullSafe(F.col("received_at"))
        return reports.groupBy(*_PAIR_COLUMNS).agg(
            F.count("*").alias("reports"),
            F.count_if(was_buffered).alias("held_reports"),
            F.min("released_at").alias("first_released_at"),
        )

    def _lacking(self, drugs: DataFrame) -> DataFrame:
        return (
            _with_known_at(self.held.read(), drugs)
            .filter(~_both_drugs_known())
            .select(*_REPORT_COLUMNS)
        )


def _with_known_at(reports: DataFrame, drugs: DataFrame) -> DataFrame:
    for drug_column, known_at_column in zip(
        _PAIR_COLUMNS, _KNOWN_AT_COLUMNS, strict=True
    ):
        reports = lookup(
            reports, drugs.toDF(drug_column, known_at_column), drug_column, "left"
        )
    return reports


def _both_drugs_known() -> Column:
    return F.isnotnull(_KNOWN_AT_COLUMNS[0]) & F.isnotnull(_KNOWN_AT_COLUMNS[1])
