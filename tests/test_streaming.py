"""Test that streaming jobs process records exactly once, even with a failure after every write."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rxweave.operators.formulary import Formulary
from rxweave.sources.store import GraphStore
from rxweave.sources.tables import SCHEMAS
from rxweave.sources.versioned import VersionedTable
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
from tests.support import assert_same_rows, create_df, collect_rows

MONDAY = datetime(2024, 3, 4)
SIMULATED_FAILURE_MESSAGE = "simulated stop"


def day(offset):
    return MONDAY + timedelta(days=offset)


def report(src_code, dst_code, reported, received=None):
    return (
        src_code,
        dst_code,
        None,
        None,
        day(reported),
        day(reported if received is None else received),
    )


def make_triplet(src_id, dst_id, export_day, src_code=None, src_type="Drug"):
    return (
        src_id,
        src_type,
        src_code,
        dst_id,
        "Drug",
        None,
        day(export_day),
        day(export_day),
    )


class AppendableFileSource:
    """A Parquet streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = SCHEMAS.get(schema, schema)
        self.stream = spark.readStream.schema(self.schema).parquet(self.folder)

    def send(self, *rows):
        create_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.folder, mode="append"
        )
        return self.stream


@pytest.fixture
def source(spark, tmp_path):
    return lambda schema: AppendableFileSource(
        spark, tmp_path / schema.split()[0], schema
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(autouse=True)
def stop_after_every_write(monkeypatch, tmp_path):
    seen_writes = set()

    def inject_failure(write_fn):
        def write_then_fail(table, df, tag=""):
            result = write_fn(table, df, tag)
            if (
                table.path.startswith(str(tmp_path))
                and (table.path, tag) not in seen_writes
            ):
                seen_writes.add((table.path, tag))
                raise RuntimeError(SIMULATED_FAILURE_MESSAGE)
            return result

        return write_then_fail

    for method_name in ("add", "replace"):
        monkeypatch.setattr(
            VersionedTable,
            method_name,
            inject_failure(getattr(VersionedTable, method_name)),
        )


def run_until_complete(job, *streams):
    """Restart the job after each injected failure until it succeeds, then return its result rows."""
    for attempt in range(10):
        try:
            job.start(*streams).awaitTermination()
        except StreamingQueryException as exc:
            assert SIMULATED_FAILURE_MESSAGE in str(exc)
        else:
            assert attempt > 0
            return collect_rows(job.result())
    pytest.fail("The job never got through")


def test_vertex_ids_are_stable_across_batches(spark, source, folder):
    job = VertexRegistry(spark, folder)
    treatments = source("treatments")
    initial_rows = run_until_complete(
        job, treatments.send(report("m", "x", 5), report(None, "x", 6))
    )
    assert_same_rows(
        initial_rows, [("Disease", "m", 0, day(5), 1), ("Drug", "x", 1, day(5), 2)]
    )
    updated_rows = run_until_complete(job, treatments.send(report("a", "x", 2)))
    assert_same_rows(
        updated_rows,
        [
            ("Disease", "m", 0, day(5), 1),
            ("Drug", "x", 1, day(2), 3),
            ("Disease", "a", 2, day(2), 1),
        ],
    )


def test_interactions_are_deduplicated_regardless_of_arrival_time(
    spark, source, folder
):
    job = InteractionDeduplicator(spark, folder)
    reports = source("interactions")
    run_until_complete(
        job, reports.send(report("a", "b", 1), report("a", "b", 0), report("a", "", 1))
    )
    deduplicated_rows = run_until_complete(
        job, reports.send(report("a", "b", 900), report("b", "a", 900))
    )
    assert_same_rows(deduplicated_rows, [("a", "b", day(0)), ("b", "a", day(900))])


def test_reports_with_unknown_drugs_are_buffered_across_restarts(spark, source, folder):
    job = InteractionBuffer(spark, folder)
    treatments = source("treatments")
    reports = source("interactions")
    duplicates = report("a", "b", 1), report("a", "b", 1)
    buffered_rows = run_until_complete(
        job, treatments.send(report("d", "a", 0)), reports.send(*duplicates)
    )
    assert buffered_rows == [("a", "b", 2, 2, None)]
    streams = treatments.send(report(None, "b", 3)), reports.send(report("a", "b", 4))
    released_rows = run_until_complete(job, *streams)
    assert released_rows == [("a", "b", 3, 2, day(3))]
    assert job.edges.read().count() == 3 and job.waiting().isEmpty()


def test_weekly_counts_quarantine_only_late_rows(spark, source, folder):
    job = WeeklyDrugReports(spark, folder)
    reports = source("interactions")
    run_until_complete(
        job, reports.send(report("a", "a", 0), report("z", "z", 700, received=1))
    )
    counts = run_until_complete(
        job, reports.send(report("a", "b", 6, 13), report("a", "b", 6, 13.001))
    )
    week_start = MONDAY.date()
    assert_same_rows(
        counts, [(week_start, "a", 2), (week_start, "b", 1), (day(700).date(), "z", 1)]
    )
    assert collect_rows(job.quarantine.read(), "received_at", "reason") == [
        (day(13.001), "late")
    ]


def test_reciprocal_reports_match_across_batches_until_state_expires(
    spark, source, folder
):
    job = ReciprocalReports(spark, folder)
    reports = source("interactions")
    first_batch = (
        report("old", "x", -1),
        report("a", "b", 0),
        report("c", "d", 0),
        report("y", "z", 14),
    )
    assert run_until_complete(job, reports.send(*first_batch)) == []
    assert sorted(collect_rows(job.open_periods.read(), "drug_a")) == [
        ("a",),
        ("c",),
        ("y",),
    ]
    confirmed_pairs = run_until_complete(
        job, reports.send(report("b", "a", 7, 14), report("d", "c", 7.001, 14))
    )
    assert confirmed_pairs == [("a", "b", day(7))]


def test_flag_is_cleared_when_score_increases(spark, clinic, source, folder):
    job = IncrementalScores(spark, folder, clinic, [0])
    edges = source("src bigint, dst bigint")
    assert run_until_complete(job, edges.send((0, 2), (3, 2), (1, 4), (2, 0))) == [
        (2, 1, 1, 3, True)
    ]
    assert run_until_complete(job, edges.send((0, 2))) == [(2, 2, 1, 4, False)]


def test_merged_components_use_minimum_label(spark, source, folder):
    job = IncrementalComponents(spark, folder)
    feed = source("triplet_feed")
    initial_rows = run_until_complete(
        job,
        feed.send(make_triplet(5, 6, 0), make_triplet(7, 8, 0), make_triplet(9, 9, 0)),
    )
    assert sorted(initial_rows) == [
        (5, 5, 2),
        (6, 5, 2),
        (7, 7, 2),
        (8, 7, 2),
        (9, 9, 1),
    ]
    merged_rows = run_until_complete(
        job,
        feed.send(
            make_triplet(8, 1, 1), make_triplet(1, 6, 1), make_triplet(None, 9, 1)
        ),
    )
    assert sorted(merged_rows) == [
        *((node, 1, 5) for node in (1, 5, 6, 7, 8)),
        (9, 9, 1),
    ]


def test_alert_keeps_earliest_export_time(spark, clinic, source, folder):
    cases_df = create_df(spark, [(1, 0), (1, 7), (2, 0)], SCHEMAS["case_diseases"])
    job = CaseAlerts(spark, folder, cases_df, Formulary.from_edges(clinic.edges))
    feed = source("triplet_feed")
    assert run_until_complete(
        job, feed.send(make_triplet(5, 6, 7), make_triplet(4, 5, 7))
    ) == [(1, 5, 6, day(7))]
    assert run_until_complete(job, feed.send(make_triplet(6, 5, 0))) == [
        (1, 5, 6, day(0))
    ]


def test_upsert_keeps_latest_export_per_node(spark, source, folder, tmp_path):
    job = StoreUpserts(spark, folder, GraphStore.open(spark, str(tmp_path / "store")))
    feed = source("triplet_feed")
    run_until_complete(
        job,
        feed.send(make_triplet(1, 2, 7, "new"), make_triplet(3, 2, 7, src_type="Gene")),
    )
    nodes = run_until_complete(
        job, feed.send(make_triplet(1, 2, 0, "older"), make_triplet(2, 2, 14, "newest"))
    )
    assert sorted(nodes) == [
        (1, "Drug", "new", day(7), 1),
        (2, "Drug", "newest", day(14), 1),
    ]
    assert collect_rows(job.quarantine.read(), "src_id", "reason") == [
        (3, "unknown_type")
    ]
