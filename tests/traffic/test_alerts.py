"""Test that alert micro-batches do not broadcast the static tables."""

from datetime import datetime

from rxweave.operators.formulary import Formulary
from rxweave.streaming.backfill import backfill
from rxweave.streaming.monitors import CaseAlerts
from rxweave.workspace import materialize
from tests.event_log import measure
from tests.support import create_edges_df, create_df, collect_rows

FEED_SCHEMA = "src_id bigint, dest_id bigint, src_type string, dest_type string, sent_at timestamp_ntz"
NUM_CASES = 60_000


def test_cases_of_common_disease_are_not_broadcast(spark, tmp_path):
    common_cases = spark.range(NUM_CASES).selectExpr(
        "xxhash64(id) AS case_id", "1L AS disease_id"
    )
    cases = materialize(
        common_cases.union(create_df(spark, [(5, 1), (5, 2)], "a bigint, b bigint"))
    )
    treatments = create_df(
        spark, [(1, 11), (2, 12)], "disease_id bigint, drug_id bigint"
    )
    sent_at = datetime(2024, 1, 1)
    formulary = Formulary(treatments, create_edges_df(spark, [(11, 13)]))
    feed = create_df(spark, [(12, 11, "Drug", "Drug", sent_at)], FEED_SCHEMA)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with measure(spark, tmp_path) as metrics:
        job = CaseAlerts(spark, str(tmp_path / "job"), cases, formulary)
        alerts = backfill(job, feed, deliveries=1)
    assert collect_rows(alerts) == [(5, 11, 12, sent_at)]
    assert 0 < metrics.broadcast_rows < NUM_CASES
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold
