"""Collect Spark task metrics for a block of code from the event log."""

import json
from collections import defaultdict
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass
class ExecutionMetrics:
    """Row counts for join output, written output and per-task shuffle reads.

    ``moved_bytes`` sums shuffle, spill and output bytes. ``broadcast_rows`` counts rows broadcast.
    """

    joined: int = 0
    written: int = 0
    moved_bytes: int = 0
    broadcast_rows: int = 0
    shuffled: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    def largest_share(self, min_rows):
        """Return the largest fraction one task read of any shuffle of at least ``min_rows`` rows."""
        large_shuffles = [
            row_counts
            for row_counts in self.shuffled.values()
            if sum(row_counts) >= min_rows
        ]
        return max(max(row_counts) / sum(row_counts) for row_counts in large_shuffles)


@contextmanager
def measure(spark, folder):
    """Yield metrics for the jobs started in this context. The metrics are populated on exit."""
    run_id = uuid4().hex
    metrics = ExecutionMetrics()
    sc = spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        run_id,
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    sc.setLocalProperty("measured", run_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("measured", None)
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    _accumulate_metrics(
        [json.loads(line) for line in (folder / run_id).read_bytes().splitlines()],
        run_id,
        metrics,
    )


def _accumulate_metrics(events, run_id, metrics):
    jobs = [
        event
        for event in events
        if event.get("Properties", {}).get("measured") == run_id
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.get("Stage IDs", ())}
    plan_nodes = [
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ]
    for node in plan_nodes:
        plan_nodes.extend(node["children"])
    join_metrics = [
        metric
        for node in plan_nodes
        if "Join" in node["nodeName"]
        for metric in node["metrics"]
    ]
    join_metric_ids = {
        metric["accumulatorId"]
        for metric in join_metrics
        if "output rows" in metric["name"]
    }
    broadcast_metrics = [
        m
        for node in plan_nodes
        if node["nodeName"] == "BroadcastExchange"
        for m in node["metrics"]
    ]
    broadcast_metric_ids = {
        metric["accumulatorId"]
        for metric in broadcast_metrics
        if "output rows" in metric["name"]
    }
    execution_ids = {job["Properties"].get("spark.sql.execution.id") for job in jobs}
    for event in events:
        if "accumUpdates" in event and str(event["executionId"]) in execution_ids:
            metrics.broadcast_rows += sum(
                n
                for metric_id, n in event["accumUpdates"]
                if metric_id in broadcast_metric_ids
            )
        if "Task Metrics" in event and event["Stage ID"] in stage_ids:
            updates, task_metrics = (
                event["Task Info"]["Accumulables"],
                event["Task Metrics"],
            )
            metrics.joined += sum(
                int(update["Update"])
                for update in updates
                if update["ID"] in join_metric_ids
            )
            metrics.written += task_metrics["Output Metrics"]["Records Written"]
            metrics.moved_bytes += (
                task_metrics["Output Metrics"]["Bytes Written"]
                + task_metrics["Disk Bytes Spilled"]
            )
            metrics.moved_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            records_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            metrics.shuffled[event["Stage ID"]].append(records_read)
