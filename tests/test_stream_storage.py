"""Test that streaming state stays bounded over many micro-batches."""

from datetime import datetime

import pyarrow.parquet as pq

from rxweave.sources.versioned import MAX_CHANGE_SETS
from rxweave.streaming.catalog import COMPACTION_BATCHES, InteractionBuffer
from tests.support import create_arrow_table

NUM_BATCHES = 40
PREPARED_SCHEMA = "drug string, received_at timestamp_ntz, drug1 string, drug2 string"


def test_buffered_rows_and_directory_count_stay_bounded(spark, tmp_path):
    job = InteractionBuffer(spark, str(tmp_path / "job"))
    received_at = datetime(2024, 3, 4)
    for batch_id in range(NUM_BATCHES):
        # Each batch registers the drug needed to release the previous batch's buffered report.
        rows = [
            (f"d{batch_id}", received_at, None, None),
            (None, received_at, f"d{batch_id}", f"d{batch_id + 1}"),
        ]
        pq.write_table(
            create_arrow_table(rows, PREPARED_SCHEMA), tmp_path / f"batch{batch_id}"
        )
        job.apply(
            spark.read.schema(PREPARED_SCHEMA).parquet(f"{tmp_path}/batch{batch_id}"),
            str(batch_id),
        )
    assert job.edges.read().count() == NUM_BATCHES - 1 and job.waiting().count() == 1
    assert job.held.read().count() <= COMPACTION_BATCHES + 1
    assert all(
        len(list(table_dir.iterdir())) <= MAX_CHANGE_SETS
        for table_dir in tmp_path.glob("job/*")
    )
