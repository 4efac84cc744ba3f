"""Test that the counters used by modularity sweeps preserve their bucketing."""

from rxweave.operators.iteration import BucketedCounters
from tests.support import create_df, collect_rows

CHANGE_SCHEMA = "id string, value int, n bigint"


def test_counters_are_read_without_shuffle_and_table_is_dropped_on_exit(
    shuffling, capsys
):
    with BucketedCounters(["id"], ["value"], ["n"], buckets=3) as counters:
        counters.add(
            create_df(shuffling, [("a", 1, 1), ("a", 2, 1), ("b", 1, 1)], CHANGE_SCHEMA)
        )
        for old, new in [(2, 3), (3, 4)]:
            assert (
                counters.add(
                    create_df(shuffling, [("a", old, -1), ("a", new, 1)], CHANGE_SCHEMA)
                )
                == 2
            )
            assert sorted(collect_rows(counters.around_latest())) == [
                ("a", 1, 1),
                ("a", new, 1),
            ]
        assert sorted(collect_rows(counters.read())) == [
            ("a", 1, 1),
            ("a", 4, 1),
            ("b", 1, 1),
        ]
        counters.around_latest().groupBy("id").count().explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan
    assert not [
        row for row in shuffling.sql("SHOW TABLES").collect() if row.tableName in plan
    ]
