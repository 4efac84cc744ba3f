"""End-to-end job tests, run through the CLI where a command is available."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from rxweave import DRUG, INTERACTS, Graph
from rxweave.cli import main
from rxweave.jobs import store as store_jobs
from rxweave.jobs.build import build_or_load
from rxweave.sources import filesystem
from rxweave.sources.graph_csv import get_csv_dirs, load_graph
from rxweave.sources.store import GraphStore
from rxweave.workspace import (
    IterationStateTable,
    new_scratch_path,
    scratch_scope,
    get_shared_root,
)
from tests.support import assert_same_rows, read_document_text, create_df, collect_rows

TREATMENTS_TSV = "Disease\tDrug\nflu\ta\nflu\tb\ngout\tc\ncold\td\n"
INTERACTIONS_TSV = "Drug1\tDrug2\nc\ta\na\tunlisted\n"
EXPECTED_SUMMARY = "Edges: 5\nVertices: 7\nConnected components: 2\n"

# Vertex IDs assigned by the build: diseases first, then drugs, each sorted by code.
FLU, DRUG_A, DRUG_C = 1, 3, 5


def run(spark, *args):
    main([str(arg) for arg in args], spark)


def read_store_contents(store):
    return sorted(collect_rows(store.nodes.read())), sorted(
        collect_rows(store.relationships.read())
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    (base_dir / "lists").mkdir()
    (base_dir / "lists/treatments.tsv").write_text(TREATMENTS_TSV)
    (base_dir / "lists/interactions.tsv").write_text(INTERACTIONS_TSV)
    edge_list_paths = (
        base_dir / "lists/treatments.tsv",
        base_dir / "lists/interactions.tsv",
    )
    csv_dirs = base_dir / "vertices", base_dir / "edges"
    run(spark, "graph", *edge_list_paths, *csv_dirs, "--output", base_dir / "out")
    return SimpleNamespace(folder=base_dir, lists=edge_list_paths, saves=csv_dirs)


def test_build_writes_graphml_and_summary(built):
    assert (built.folder / "out/log.txt").read_text() == EXPECTED_SUMMARY
    graphml = read_document_text(built.folder / "out/graph.graphml")
    assert f'source="n{DRUG_C}" target="n{DRUG_A}"' in graphml


def test_build_handles_mixed_headers_and_multiline_fields(spark, built, tmp_path):
    (tmp_path / "list").mkdir()
    (tmp_path / "list/a.tsv").write_bytes(b"Drug\tDisease\r\na\tflu\r\nb\tflu\r\n")
    multiline_tsv = (
        b'note\tDisease\tDrug\r\n"one\r\ntwo\tno\tno"\tgout\tc\r\n\tcold\td\r\n'
    )
    (tmp_path / "list/b.tsv").write_bytes(multiline_tsv)
    edge_list_paths = tmp_path / "list", built.lists[1]
    run(spark, "graph", *edge_list_paths, *get_csv_dirs(tmp_path), "--output", tmp_path)
    assert (tmp_path / "log.txt").read_text() == EXPECTED_SUMMARY


def test_import_quarantines_invalid_edges(spark, tmp_path):
    csv_paths = tmp_path / "v.csv", tmp_path / "e.csv"
    csv_paths[0].write_text('type,id,code\n0,1,"two\nlines"\n1,2,a\n1,3,b\n')
    csv_paths[1].write_text("srcId,dstId,attr\n1,2,1\n1,2,1\n2,1,1\n2,9,2\n")
    run(spark, "graph", *csv_paths, "--output", tmp_path / "loaded")
    assert (
        (tmp_path / "loaded/log.txt").read_text().startswith("Edges: 4\nVertices: 4\n")
    )
    out_dir = tmp_path / "out"
    run(spark, "import", *csv_paths, "--output", out_dir)
    assert (
        out_dir / "log.txt"
    ).read_text() == "Edges: 2\nVertices: 3\nConnected components: 2\n"
    assert (
        collect_rows(load_graph(spark, *get_csv_dirs(out_dir)).edges) == [(1, 2, 1)] * 2
    )
    quarantined_rows = sorted(
        collect_rows(spark.read.parquet(str(out_dir / "quarantine")))
    )
    assert quarantined_rows == [(2, 1, 1, "wrong_kind"), (2, 9, 2, "dangling")]
    with pytest.raises(FileExistsError):
        run(spark, "import", *csv_paths, "--output", out_dir)


def test_store_expand_handover_and_restore(spark, clinic, tmp_path):
    store_dir = tmp_path / "store"
    store_jobs.export_graph(GraphStore.open(spark, str(store_dir)), clinic)
    args = "--direction", "in", "--hops", 1, 2, "--labels", "Disease", "Drug", "--count"
    run(
        spark,
        "expand",
        "--store",
        store_dir,
        "--focus",
        2,
        *args,
        "--output",
        tmp_path / "found",
    )
    expanded_rows = sorted(collect_rows(spark.read.parquet(str(tmp_path / "found"))))
    assert expanded_rows == [(2, "Dr1", 5), (3, "Dr2", 3)]

    files_before = set(store_dir.rglob("*"))
    run(spark, "handover", store_dir, "--output", tmp_path / "plain")
    nodes, edges = (
        pq.read_table(tmp_path / "plain" / name) for name in ("nodes", "relationships")
    )
    assert nodes.column_names == ["node_id", "node_type", "code", "node_labels"]
    assert (len(nodes), len(edges), edges.column_names) == (8, 9, ["src_id", "dest_id"])
    run(spark, "restore", store_dir, "--output", tmp_path / "back")
    restored = load_graph(spark, *get_csv_dirs(tmp_path / "back"))
    assert_same_rows(collect_rows(restored.vertices), collect_rows(clinic.vertices))
    assert_same_rows(collect_rows(restored.edges), collect_rows(clinic.edges))
    assert set(store_dir.rglob("*")) == files_before
    with pytest.raises(FileNotFoundError):
        run(spark, "handover", tmp_path / "nowhere", "--output", tmp_path / "nothing")


def test_build_does_not_overwrite_existing_graph(spark, built, tmp_path):
    with pytest.raises(FileExistsError):
        run(spark, "graph", *built.lists, *built.saves, "--output", tmp_path)
    assert not list(tmp_path.iterdir())


def test_graph_command_loads_from_two_paths_and_rejects_fewer(
    spark, built, tmp_path, capsys
):
    run(spark, "graph", *built.saves, "--output", tmp_path)
    assert (
        capsys.readouterr().out
        == (tmp_path / "log.txt").read_text()
        == EXPECTED_SUMMARY
    )
    with pytest.raises(SystemExit):
        run(spark, "graph", built.saves[0])
    with pytest.raises(ValueError, match="two paths"):
        build_or_load(spark, [str(built.saves[0])], str(tmp_path))


def test_ingest_builds_same_graph_from_directory(spark, built, tmp_path):
    run(spark, "ingest", built.folder / "lists", "--output", tmp_path)
    assert (tmp_path / "log.txt").read_text() == EXPECTED_SUMMARY
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine/interactions"))
    assert collect_rows(rejected_df) == [("a", "unlisted", "unknown_drug2")]
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 2


def test_score_populates_store_for_path_search(spark, built, tmp_path):
    args = "--store", tmp_path / "store", "--focus", FLU
    run(spark, "score", *built.saves, *args, "--output", tmp_path / "scored")
    report = read_document_text(tmp_path / "scored/report")
    assert report == f"{EXPECTED_SUMMARY}Arr size is: 1\n{DRUG_A}, Drug a, 3\n"
    run(spark, "expand", *args, "--output", tmp_path / "found")
    expanded_df = spark.read.parquet(str(tmp_path / "found"))
    assert sorted(collect_rows(expanded_df)) == [(DRUG_A, "a"), (DRUG_C, "c")]


def test_queries_are_listed_and_run_by_name(spark, datasets, tmp_path, capsys):
    run(spark, "list")
    assert "\nseed_marks: Every vertex" in capsys.readouterr().out
    dataset = next(iter(datasets.values()))
    run(spark, "query", "seed_marks", dataset.folder, "--output", tmp_path / "marks")
    result_df = spark.read.parquet(str(tmp_path / "marks/result"))
    assert result_df.count() == len(dataset.sql("FROM saved_vertices"))


def test_export_and_labelling_are_idempotent(spark, clinic, tmp_path):
    store = GraphStore.open(spark, str(tmp_path))
    store_jobs.export_graph(
        store, Graph.from_rows(spark, [(0, DRUG, "old")], [(0, 0, INTERACTS)])
    )
    store_jobs.label_nodes(store)
    snapshots = []
    for _ in range(2):
        store_jobs.export_graph(store, clinic)
        store_jobs.label_nodes(store)
        snapshots.append(read_store_contents(store))
    nodes, relationships = snapshots[0]
    assert snapshots[1] == snapshots[0]
    assert nodes[0] == (0, "Disease", "Dis1", ["Vertex", "Drug", "Disease"], None)
    assert nodes[2] == (2, "Drug", "Dr1", ["Vertex", "Drug"], None)
    assert (len(nodes), len(relationships)) == (8, 10)


def test_upsert_by_code_reuses_nodes_and_is_idempotent(spark, clinic, tmp_path):
    store = GraphStore.open(spark, str(tmp_path))
    store_jobs.export_graph(store, clinic)
    treatments_df = create_df(
        spark, [("Dis1", "Dr1"), ("Dis1", "new")], "disease string, drug string"
    )
    interactions_df = create_df(spark, [("new", "Dr1")], "drug1 string, drug2 string")
    first_export_df = store_jobs.export_lists(store, treatments_df, interactions_df)
    outcomes = collect_rows(first_export_df, "dest_code", "outcome")
    assert_same_rows(
        outcomes, [("Dr1", "matched"), ("new", "inserted"), ("Dr1", "inserted")]
    )
    nodes, relationships = read_store_contents(store)
    assert nodes[8:] == [(8, "Drug", "new", ["Vertex"], None)]
    second_export_df = store_jobs.export_lists(store, treatments_df, interactions_df)
    assert collect_rows(second_export_df, "outcome") == [("matched",)] * 3
    assert read_store_contents(store) == (nodes, relationships)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch_scope(spark):
        scratch_dir = Path(new_scratch_path(spark, "probe")).parent
        assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        table = IterationStateTable()
        state_df = table.advance(table.advance(spark.range(3)).filter("id > 0"))
        assert state_df.count() == 2
        assert len(list(scratch_dir.iterdir())) == 1
    assert not scratch_dir.exists()


@pytest.mark.parametrize("default_file_system", ["file:", "hdfs://cluster"])
def test_cluster_requires_shared_storage(monkeypatch, default_file_system):
    monkeypatch.setattr(
        filesystem, "qualify", lambda spark, path: default_file_system + path
    )
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, sparkUser=lambda: "me"
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    if default_file_system == "file:":
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_root(session)
    else:
        assert get_shared_root(session) == "hdfs://cluster/tmp/rxweave-me"
