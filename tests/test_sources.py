"""Test file readers and writers: output formats, lossless round trips and input validation."""

import csv
from itertools import product
from xml.etree import ElementTree

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rxweave import DISEASE, DRUG, Graph
from rxweave.errors import IncompleteSaveError
from rxweave.functions import tsv
from rxweave.functions.vertices import type_name, type_ordinal
from rxweave.model import VERTEX_SCHEMA
from rxweave.sources import versioned
from rxweave.sources.delimited import Dialect, read_delimited
from rxweave.sources.deliveries import read_lines
from rxweave.sources.edge_lists import read_edge_list
from rxweave.sources.graph_csv import load_graph, save_graph
from rxweave.sources.graphml import write_graphml
from rxweave.sources.versioned import VersionedTable, empty_table
from tests import brute_force
from tests.dirty_tables import EXTREME_IDS, EDGE_CASE_CODES
from tests.support import assert_same_rows, read_document_text, create_df, collect_rows

GRAPHML_NAMESPACE = "{http://graphml.graphdrawing.org/xmlns}"
JOB_FAILURES = (PySparkException, Py4JJavaError)


@pytest.fixture
def save_paths(tmp_path):
    return str(tmp_path / "vertices"), str(tmp_path / "edges")


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_edge_list_columns_are_read_by_name_as_strings(spark, tmp_path):
    (tmp_path / "list.tsv").write_bytes(
        b"Note\tDrug\tDisease\r\nx\t007\t1\r\ny\t7\t\r\n"
    )
    rows = collect_rows(read_edge_list(spark, str(tmp_path), "treatments"))
    assert_same_rows(rows, [("1", "007"), (None, "7")])


def test_edge_list_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('\ufeff"disease"\tDrug\n\nA\tx\nB\n')
    (tmp_path / "b.tsv").write_text('Drug\tnote\tDisease\n5" patch\t\tC')
    (tmp_path / "empty.tsv").write_text("\n")
    rows = collect_rows(read_edge_list(spark, str(tmp_path), "treatments"))
    assert_same_rows(rows, [("A", "x"), ("B", None), ("C", '5" patch')])


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("Disease\tDose\nA\t1\n", "lacks Drug"),
        ('Disease\tDrug\nA\t"x\nB\ty\n', "never closed"),
    ],
)
def test_malformed_edge_list_error_includes_file_name(
    spark, tmp_path, content, problem
):
    (tmp_path / "bad.tsv").write_text(content)
    with pytest.raises(ValueError, match=f"bad.tsv: .*{problem}"):
        read_edge_list(spark, str(tmp_path), "treatments")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_across_file_splits(spark, tmp_path, line_end):
    texts = [*enumerate_strings('a",\\\n', 4)[1:], "long\r\n" * 400, "x" * 50_000 + '"']
    rows = list(enumerate(texts))
    with open(tmp_path / "one.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [("note", "text", "n"), *((text[::-1], text, n) for n, text in rows)]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    column_types = {"n": "int", "text": "string"}
    parsed_df = read_delimited(
        session, str(tmp_path / "one.csv"), column_types, Dialect(",", False)
    )
    assert sorted(collect_rows(parsed_df)) == rows
    assert len(parsed_df.inputFiles()) > 10


def test_falls_back_to_python_parser_only_for_files_that_need_it(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    input_counts = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(lines_df, *args):
        input_counts.append(lines_df.count())
        return original_map_in_arrow(lines_df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    (tmp_path / "a.tsv").write_bytes(b'\r\nDisease\tDrug\r\n"A\t""1"\tx\r\n\t\r\n')
    (tmp_path / "b.tsv").write_text("Drug\tDisease\ny\tB\n")
    fast_path_rows = [('A\t"1', "x"), (None, None), ("B", "y")]
    assert_same_rows(
        collect_rows(read_edge_list(spark, str(tmp_path), "treatments")), fast_path_rows
    )
    assert input_counts == []
    (tmp_path / "c.tsv").write_text('Disease\tDrug\n"C\n2"\tz\n')
    (tmp_path / "d.tsv").write_text("Disease\tDrug\n" * 2)
    rows = collect_rows(read_edge_list(spark, str(tmp_path), "treatments"))
    assert_same_rows(rows, [*fast_path_rows, ("C\n2", "z"), ("Disease", "Drug")])
    assert input_counts == [5, 5]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    files = {
        "long.tsv": [f"line {n}\r" if n % 7 else "" for n in range(500)],
        "short.tsv": ["one"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    rows = collect_rows(read_lines(session, str(tmp_path)))
    assert_same_rows(
        [(path.rsplit("/")[-1], line_number, text) for path, line_number, text in rows],
        [
            (name, *numbered_line)
            for name, lines in files.items()
            for numbered_line in enumerate(lines, 1)
        ],
    )


def test_split_fields_matches_brute_force_on_all_short_lines(spark):
    lines = enumerate_strings('a"\t$', 6)
    fields_df = create_df(spark, zip(lines), "line string").withColumn(
        "f", tsv.split_fields(F.col("line"))
    )
    assert dict(collect_rows(fields_df)) == {
        line: brute_force.split_fields(line) for line in lines
    }


def test_type_names_round_trip_and_unknown_names_raise(spark):
    names_df = create_df(spark, [("Disease",), ("Drug",)], "name string")
    decoded_df = names_df.withColumn("type", type_ordinal("name")).withColumn(
        "again", type_name("type")
    )
    assert sorted(collect_rows(decoded_df)) == [
        ("Disease", DISEASE, "Disease"),
        ("Drug", DRUG, "Drug"),
    ]
    with pytest.raises(JOB_FAILURES, match="Unknown vertex type: drug"):
        create_df(spark, [("drug",)], "name string").select(
            type_ordinal("name")
        ).collect()


def test_csv_round_trip_preserves_codes_and_ids(spark, clinic, save_paths, tmp_path):
    codes = [None, *EDGE_CASE_CODES, *enumerate_strings('a "\\,\n\r\t\0#\ufeff', 3)]
    vertices = [(i + 1, i % 2, code) for i, code in enumerate(codes)]
    vertices += [(vertex_id, DRUG, "extreme") for vertex_id in EXTREME_IDS]
    edges_df = clinic.edges.union(clinic.edges)
    save_graph(Graph(create_df(spark, vertices, VERTEX_SCHEMA), edges_df), *save_paths)
    loaded_graph = load_graph(spark, *save_paths)
    assert_same_rows(collect_rows(loaded_graph.vertices), vertices)
    assert_same_rows(collect_rows(loaded_graph.edges), collect_rows(edges_df))
    headers = {
        part_file.read_bytes().split(b"\n")[0]
        for part_file in tmp_path.glob("*/part-*")
    }
    assert headers == {b"id,type,code", b"srcId,dstId,attr"}


def test_save_graph_writes_nothing_if_either_directory_exists(
    clinic, save_paths, tmp_path
):
    (tmp_path / "edges").mkdir()
    with pytest.raises(FileExistsError):
        save_graph(clinic, *save_paths)
    assert not (tmp_path / "vertices").exists()


def test_load_graph_rejects_incomplete_save(spark, clinic, save_paths):
    failing_edges_df = clinic.edges.withColumn(
        "kind", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(JOB_FAILURES):
        save_graph(Graph(clinic.vertices, failing_edges_df), *save_paths)
    with pytest.raises(IncompleteSaveError):
        load_graph(spark, *save_paths)


def test_save_and_load_reject_unknown_vertex_types(spark, clinic, save_paths, tmp_path):
    with pytest.raises(JOB_FAILURES, match="Unknown vertex type: 2"):
        save_graph(
            Graph(clinic.vertices.withColumn("type", F.lit(2)), clinic.edges),
            *save_paths,
        )
    (tmp_path / "v.csv").write_text("id,type,code\n1,2,x\n")
    (tmp_path / "e.csv").write_text("srcId,dstId,attr\n")
    with pytest.raises(ValueError, match="Unknown vertex type: 2"):
        load_graph(spark, str(tmp_path / "v.csv"), str(tmp_path / "e.csv"))


def test_single_files_load_with_doubled_quote_or_backslash_escapes(spark, tmp_path):
    paths = str(tmp_path / "v.csv"), str(tmp_path / "e.csv")
    (tmp_path / "e.csv").write_bytes(b"attr,more,dstId,srcId\r\n1,x,2,1\r\n")
    (tmp_path / "v.csv").write_bytes(
        b'code,id,type\r\n"a""\\",1,0\r\n"",2,1\r\n,3,1\r\n'
    )
    loaded_graph = load_graph(spark, *paths)
    assert sorted(collect_rows(loaded_graph.vertices)) == [
        (1, 0, 'a"\\'),
        (2, 1, ""),
        (3, 1, None),
    ]
    assert collect_rows(loaded_graph.edges) == [(1, 2, 1)]
    (tmp_path / "v.csv").write_text('id,type,code\n1,0,"a \\"b\\""\n')
    assert collect_rows(load_graph(spark, *paths, backslash_escapes=True).vertices) == [
        (1, 0, 'a "b"')
    ]
    with pytest.raises(JOB_FAILURES, match="Malformed quoted field"):
        load_graph(spark, *paths)
    (tmp_path / "v.csv").write_text("id,type,code\none,0,a\n")
    with pytest.raises(JOB_FAILURES, match="Not a bigint in the column id: one"):
        load_graph(spark, *paths)


def test_graphml_sections_form_one_well_formed_document(spark, clinic, tmp_path):
    edge_case_vertices = [
        (100 + i, DISEASE, code) for i, code in enumerate(EDGE_CASE_CODES)
    ]
    vertices_df = clinic.vertices.union(
        create_df(spark, edge_case_vertices, VERTEX_SCHEMA)
    )
    write_graphml(
        Graph(vertices_df, clinic.edges.repartition(3)), str(tmp_path / "graph")
    )
    *keys, graph = ElementTree.fromstring(read_document_text(tmp_path / "graph"))
    assert [key.get("id") for key in keys] == ["label", "weight", "r", "g", "b"]
    assert graph.attrib == {"id": "G", "edgedefault": "undirected"}
    tags = [element.tag.removeprefix(GRAPHML_NAMESPACE) for element in graph]
    assert tags == ["node"] * (8 + len(edge_case_vertices)) + ["edge"] * 9
    data_by_id = {
        element.get("id"): [child.text for child in element] for element in graph
    }
    assert len(data_by_id) == len(tags)
    assert data_by_id["n2"] == ["Drug Dr1", "255", "0", "0"]
    for vertex_id, _, code in edge_case_vertices:
        assert data_by_id[f"n{vertex_id}"] == [
            "Disease " + code.replace("\x07", "\ufffd"),
            "0",
            "0",
            "255",
        ]


class TestVersionedTable:
    SCHEMA = "key int, value bigint"

    def table(self, spark, tmp_path, **options):
        return VersionedTable(
            str(tmp_path / "table"), empty_table(spark, self.SCHEMA), **options
        )

    def test_upsert_keeps_latest_value_even_if_null(self, spark, tmp_path):
        table = self.table(spark, tmp_path, key=["key"])
        table.replace(create_df(spark, [(1, 10), (2, 20)], self.SCHEMA))
        snapshot_df = table.read()
        table.add(create_df(spark, [(2, None), (3, 30)], self.SCHEMA))
        assert dict(collect_rows(table.read())) == {1: 10, 2: None, 3: 30}
        assert dict(collect_rows(snapshot_df)) == {1: 10, 2: 20}

    def test_failed_write_preserves_previous_version(self, spark, tmp_path):
        table = self.table(spark, tmp_path)
        table.replace(create_df(spark, [(1, 10)], self.SCHEMA))
        with pytest.raises(JOB_FAILURES):
            table.replace(
                table.read().withColumn(
                    "value", F.raise_error("stopped").cast("bigint")
                )
            )
        assert collect_rows(self.table(spark, tmp_path).read()) == [(1, 10)]

    def test_add_is_idempotent_per_tag(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
        table = self.table(spark, tmp_path, key=["key"], merge={"value": F.sum})
        for tag in "aabccd":
            table.add(create_df(spark, [(1, 1)], self.SCHEMA), tag)
        assert collect_rows(table.read()) == [(1, 4)]
        assert len(list(tmp_path.glob("table/*_snapshot_*"))) == 1

    def test_directory_count_stays_bounded_across_appends(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 3)
        table = self.table(spark, tmp_path)
        for batch_id in range(20):
            batch_df = spark.range(1).select(
                F.lit(batch_id).alias("key"), F.col("id").alias("value")
            )
            (table.replace if batch_id == 4 else table.add)(batch_df, str(batch_id))
            assert len(list(tmp_path.glob("table/*"))) <= 7
        assert sorted(collect_rows(table.read(), "key")) == [
            (batch_id,) for batch_id in range(4, 20)
        ]

    def test_writer_removes_only_its_own_superseded_directories(self, spark, tmp_path):
        df = create_df(spark, [(1, 10)], self.SCHEMA).withColumn(
            "report", F.lit("not stored")
        )
        self.table(spark, tmp_path).replace(df)
        [other_writer_dir] = tmp_path.glob("table/*")
        table = self.table(spark, tmp_path)
        for _ in range(4):
            table.replace(df)
        assert (
            len(table.superseded()) == 2 and str(other_writer_dir) in table.superseded()
        )
        assert spark.read.parquet(str(other_writer_dir)).columns == ["key", "value"]
