"""Small versions of all input tables, covering the edge cases their data contracts allow.

All data is synthetic, including the deliberately malformed lines and codes.
"""

import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from rxweave.sources.tables import SCHEMAS
from tests.support import create_arrow_table

EDGE_CASE_CODES = [
    "007",
    "7",
    "d1",
    " D1 ",
    " ",
    "null",
    "a&b<c>]]>",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines\r\n",
    "tab\tbed",
    "#bell\x07",
    "\u00e9",
    "e\u0301",
    "\uff5a",
    "\U0001d6c2",
    "x" * 2000,
]
EXTREME_IDS = [-(2**63), -5, 0, 2**32, 2**63 - 1]

EDGE_LIST_FILES = {
    "plain.tsv": [
        "Disease\tDrug",
        "A\t007",
        "A\t007",
        "B\t7",
        "\tlone",
        "C",
        "D\tx\tsurplus",
    ],
    "marked.tsv": [
        "\ufeff",
        " \t",
        '\ufeffnote\t"DRUG2"\tdrug1\r',
        '"a\tb"\t7\t007\r',
        "\r",
        "\t\tx",
    ],
    "quotes.tsv": [
        "Drug\tDisease\tdrug",
        '5" patch\t"E"\tz',
        '"a"b\t""\t',
        '"open\t x "y"',
        '"\t"',
    ],
    "both.tsv": ["Drug1\tDrug2\tDisease\tDrug", "p\tq\tF\tx"],
    "header-only.tsv": ["Drug1\tDrug2"],
    "unusable.tsv": ["Condition\tDrug", "G\tx", "G"],
    "blank.tsv": ["", "\t "],
}


def write_dirty_tables(folder: Path, seed: int = 1) -> Path:
    """Write all tables to ``folder`` as Parquet files and return the folder path."""
    rng = random.Random(seed)
    for name, rows in {
        **_generate_code_keyed_tables(rng),
        **_generate_id_keyed_tables(rng),
    }.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return folder


def _generate_code_keyed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    diseases = [None, "", *EDGE_CASE_CODES[:6], *(f"Z{i}" for i in range(25))]
    drugs = [None, "", *EDGE_CASE_CODES, *(f"D{i}" for i in range(40))]
    drug_cluster = [*EDGE_CASE_CODES[-6:], *(f"D{i}" for i in range(6))]

    def generate_report(left, right):
        # Use whole hours around a DST transition, with delays on the one-week boundary.
        reported_at = datetime(2024, 3, 10, 2) + timedelta(
            hours=rng.randrange(-20, 80) * 42
        )
        delay = timedelta(hours=rng.choice([0, 1, 1, 168, 169, 900, -2000]))
        origin = rng.choice([None, "ward", "trial"])
        note = rng.choice([None, None, 'free\ttext\n"quoted"'])
        timestamps = (None if rng.random() < 0.05 else reported_at), reported_at + delay
        return left, right, origin, note, *timestamps

    treatments = [
        generate_report(rng.choice(diseases), rng.choice(drugs)) for _ in range(150)
    ]
    treatments += [generate_report(rng.choice(diseases), "D0") for _ in range(70)]
    interactions = [
        generate_report(*rng.choices([*drugs, "Z1", "stranger"], k=2))
        for _ in range(70)
    ]
    interactions += [
        generate_report(*rng.choices(drug_cluster, k=2)) for _ in range(130)
    ]
    interactions += [generate_report(*rng.sample(["D0", "D1"], 2)) for _ in range(30)]
    assays = [
        (
            assay_id,
            *rng.choices([*drugs, "untested"], k=2),
            rng.choice([0, 1, None]),
            tested_at,
        )
        for assay_id, tested_at in enumerate(
            [datetime(2024, 6, 30, 23), datetime(2024, 7, 1)] * 30
        )
    ]
    return {
        "treatments": treatments + treatments[:10],
        "interactions": interactions + interactions[:10],
        "pair_assays": assays,
        "edge_list_lines": [
            (file_name, 2 * line_number, line)
            for file_name, lines in EDGE_LIST_FILES.items()
            for line_number, line in reversed(list(enumerate(lines, 1)))
        ],
    }


def _generate_id_keyed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    diseases = [EXTREME_IDS[1], EXTREME_IDS[2], *range(100, 120)]
    drugs = [EXTREME_IDS[0], *EXTREME_IDS[3:], *range(200, 240)]
    chain_ids = list(range(300, 312))
    isolated_ids = [400, 401]
    unknown_ids = [900, 901]
    candidate_ids = [*diseases, *drugs, *unknown_ids]

    def sample_code(prefix):
        return rng.choice(
            [None, "", *EDGE_CASE_CODES, *(f"{prefix}{i}" for i in range(25))]
        )

    def sample_node_type():
        return rng.choice(["Drug"] * 8 + ["Disease"] * 3 + ["drug", None])

    def generate_feed_row():
        endpoints = [
            (
                rng.choice([*candidate_ids, None, 950, 951]),
                sample_node_type(),
                sample_code("D"),
            )
            for _ in "ab"
        ]
        sent_at = datetime(2024, 1, 1) + timedelta(weeks=rng.randrange(3))
        return (
            *endpoints[0],
            *endpoints[1],
            sent_at,
            sent_at + timedelta(days=rng.randrange(40)),
        )

    vertices = [
        (vertex, 0, sample_code("Z")) for vertex in [*diseases, isolated_ids[0]]
    ]
    vertices += [
        (vertex, 1, sample_code("D"))
        for vertex in [*drugs, *chain_ids, isolated_ids[1]]
    ]
    edges = [(rng.choice(diseases), rng.choice(drugs), 1) for _ in range(80)]
    edges += [(*rng.choices(drugs[:12], k=2), 2) for _ in range(30)]
    edges += [(*rng.choices(drugs, k=2), 2) for _ in range(25)]
    edges += [(drugs[3], rng.choice(drugs), 2) for _ in range(20)]
    edges += [
        (*rng.choices(candidate_ids, k=2), rng.choice([1, 2, 3])) for _ in range(25)
    ]
    edges += [(*pair, 2) for pair in pairwise(chain_ids)]
    edges += [(305, 303, 2), (902, 902, 2), (903, 904, 1)]
    labels = [["Vertex"], ["Vertex"], [], ["Vertex", "Drug", "Drug"], ["Disease", None]]
    nodes = [
        (node, sample_node_type(), sample_code("D"), rng.choice(labels))
        for node in candidate_ids[::2] + [960]
    ]
    nodes += [
        (node, "Drug", code, ["Vertex"])
        for node, _, code in vertices
        if node in drugs[1::4]
    ]
    stored_ids = [node[0] for node in nodes if node[0] != 960]
    pairs = {edge[:2] for edge in edges[::3]} | {
        (node, node) for node in stored_ids[::4]
    }
    pairs |= {tuple(rng.sample(stored_ids, 2)) for _ in range(40)}
    pairs |= {pair[::-1] for pair in sorted(pairs)[::3]}
    feed = [generate_feed_row() for _ in range(120)]
    cases = [
        (rng.randrange(20), rng.choice([*diseases, None, 200, 900])) for _ in range(70)
    ]
    return {
        "saved_vertices": vertices,
        "saved_edges": edges + edges[::9],
        "focus_ids": [
            (vertex,) for vertex in [*diseases[:12], 0, 0, None, 400, 900, *drugs[:9]]
        ],
        "panel_ids": [(vertex,) for vertex in [*diseases[:9], 301, 400, 999]],
        "case_diseases": [*cases, *((-1, disease) for disease in diseases), (77, None)],
        "store_nodes": nodes,
        "store_relationships": sorted(pairs) + sorted(pairs)[::4],
        "triplet_feed": feed + feed[:10],
    }
