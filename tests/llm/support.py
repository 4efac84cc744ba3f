"""Helpers for building small test corpora. All texts are synthetic."""

from collections import defaultdict
from random import Random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 !!! ...",
    "Ünï ÇODÉ İ ß 中文 🙂 é a b   c\x00d \x1c\x85",
    "it's  two   spaces \n\n\nand\tthen \n a line 　 end ",
    "x" * 20_000,
    "again " * 3000,
]


def table(spark, rows, schema, num_partitions=3):
    """Create a repartitioned DataFrame from ``rows``. Row order is not preserved."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
    return df.repartition(num_partitions)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def generate_text(seed, num_words, syllables="ka lo mi ter sun an de ro vi pel"):
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
