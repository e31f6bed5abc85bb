"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
FUNCTION_WORDS = "the of and to in a is it".split()
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that collide with the operators' own columns, plus some that require escaping.
CONFLICTING_COLUMN_NAMES = (
    "row row_key repeat repeats piece count size words lines found common keys fingerprint secrets n_lines n_words"
    " toxicity shard Slot epoch target votes turns states symbols kept _place _salt odd.name back`tick"
).split()


def prose(seed: int, word_count: int = 120) -> str:
    """Generate lines of random sentences with a varied vocabulary. Different seeds produce no shared passages."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    words = [generate_word() for _ in range(word_count)]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, word_count, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty to very long texts, duplicate rows and duplicate ids."""
    return [
        (900, None, "web"),
        (901, "", None),
        (902, " \t\n\x0b\x0c\r", "web"),
        (903, "One", "books"),
        (904, "TWO wörds", "Ünicode"),
        (905, "ÉÀ no-break İ 😀😀 \x00 nul\r\n\r\n  end  \n", "😀"),
        (906, prose(906, 30_000), "books"),
        (907, "x" * 200_000, "￿"),
        (908, "again\n" * 20_000, ""),
        *[(909, prose(909), "web")] * 3,
        (910, prose(910), "web"),
        (910, prose(911), "books"),
        (None, prose(912), "web"),
        (None, prose(909), None),
        (None, None, None),
        (-(2**63), prose(913), "web"),
        (2**63 - 1, prose(913), "web"),
    ]


def make_document_rows(texts: Iterable[str | None], source: str = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def to_arrow_table(
    rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Sequence[tuple]
) -> DataFrame:
    table = to_arrow_table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    tags = pa.array([[("kind", "map")]] * len(rows), pa.map_(pa.string(), pa.string()))
    return spark.createDataFrame(table.append_column("tags", tags))
