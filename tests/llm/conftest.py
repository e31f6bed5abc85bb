"""Corpus fixtures shared by the operator tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, to_arrow_table, make_edge_case_rows, prose


@pytest.fixture(scope="session")
def corpus_rows(sample_dir) -> list[tuple]:
    """Return the sample documents plus the edge-case rows."""
    sample_docs = pq.read_table(
        Path(sample_dir) / "documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    edge_case_rows = [
        (doc_id + 10**6 if doc_id and 0 < doc_id < 1000 else doc_id, *rest)
        for doc_id, *rest in make_edge_case_rows()
    ]
    return collect_rows(sample_docs) + edge_case_rows


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample_dir, corpus_rows) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    benchmark, labels = (
        pq.read_table(Path(sample_dir) / f"{name}.parquet")
        for name in ("benchmark", "labels")
    )
    edge_case_items = [
        (100, None),
        (101, "?!"),
        (9, "two WÖRDS"),
        (103, "two wörds"),
        (None, "one"),
        (9, prose(906)[40:200]),
    ]
    pq.write_table(to_arrow_table(corpus_rows), output_dir / "documents.parquet")
    pq.write_table(
        pa.concat_tables(
            [benchmark, to_arrow_table(edge_case_items, benchmark.schema)]
        ),
        output_dir / "benchmark.parquet",
    )
    pq.write_table(labels, output_dir / "labels.parquet")
    return str(output_dir)
