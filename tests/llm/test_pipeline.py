"""End-to-end tests for the corpus pipeline. The corpora built here, including the insults, are synthetic."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from epilake.storage.scratch import materialize
from tests.llm.corpus import CLASHING_COLUMNS, replace_words, generate_text, table
from tests.support import assert_same_rows, to_tuples

DOCUMENT_SCHEMA = dict(
    doc_id=pa.int64(),
    text=pa.string(),
    lang=pa.string(),
    source=pa.string(),
    n_chars=pa.int64(),
)


def write_corpus(
    output_dir: Path,
    rows: list[tuple],
    labels: dict[int, int],
    benchmark_texts: list[str],
) -> str:
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        ),
        "labels": ({"doc_id": pa.int64(), "toxic": pa.int32()}, labels.items()),
        "benchmark": (
            {"item_id": pa.int64(), "text": pa.string()},
            enumerate(benchmark_texts),
        ),
    }
    for name, (schema, table_rows) in tables.items():
        records = [dict(zip(schema, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema.items())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 30)} idiot {generate_text(-doc_id, 9)}"
        for doc_id in range(1, 41)
    }
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(41, 200)} | {
        200: None,
        201: "",
    }
    overlapping_texts = {
        300: clean_texts[50],
        301: f"own line\n{clean_texts[51]}",
        302: replace_words(clean_texts[52], 0, 2),
        303: generate_text("item", 25),
    }
    texts = toxic_texts | clean_texts | overlapping_texts
    labels = {doc_id: int(doc_id in toxic_texts) for doc_id in range(5, 200)}
    corpus_dir = write_corpus(
        tmp_path,
        [*texts.items(), (60, clean_texts[60])],
        labels,
        [generate_text("item", 15)],
    )

    docs_df, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, corpus_dir), name
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = {row[0] for row in to_tuples(input_df)} - {
            row[0] for row in to_tuples(docs_df)
        }
    assert dropped_ids == {
        "toxicity": set(toxic_texts),
        "line_dedup": {300},
        "near_dedup": {302},
        "decontamination": {303},
    }
    expected = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in (clean_texts | {301: "own line"}).items()
    ]
    assert sorted(to_tuples(docs_df)) == expected


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [1, 2, 3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 3, 4]),
    ],
)
def test_each_filter_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, kept
):
    training_rows = [
        (doc_id, generate_text(doc_id, 30) + " idiot" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels = {doc_id: int(text.endswith("idiot")) for doc_id, text in training_rows}
    corpus_dir = write_corpus(
        tmp_path, training_rows, labels, [generate_text("item", 15)]
    )

    texts = {
        1: None,
        2: "",
        3: generate_text("twice", 70),
        4: generate_text("long", 30_000),
        None: generate_text("no id", 70),
    }
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "deleted_lines", "score", "a.b"], pa.string()
    )
    rows_by_id = {
        doc_id: (doc_id, text, None, None, None, *extra_columns)
        for doc_id, text in texts.items()
    }
    docs_df = table(
        spark, [*rows_by_id.values(), rows_by_id[3]], **DOCUMENT_SCHEMA, **extra_columns
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, [rows_by_id[doc_id] for doc_id in kept])


def test_packs_all_tokens_of_retained_source_documents(spark, small_dir):
    packed_tokens, total_tokens = defaultdict(int), {}
    for doc_id, _, length, _, doc_tokens, *_ in to_tuples(
        corpus_pipeline.run(spark, small_dir)
    ):
        packed_tokens[doc_id] += length
        total_tokens[doc_id] = doc_tokens
    assert (
        packed_tokens == total_tokens
        and 0.6
        < len(packed_tokens)
        / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 1
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).isEmpty()
