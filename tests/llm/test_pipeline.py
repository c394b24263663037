"""The insults and personal data in this module are synthetic test data."""

import numpy as np

import corpus_pipeline
from roomtally.sources.workspace import materialize, create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_folder(spark, tmp_path, rows) -> str:
    doc_rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    documents(spark, doc_rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, tmp_path, library_ids):
    footer = "Subscribe to our letter for more stories."
    story = generate_text(1, 6_000)
    rows = [
        *EDGE_CASE_ROWS,
        (19, f"I will kill you, you idiot.\n{footer}"),
        (20, f"{story}\n{footer}"),
        (21, f"Write to kim@example.org today.\n{footer[:-1]}!"),
        (22, f"{story}\n{footer}".upper()),
    ]
    data_dir = write_input_folder(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes

    expected = [row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 7)]
    expected += [(20, f"{story}\n{footer}"), (21, "Write to [EMAIL] today.")]
    assert sort_rows(docs_df.select("doc_id", "text").collect()) == sort_rows(expected)

    chunks = pack_stage(spark, docs_df, data_dir).orderBy("piece").collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(library_ids(t)) + 1 for _, t in expected
    )
    ids = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks if chunk.doc_id == 20), "<u4"
    )
    assert ids.tolist() == [*library_ids(f"{story}\n{footer}"), 1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).isEmpty()
    assert (tmp_path / "documents.parquet").exists()
