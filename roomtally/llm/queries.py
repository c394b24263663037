"""Predefined reports, each applying one operator to a full table in a data directory.

The tables are `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `toxic`) and `embeddings`
(`vec_id`, `embedding`). Reports that train a model hold out one fold of the documents, to show how
well the model performs on unseen text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    map_keys,
    sha2,
    size,
    transform,
)

from roomtally.llm import bpe, packing
from roomtally.llm.bulk_tokenizer import BulkTokenizer
from roomtally.llm.documents import in_fold
from roomtally.llm.exact_dedup import find_duplicate_groups
from roomtally.llm.language_id import fit_language_model, identify_languages
from roomtally.llm.line_dedup import dedup_lines
from roomtally.llm.pii import DISCOVERED_KIND, find_personal_data
from roomtally.llm.pii_formats import FORMATS
from roomtally.llm.pivot_search import quantize_embedding, top_k
from roomtally.llm.simhash import find_near_duplicate_groups
from roomtally.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from roomtally.sources.tables import read_table


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return their positions and checksums."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(docs, BulkTokenizer())
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), docs.count()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's main language, its proportion and all `languages`, with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join(map_keys("proportions"), ",").alias("languages"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and list them in `removed` as `line_no:like_doc_id:like_line_no`."""

    def format_removed_line(line: Column) -> Column:
        return format_string(
            "%d:%d:%d", line.line_no, line.like_doc_id, line.like_line_no
        )

    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines",
        size("removed").cast("long").alias("n_removed"),
        array_join(transform("removed", format_removed_line), ",").alias("removed"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
WITH normalized AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW same AS (PARTITION BY text)
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on all labels except the fold that `toxicity_scores` holds out."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is labelled toxic, with a 20% label holdout."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and component, linked at Hamming distance <= 3."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII spans as `kind:start:end`, counts by kind, and a digest of known-format spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    known_format_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, FORMATS),
        sha2(serialize_spans(known_format_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 vectors by inner product for every 100th id, after quantizing to 1/1024."""
    vector = quantize_embedding(col("embedding"), 1024).alias("vector")
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(
        rows.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
        rows,
        10,
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, bpe.Tokenizer(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
