"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. See the individual operators for how null text, null
or duplicate IDs, extra columns and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from roomtally.llm.batches import limit_arrow_batch_size
from roomtally.llm.bulk_tokenizer import BulkTokenizer
from roomtally.llm.line_dedup import remove_repeated_lines
from roomtally.llm.packing import chunk_documents, pack_chunks
from roomtally.llm.pii import redact_personal_data
from roomtally.llm.queries import toxicity_model
from roomtally.llm.simhash import drop_near_duplicates
from roomtally.llm.toxicity import drop_toxic
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import materialize, release


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Documents left empty are retained."""
    return remove_repeated_lines(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Empty documents form one group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII with placeholders such as `[EMAIL]`."""
    return redact_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Return each chunk's token IDs, checksum and packed position."""
    limit_arrow_batch_size(spark)
    chunks = chunk_documents(docs, BulkTokenizer())
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")), docs.count())


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("pii", without_personal_data),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
