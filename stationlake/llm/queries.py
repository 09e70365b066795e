"""Queries that run the corpus operators with production settings on a corpus directory.

The directory has one ``<name>.parquet`` for each table that a query reads: ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import decontamination, language, main_text, toxicity, warc
from stationlake.llm.mixing import mix_sources
from stationlake.llm.near_duplicates import find_near_duplicate_groups
from stationlake.llm.surrogates import replace_personal_data
from stationlake.session import new_scratch_path

# Spark config key for the pseudonymization secret. The default is public: set it for real data.
SURROGATE_SECRET_CONF = "spark.stationlake.surrogateSecret"
_DEFAULT_SURROGATE_KEY = "stationlake"

# DuckDB SQL equivalent of :func:`archived_pages`, computed directly from the pages table.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating PII surrogates."""
    return spark.conf.get(SURROGATE_SECRET_CONF, _DEFAULT_SURROGATE_KEY)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table and split its texts into questions and answers."""
    return decontamination.split_questions_and_answers(
        read_table(spark, data_dir, "benchmark")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogate values."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, preserving its expected size.

    Each source is weighted by the square root of its size.
    """
    return mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), 3, 0.85)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files and read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), archive_dir
    )
    records_df = warc.resolve_revisits(
        warc.read_records(spark, archive_dir, payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = language.train_language_model(docs.filter(~is_held_out))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one of five label folds from grammar tuning."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, train_labels_df)
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "n_clauses"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(
        pages, main_text.train_block_labeller(pages)
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.find_contamination(
        docs, read_benchmark_items(spark, data_dir)
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
