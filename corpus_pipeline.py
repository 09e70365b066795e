"""Build a training mixture from raw documents in five stages, materializing intermediate results.

Stages that run Python on executors lower the session's Arrow batch size if it is unset, so that
their off-heap memory usage leaves room for later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.frames import configure_arrow_batch_size
from stationlake.llm.language import filter_by_language_score, train_language_model
from stationlake.llm.mixing import mix_sources
from stationlake.llm.near_duplicates import drop_near_duplicates
from stationlake.llm.queries import read_benchmark_items, read_table, get_surrogate_key
from stationlake.llm.surrogates import replace_personal_data
from stationlake.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one of the languages labelled in ``lang`` has a majority.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a
    row from training; if no row has a label, the result is empty. Retained rows are unchanged.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``.

    All rows and columns are preserved; null and empty texts are unchanged.
    """
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_key(spark), count_column=None
    )
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Null is treated as a separate source. Adds ``rate``, ``copy`` and ``shuffle_key`` columns.
    """
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus folder, writing intermediate Parquet to shared storage.

    Every stage reads full texts, passes extra columns through and accepts an empty table.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
