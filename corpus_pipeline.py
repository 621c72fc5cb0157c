"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. Its output is written as Parquet to the cluster's
shared directory, where the next stage reads it. Every stage but the last returns a filtered set of
documents with the schema unchanged. Null text is treated as empty, rows with a null or duplicate id
are evaluated on their own text, and an empty table passes through. Long texts are not truncated and
span multiple sequences, deduplication keeps the smallest id, and extra columns of any name are
passed through unread. See the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from filmloom.llm.contamination import drop_contaminated
from filmloom.llm.corpus import read_table
from filmloom.llm.packing import build_training_sequences
from filmloom.llm.quality import drop_low_quality
from filmloom.llm.queries import END_ID, tokenizer_file
from filmloom.llm.simhash import drop_near_duplicates
from filmloom.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, read_table(spark, data_dir, "labels"), host="source", path="lang"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into sequences of up to 2,048 tokens."""
    return build_training_sequences(docs, tokenizer_file(), END_ID, capacity=2048)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, data_dir))
    return docs
