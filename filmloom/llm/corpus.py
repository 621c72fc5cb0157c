"""Shared document helpers for text sanitization, identification and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from filmloom.llm.bloom import might_contain
from filmloom.workspace import stage

_HASH_RANGE = 2**40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced and nulls as empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def long_id(name: str = "doc_id") -> Column:
    return col(name).cast("long").alias(name)


def content_hash(*extra_cols: Column) -> Column:
    """Hash ``text`` and ``extra_cols`` to distinguish documents with duplicate or null ids."""
    return xxhash64(col("text").cast("string"), *extra_cols).alias("content_hash")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def split_documents(
    docs: DataFrame, lookup_df: DataFrame, hash_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into (unmatched, matched) against ``lookup_df``, preserving all columns.

    ``lookup_df`` has ``doc_id`` and ``content_hash``; ``hash_col`` computes that hash for ``docs``.
    A bounded-size Bloom filter lets nearly all unmatched documents bypass the join, so their texts
    are not shuffled.
    """
    key_name = unused_column_name(docs)
    join_key = struct(long_id(), hash_col)
    keys = stage(lookup_df.select("doc_id", "content_hash").distinct())
    keys = keys.select(struct("doc_id", "content_hash").alias(key_name))
    is_candidate = might_contain(join_key, keys)
    false_positives, matched = (
        docs.filter(is_candidate).join(keys, join_key == col(key_name), how)
        for how in ("anti", "semi")
    )
    return docs.filter(~is_candidate).union(false_positives), matched


def stage_numbered(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row_no`` that is stable across reads."""
    return stage(df.withColumn("row_no", monotonically_increasing_id()))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hash, so the result is independent of partitioning."""
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )
