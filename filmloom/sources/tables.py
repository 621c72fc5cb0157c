"""Readers for source tables, each stored in the data folder as a ``<name>.parquet`` file or folder."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from filmloom.schemas import SOURCE_TABLES, require_columns

BATCH_BYTES_PER_CORE = 256 * 2**20


@lru_cache(maxsize=64)
def _validate_columns(spark: SparkSession, path: str, name: str) -> None:
    """Raise if a column is missing, since an explicit schema would silently read it as nulls.

    Cached because schema inference triggers a Spark job.
    """
    require_columns(
        spark.read.parquet(path).columns, SOURCE_TABLES[name].fieldNames(), path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, failing fast if a column is missing."""
    path = f"{data_dir}/{name}.parquet"
    _validate_columns(spark, path, name)
    return spark.read.schema(SOURCE_TABLES[name]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a file stream, with micro-batches sized to the cluster."""
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    reader = spark.readStream.schema(SOURCE_TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a single file's path, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
