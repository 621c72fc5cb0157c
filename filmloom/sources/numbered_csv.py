"""Read one numeric CSV file of any size and index its rows in file order without shuffling them.

The first pass counts the lines in each split. The second adds each split's offset to the line's
position within that split. Both passes read the same splits, because the split size is fixed for
the file instead of varying with cluster size as it does by default.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
)

from filmloom.filesystem import Location
from filmloom.functions.casts import null_if_missing
from filmloom.operators.checked import BadInputError, Checked
from filmloom.operators.reshape import with_column_no_pushdown
from filmloom.schemas import SchemaError

# Roughly 650,000 ratings per split.
SPLIT_BYTES = 2**24
# Splits are enlarged only to stay within this limit, which bounds the broadcast offsets table.
MAX_SPLITS = 2**20

_MIN_SPLIT_BYTES = 2**16
# The lower 33 bits of monotonically_increasing_id hold the row's position in its partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    split_bytes: int = SPLIT_BYTES,
) -> Checked:
    """Read an unquoted CSV file whose header exactly matches the column names in ``types``.

    ``row_index`` is the 0-based position among data lines, ignoring empty lines. A line with the
    wrong field count, or with a non-missing value that cannot be cast to its type, is quarantined
    with its index. Each output partition holds up to ``split_bytes`` of the file.
    """
    sizes = [n_bytes for _, n_bytes in Location(spark, path).matches()]
    if len(sizes) != 1 or sizes[0] is None:
        raise BadInputError(f"{path} has to be one file")
    bytes_per_core = max(
        sizes[0] // spark.sparkContext.defaultParallelism + 1, _MIN_SPLIT_BYTES
    )
    split_bytes = max(min(split_bytes, bytes_per_core), sizes[0] // MAX_SPLITS + 1)

    scan = _with_fixed_splits(spark, split_bytes).read.text(path).filter("value != ''")
    position = (
        monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK).alias("place")
    )
    lines = scan.select(
        col("_metadata.file_block_start").alias("split"), position, "value"
    )
    offsets = broadcast(_compute_split_offsets(lines, ",".join(types), path))
    indexed = lines.join(offsets, "split").selectExpr(
        "offset + place AS row_index", "value"
    )
    data_lines = indexed.filter("row_index >= 0")

    fields = [null_if_missing(get("fields", i)) for i in range(len(types))]
    values = [
        field.try_cast(dtype).alias(name)
        for field, (name, dtype) in zip(fields, types.items())
    ]
    problem = when(size("fields") != len(types), f"not {len(types)} fields")
    for name, field in zip(types, fields):
        problem = problem.when(
            field.isNotNull() & col("row")[name].isNull(), f"malformed {name}"
        )
    with_fields = data_lines.withColumn("fields", split("value", ","))
    records = with_column_no_pushdown(with_fields, "row", struct(*values)).select(
        "row_index", "row.*", problem.alias("problem"), col("value").alias("raw_text")
    )
    return Checked(records, ["row_index"])


def _with_fixed_splits(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a copy of the session in which each scan partition is one ``split_bytes`` split."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", MAX_SPLITS)
    return session


def _compute_split_offsets(lines: DataFrame, header: str, path: str) -> DataFrame:
    """Validate the header and return each split's starting row index. The header has index -1."""
    is_header = expr("split = 0 AND place = 0") & (col("value") == header)
    aggregates = count("*").alias("n"), F.max(is_header).alias("is_headed")
    splits = lines.groupBy("split").agg(*aggregates).toArrow().sort_by("split")
    if not splits["is_headed"].to_numpy().any():
        raise SchemaError(f"the header of {path} is not exactly {header}")
    n_lines = splits["n"].to_numpy()
    offsets = pa.table(
        {"split": splits["split"], "offset": np.cumsum(n_lines) - n_lines - 1}
    )
    return lines.sparkSession.createDataFrame(offsets)
