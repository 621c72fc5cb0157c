"""Parse schemaless JSON records into a ``record`` map that preserves exact keys and value types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    get,
    json_object_keys,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)

from filmloom.functions import cells
from filmloom.operators.checked import Checked
from filmloom.operators.records import first_present_value, explode_cells
from filmloom.operators.reshape import with_column_no_pushdown
from filmloom.sources.folders import file_order

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def with_parsed(df: DataFrame, text: Column, name: str, sql_type: str) -> DataFrame:
    """Add ``text`` parsed as ``sql_type``, or null if it is not exactly one such JSON value.

    Duplicate object keys at any depth resolve to their last value. Spark supports this only
    through a session-level setting, which this function enables as a side effect.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, True)
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an
    # array that must end with the text's own hash as a sentinel.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    pair = col("_pair")
    is_single_value = (size(pair) == 2) & (get(pair, 1).try_cast("bigint") == sentinel)
    value = when(is_single_value, get(pair, 0).try_cast(sql_type))
    parsed_df = df.withColumn(
        "_pair", try_parse_json(wrapped).try_cast("array<variant>")
    )
    return with_column_no_pushdown(parsed_df, name, value).drop("_pair")


def parse_records(raw_df: DataFrame) -> Checked:
    """Parse (record_no, record_json) rows, setting aside all but complete JSON objects."""
    text_df = raw_df.select("record_no", col("record_json").alias("raw_text"))
    parsed_df = with_parsed(text_df, col("raw_text"), "record", cells.RECORD_TYPE)
    reject_reason = when(col("record").isNull(), "not one complete JSON object")
    return Checked(parsed_df.withColumn("problem", reject_reason), ["record_no"])


def read_json_lines(spark: SparkSession, path: str) -> Checked:
    """Read JSON Lines files, which Spark can split across tasks regardless of size."""
    lines_df = spark.read.text(path).select(
        file_order().alias("record_no"), col("value").alias("record_json")
    )
    return parse_records(lines_df.filter(trim("record_json") != ""))


def summarise_records(
    parsed_df: DataFrame, position_columns: Sequence[str]
) -> DataFrame:
    """Return each record's position, URL, title, key names and number of list values."""
    return parsed_df.select(
        *position_columns,
        cells.as_string(first_present_value("url")).alias("url"),
        cells.as_string(first_present_value("title")).alias("title"),
        sort_array(map_keys("record")).alias("key_names"),
        size(F.filter(map_values("record"), cells.is_list))
        .cast("bigint")
        .alias("n_lists"),
    )


def resolve_duplicate_keys(parsed: Checked) -> DataFrame:
    """Return the last value and the ``n_overwritten`` count for each record and top-level key.

    This shows how many values were discarded as duplicates. Keys are counted within each row from
    run lengths in the sorted key array, which avoids a shuffle.
    """
    keys = col("keys")
    run_ends = transform(
        keys, lambda key, i: when(~key.eqNullSafe(get(keys, i + 1)), i)
    )

    def count_duplicates(run_end: Column, run_index: Column) -> Column:
        run_start = coalesce(get("last_places", run_index - 1), lit(-1)) + 1
        return struct(get(keys, run_end), (run_end - run_start).alias("n"))

    duplicate_counts = F.filter(
        transform("last_places", count_duplicates), lambda entry: entry.n > 0
    )
    counts_df = (
        parsed.items.filter("problem IS NULL")
        .withColumn("keys", sort_array(json_object_keys("raw_text")))
        .withColumn("last_places", array_compact(run_ends))
        .withColumn("repeats", map_from_entries(duplicate_counts))
    )
    n_overwritten = coalesce(try_element_at("repeats", "key_name"), lit(0)).cast(
        "bigint"
    )
    exploded_df = explode_cells(counts_df, [*parsed.place, "repeats"])
    return exploded_df.withColumn("n_overwritten", n_overwritten).drop("repeats")
