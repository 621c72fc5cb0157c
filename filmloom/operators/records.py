"""Operators on schemaless records, stored in a ``record`` column of type map<string,variant>.

Keys stay in the map for as long as possible. As column names, "Release Date" and "Release date"
would collide, and "No. of episodes" would be parsed as a nested field.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    when,
)

from filmloom.functions import cells
from filmloom.operators.pivot import collect_pivot_values

Synonyms = Mapping[str, Sequence[str]]


def first_present_value(*keys: str) -> Column:
    """Return the value of the first key present in the record, even if it is JSON null."""
    record = col("record")
    values = [record[key] for key in keys]
    return values[0] if len(values) == 1 else coalesce(*values)


def has_keys(
    any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> Column:
    """Check the record for the presence or absence of the given keys, ignoring their values."""
    condition = first_present_value(*any_of).isNotNull() if any_of else lit(True)
    for key in all_of:
        condition &= first_present_value(key).isNotNull()
    return condition & first_present_value(*none_of).isNull() if none_of else condition


def without_keys(keys: Collection[str]) -> Column:
    """Return the record with the given keys removed."""
    return map_filter("record", lambda key, _: ~key.isin(*keys))


def pack_keys(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Move ``keys`` from the record into a map column, which is null if none are present."""
    packed = map_filter("record", lambda key, _: key.isin(*keys))
    packed_df = df.withColumns({output_col: packed, "record": without_keys(keys)})
    return packed_df.withColumn(output_col, when(size(output_col) > 0, col(output_col)))


def merged_cell(key: str, synonyms: Synonyms) -> Column:
    """Return the value merge_synonyms would assign to ``key``, without rebuilding the record."""
    return first_present_value(*synonyms.get(key, ()), key)


def merge_synonyms(df: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Set each target key to the value of its first present synonym, and remove the synonyms."""
    affected_keys = [
        key for target, sources in synonyms.items() for key in (target, *sources)
    ]
    target_entries = map_from_arrays(
        lit(list(synonyms)),
        array(*(merged_cell(target, synonyms) for target in synonyms)),
    )
    non_null_entries = map_filter(target_entries, lambda _, value: value.isNotNull())
    return df.withColumn(
        "record", map_concat(without_keys(affected_keys), non_null_entries)
    )


def explode_cells(
    df: DataFrame, carry: Sequence[str], source: str = "record"
) -> DataFrame:
    """Explode records to one row per key, with the ``carry`` columns, key_name, kind and texts."""
    # A plain explode would make Spark evaluate the map a second time to check that it is not empty.
    entries = df.select(*carry, explode_outer(source).alias("key_name", "value"))
    value = col("value")
    return entries.filter("key_name IS NOT NULL").select(
        *carry,
        "key_name",
        cells.kind(value).alias("kind"),
        cells.as_string_array(value).alias("texts"),
    )


def key_inventory(df: DataFrame, position_col: str) -> DataFrame:
    """Profile each key: its record count, counts by value type and first occurrence."""
    kind_counts = [
        count_if(col("kind") == kind).alias(f"n_{kind}")
        for kind in ("string", "list", "null", "other")
    ]
    return (
        explode_cells(df, [position_col])
        .groupBy("key_name")
        .agg(
            count("*").alias("n_records"),
            *kind_counts,
            F.min(position_col).alias(f"first_{position_col}"),
        )
    )


def filled_keys() -> Column:
    """Return the record's keys whose values are not JSON null."""
    return map_keys(map_filter("record", lambda _, value: cells.has_value(value)))


def column_fill_rates(
    df: DataFrame, max_null_percent: int, also: DataFrame | None = None
) -> DataFrame:
    """Count nulls for each column named in the rows' ``filled`` arrays.

    A column is flagged ``kept`` if its null rate is below ``max_null_percent``. ``also`` supplies
    additional column names to report. Names are aggregated as rows, so their number is unlimited.
    """
    names = df.select(explode("filled").alias("column_name"), lit(1).alias("filled"))
    if also is not None:
        names = names.unionByName(also.toDF("column_name"), allowMissingColumns=True)
    return (
        names.groupBy("column_name")
        .agg(count("filled").alias("n_filled"))
        .withColumn("n_rows", df.agg(count("*")).scalar())
        .selectExpr("column_name", "n_rows", "n_rows - n_filled AS n_null")
        .withColumn("kept", col("n_null") * 100 < col("n_rows") * max_null_percent)
    )


def kept_columns(fill_rates: DataFrame) -> list[str]:
    """Return the column names that column_fill_rates flags as ``kept``, in ascending order."""
    return collect_pivot_values(fill_rates.filter("kept").select("column_name"))


def discover_keys(df: DataFrame) -> DataFrame:
    """Return the distinct keys across all records as ``key_name``."""
    return df.select(explode(map_keys("record")).alias("key_name")).distinct()


def name_columns(keys: Iterable[str], taken: Collection[str] = ()) -> dict[str, str]:
    """Map generated snake_case column names to keys, adding a numeric suffix on collision."""
    column_to_key: dict[str, str] = {}
    for key in keys:
        base_name = "_".join(re.findall("[a-z0-9]+", key.lower())) or "key"
        name, suffix = base_name, 1
        while name in column_to_key or name in taken:
            suffix += 1
            name = f"{base_name}_{suffix}"
        column_to_key[name] = key
    return column_to_key


def records_to_table(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Flatten the record into one variant column per entry of ``columns`` (column name to key).

    Missing keys and JSON nulls both become SQL nulls.
    """
    cleaned = df.withColumn(
        "record", map_filter("record", lambda _, v: cells.has_value(v))
    )
    passthrough_cols = [name for name in df.columns if name != "record"]
    return cleaned.select(
        *passthrough_cols,
        *(first_present_value(key).alias(name) for name, key in columns.items()),
    )


def table_to_records(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Invert records_to_table: pack non-null values into a record under their original keys."""
    keys = lit(list(columns.values())).cast("array<string>")
    record = map_from_arrays(keys, array(*columns).cast("array<variant>"))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        map_filter(record, lambda _, v: v.isNotNull()).alias("record"),
    )
