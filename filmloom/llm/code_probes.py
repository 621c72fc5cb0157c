"""Multi-index probing as a Spark join that finds the codes close to each query.

Codes are bucketed by each of their substrings, and a query probes the buckets within a few bits of
its own. Codes are deduplicated first, so a million copies of a vector become one row, and no
vector is shuffled until a query is known to need it.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    when,
)

from filmloom.llm.multi_index import SUBSTRING_BITS, SUBSTRINGS
from filmloom.operators.skew import many_to_many_join


def guaranteed_radius(probe_bits: int) -> int:
    """Return the Hamming radius with full recall for up to ``probe_bits`` flips per substring."""
    return SUBSTRINGS * (probe_bits + 1) - 1


def assign_join_cells(
    index_df: DataFrame, query_df: DataFrame, probe_bits: int, n_cells: int
) -> DataFrame:
    """Assign cells so that index and query codes within ``guaranteed_radius`` share one.

    Returns ``is_query``, ``code`` and ``cell``. Each pair of codes is assigned to the cell of its
    first matching bucket. An index code therefore has at most SUBSTRINGS cells and a query code at
    most one per probe, regardless of index size. Codes with no match within the radius are omitted.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(probe_bits + 1)
        for bits in combinations(range(SUBSTRING_BITS), n)
    ]
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could otherwise
    # broadcast far too many probes.
    probes = (
        _bucket_codes(query_df)
        .withColumn("flip", explode(expr(f"array({', '.join(map(str, flip_masks))})")))
        .selectExpr("code AS query_code", "bucket ^ flip AS bucket")
        .hint("merge")
    )
    diff_bits = col("code").bitwiseXOR(col("query_code"))
    first_matching_table = coalesce(
        *(
            when(bit_count(_substring(diff_bits, table)) <= probe_bits, table)
            for table in range(SUBSTRINGS)
        )
    )
    matches = many_to_many_join(
        _bucket_codes(index_df), probes, "bucket", spread_by=["code"]
    ).filter(
        (bit_count(diff_bits) <= guaranteed_radius(probe_bits))
        & (first_matching_table == shiftright("bucket", SUBSTRING_BITS))
    )
    return matches.select(
        expr("stack(2, false, code, true, query_code) AS (is_query, code)"),
        pmod(F.hash("bucket"), lit(n_cells)).alias("cell"),
    ).distinct()


def _substring(code: Column, table: int) -> Column:
    return shiftright(code, table * SUBSTRING_BITS).bitwiseAND(2**SUBSTRING_BITS - 1)


def _bucket_codes(df: DataFrame) -> DataFrame:
    buckets = [
        _substring(col("code"), n) + (n << SUBSTRING_BITS) for n in range(SUBSTRINGS)
    ]
    return df.select("code").distinct().withColumn("bucket", explode(array(*buckets)))
