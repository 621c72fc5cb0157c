"""Suggest synonymous record keys to extend the manually curated synonym list.

Each key has four feature sets: its name trigrams, its distinct values, their format patterns,
and the records it occurs in. Synonyms have similar names or values, and because one is used in
place of the other, they co-occur less often than expected by chance. Most keys share a pattern,
so patterns are compared only for candidate pairs that already overlap in name or values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_repeat,
    array_union,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    trim,
    when,
    xxhash64,
)

from filmloom.functions.money import strip_citations
from filmloom.operators.overlap import overlapping_pairs
from filmloom.operators.records import Synonyms, explode_cells
from filmloom.operators.reshape import union_all
from filmloom.operators.skew import lookup_join
from filmloom.workspace import materialize, stage

MIN_SCORE = 0.4
PATTERN_QUANTIZATION_STEPS = 50


def _name_trigrams(key: Column) -> Column:
    """Extract trigrams, ignoring case, spacing, punctuation and the common "by" and "(s)" suffixes."""
    stem = regexp_replace(lower(key), r"\bby\b|\(s\)|[^\p{L}\p{N}]", "")
    padded = concat(lit("^^"), stem, lit("$"))
    return regexp_extract_all(padded, lit("(?=(...))"), 1)


def _value_pattern(value: Column) -> Column:
    """Replace each word with "a" and each run of digits with "9", giving e.g. "$9.9 a"."""
    return regexp_replace(regexp_replace(value, r"[\p{L}\p{M}]+", "a"), r"\p{N}+", "9")


def _non_empty_values(cells: DataFrame) -> DataFrame:
    values = cells.select("key_name", explode("texts").alias("text")).select(
        "key_name", lower(trim(strip_citations(col("text")))).alias("value")
    )
    return values.filter("value != ''")


def _patterns_per_key(values: DataFrame) -> DataFrame:
    """Collect each key's hashed value patterns into ``shapes``.

    The array has at most 2 * PATTERN_QUANTIZATION_STEPS elements, so it fits in one row.
    """
    pattern_counts = values.groupBy(
        "key_name", _value_pattern(col("value")).alias("shape")
    ).count()
    totals = values.groupBy("key_name").agg(count("*").alias("total"))
    # Repeat each pattern in proportion to its share of the key's values to weight it by frequency.
    n_repeats = F.round(col("count") / col("total") * PATTERN_QUANTIZATION_STEPS).cast(
        "int"
    )
    return (
        lookup_join(pattern_counts, totals, "key_name", spread_by=["shape"])
        .select("key_name", posexplode(array_repeat("shape", n_repeats)))
        .groupBy("key_name")
        .agg(collect_list(xxhash64("col", "pos")).alias("shapes"))
    )


def _with_pattern_similarity(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    other_patterns = patterns.toDF("other_key_name", "other_shapes")
    pairs = lookup_join(
        pairs, patterns, "key_name", "left", spread_by=["other_key_name"]
    )
    pairs = lookup_join(
        pairs, other_patterns, "other_key_name", "left", spread_by=["key_name"]
    )
    n_common = size(array_intersect("shapes", "other_shapes"))
    n_union = size(array_union("shapes", "other_shapes"))
    return pairs.withColumn(
        "shape_similarity", when(n_common > 0, n_common / n_union).otherwise(0.0)
    )


def _key_features(cells: DataFrame, values: DataFrame) -> DataFrame:
    """Return each key's name, value and record features.

    ``item`` identifies the feature set and ``group`` is the hashed feature.
    """
    keys = cells.select("key_name").distinct()
    feature_sets = {
        "name": keys.withColumn("name", explode(_name_trigrams(col("key_name")))),
        "value": values,
        "record": cells.withColumnRenamed("record_no", "record"),
    }
    hashed_features = [
        df.selectExpr(
            f"xxhash64('{facet}', {facet}) AS group", f"'{facet} ' || key_name AS item"
        )
        for facet, df in feature_sets.items()
    ]
    return union_all(*hashed_features).distinct()


def _canonical_key(key_col: str, synonyms: Synonyms) -> Column:
    canonical = col(key_col)
    for name, aliases in synonyms.items():
        canonical = when(col(key_col).isin(*aliases), name).otherwise(canonical)
    return canonical


def suggest_synonyms(
    records: DataFrame, known_synonyms: Synonyms, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return key pairs that score at least ``min_score`` (0 to 1), with their similarity metrics.

    Pass records of a single type: keys from different types never co-occur, so they would look
    like synonyms. ``already_merged`` flags the pairs covered by ``known_synonyms``.
    """
    cells = materialize(explode_cells(records, ["record_no"]))
    values = _non_empty_values(cells)
    n_records = cells.agg(count_distinct("record_no")).scalar()
    overlaps = (
        overlapping_pairs(materialize(_key_features(cells, values)), min_common=1)
        .withColumns({side: split(side, " ", 2) for side in ("item", "other")})
        .filter("item[0] = other[0] AND item[1] < other[1]")
        .selectExpr(
            "item[0] AS facet",
            "item[1] AS key_name",
            "other[1] AS other_key_name",
            "n_common / (size + other_size - n_common) AS jaccard",
            "n_common / least(size, other_size) AS containment",
            "n_common / size / other_size AS density",
        )
    )

    def get_facet_metric(facet: str, metric_col: str) -> Column:
        return F.max(when(col("facet") == facet, col(metric_col)).otherwise(0.0))

    pairs = overlaps.groupBy("key_name", "other_key_name").agg(
        get_facet_metric("name", "jaccard").alias("name_similarity"),
        get_facet_metric("value", "containment").alias("value_overlap"),
        get_facet_metric("record", "density").alias("density"),
    )
    candidates = pairs.filter("name_similarity > 0 OR value_overlap > 0")
    pairs = _with_pattern_similarity(
        stage(candidates), stage(_patterns_per_key(values))
    ).select(*pairs.columns[:-1], "shape_similarity", "density")
    value_score = sqrt(col("value_overlap") * col("shape_similarity")) * expr(
        "0.25 + 0.75 * sqrt(exclusiveness)"
    )
    return (
        pairs.withColumn(
            "exclusiveness", greatest(1 - col("density") * n_records, lit(0.0))
        )
        .withColumn("score", 1 - (1 - col("name_similarity")) * (1 - value_score))
        .withColumn(
            "already_merged",
            _canonical_key("key_name", known_synonyms)
            == _canonical_key("other_key_name", known_synonyms),
        )
        .filter(col("score") >= min_score)
        .drop("density")
    )
