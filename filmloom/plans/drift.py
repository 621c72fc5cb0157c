"""Detect drift between delivered films and the data the cleaning rules were written for."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit, struct, try_divide

from filmloom.operators.reshape import constant_rows, labelled_union
from filmloom.plans import metadata, wiki
from filmloom.workspace import side_by_side, stage


class Sources(NamedTuple):
    film_records: DataFrame
    raw_metadata: DataFrame


def _compute_check_counts(sources: Sources) -> DataFrame:
    """Count the tested (``n``) and failing (``bad``) values per check and item."""
    films, raw = sources
    null_counts = wiki.column_density(films).select(
        "column_name", "n_rows", "n_null", "kept"
    )
    format_counts = wiki.format_coverage(films).selectExpr(
        "field_name", "n_values", "n_unmatched_all", "false"
    )
    failure_counts = metadata.cast_failures(raw).groupBy("column_name").count()
    n_rows = metadata.filter_non_adult(raw).agg(count("*")).scalar()
    cast_counts = (
        constant_rows(raw.sparkSession, "column_name", list(metadata.COLUMN_TYPES))
        .join(failure_counts, "column_name", "left")
        .select("column_name", n_rows, coalesce("count", lit(0)), lit(False))
    )
    checks = {
        "wiki_nulls": null_counts,
        "wiki_formats": format_counts.distinct(),
        "metadata_types": cast_counts,
    }
    aligned_checks = {
        name: df.toDF("item_name", "n", "bad", "kept") for name, df in checks.items()
    }
    return stage(labelled_union("check_name", aligned_checks))


def compare_sources(current: Sources, delivered: Sources) -> DataFrame:
    """Compare nulls, unmatched text formats and cast failures in current and delivered data.

    A wiki column missing from one side counts as all null on that side. ``pruning_flips`` flags
    columns that meet the fill rate threshold on only one side.
    """
    with side_by_side(current.film_records.sparkSession) as submit:
        futures = {
            "current": submit(_compute_check_counts, current),
            "delivered": submit(_compute_check_counts, delivered),
        }
    join_keys = ["check_name", "item_name"]
    sides = []
    metrics = []
    for name, future in futures.items():
        sides.append(
            future.result().select(*join_keys, struct("n", "bad", "kept").alias(name))
        )
        n_films = lit(future.result().filter("check_name = 'wiki_nulls'").first().n)
        n_tested, n_failed = (
            coalesce(f"{name}.{field}", n_films) for field in ("n", "bad")
        )
        metrics += [n_tested.alias(f"n_{name}"), n_failed.alias(f"bad_{name}")]
        metrics.append(try_divide(n_failed, n_tested).alias(f"share_{name}"))
    pruning_flips = expr(
        "(current.kept <=> true) != (delivered.kept <=> true) AS pruning_flips"
    )
    return (
        sides[0]
        .join(sides[1], join_keys, "full")
        .select(*join_keys, *metrics, pruning_flips)
    )
