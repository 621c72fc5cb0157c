"""Tests for co-bucketed tables. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from filmloom.jobs import bucketed_films
from filmloom.operators.skew import HOT_KEY_SETTING
from filmloom.queries.film_data import FilmData
from filmloom.sinks.buckets import BucketedPair
from tests.support import (
    assert_same_rows,
    run_definition,
    rows_of,
    settings,
    get_shuffle_exchanges,
)


def test_hot_key_is_salted_and_joins_without_shuffle(spark, tmp_path):
    votes = spark.range(3_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id > 10 THEN id % 500 END AS film",
        "id AS voter",
    )
    films = [(7, "a"), (7, "b"), (9, "c"), (None, "d"), (8, "e")]
    films = spark.createDataFrame(films, "film bigint, title string")
    folder = f"{tmp_path}/sender's pair"
    initial_tables = spark.catalog.listTables()
    with settings(spark, {HOT_KEY_SETTING: 200}):
        BucketedPair.create(
            folder, votes, films, "film", spread_by=["voter"], n_buckets=4
        )
    with pytest.raises(FileExistsError):
        BucketedPair.create(folder, votes, films, "film", spread_by=["voter"])

    pair = BucketedPair(spark.newSession(), folder)
    assert spark.catalog.listTables() == initial_tables
    assert_same_rows(pair.facts, votes)
    assert_same_rows(pair.table, films)
    for how in ("inner", "left", "left_anti"):
        assert_same_rows(pair.join(how), votes.join(films, "film", how))
        assert not get_shuffle_exchanges(pair.join(how))
    partition_ids = rows_of(
        pair.join().filter("title = 'a'").select(spark_partition_id())
    )
    assert max(Counter(partition_ids).values()) < 0.6 * len(partition_ids)

    counts_df = pair.with_counts({"n": lit(True), "n_early": col("voter") < 1_000})
    expected = [(7, "a", 1_505, 501), (7, "b", 1_505, 501), (9, "c", 5, 1)]
    assert_same_rows(counts_df, [*expected, (None, "d", 0, 0), (8, "e", 0, 0)])
    assert len(get_shuffle_exchanges(counts_df)) == 1


def test_bucketed_source_and_rating_joins_avoid_shuffle(spark, tmp_path, awkward_dir):
    data = FilmData(spark, awkward_dir)
    source_pair = bucketed_films.write_bucketed_sources(
        data.wiki_films, data.metadata, f"{tmp_path}/sources"
    )
    films = bucketed_films.reconcile_sources(source_pair)
    rating_pair = bucketed_films.write_bucketed_ratings(
        films, data.ratings, f"{tmp_path}/rated"
    )
    counts_df = bucketed_films.with_rating_counts(rating_pair)
    assert not get_shuffle_exchanges(films) and not get_shuffle_exchanges(counts_df)
    assert_same_rows(counts_df, run_definition(awkward_dir, "movies_with_ratings"))
