"""Graph analytics on films: audience similarity and co-star networks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, desc, transform

from filmloom.functions.names import credited_name
from filmloom.operators.clique_rank import clique_pagerank
from filmloom.operators.dedup import top_per_group
from filmloom.operators.overlap import overlapping_pairs
from filmloom.operators.skew import SALT, repartition_with_salt
from filmloom.plans.ratings import filter_valid
from filmloom.workspace import stage


def similar_films(ratings: DataFrame, n: int = 10, min_common: int = 3) -> DataFrame:
    """Return the top ``n`` similar films per film, by Jaccard similarity of their audiences."""
    user_films = filter_valid(ratings).selectExpr(
        "user_id AS group", "movie_id AS item"
    )
    audiences = (
        repartition_with_salt(user_films, "group", ["item"]).distinct().drop(SALT)
    )
    audiences = stage(audiences.sortWithinPartitions("group"))
    pairs = overlapping_pairs(audiences, min_common, best_per_item=n).selectExpr(
        "item AS movie_id",
        "other AS other_movie_id",
        "n_common",
        "n_common / (size + other_size - n_common) AS similarity",
    )
    top_pairs = top_per_group(
        pairs, ["movie_id"], [desc("similarity"), "other_movie_id"], n
    )
    return top_pairs.select(
        "movie_id", "rank_no", "other_movie_id", "n_common", "similarity"
    )


def cast_influence(films: DataFrame) -> DataFrame:
    """Compute each performer's co-star count and PageRank in the co-star graph."""
    performers = array_remove(transform("starring", credited_name), "")
    casts = films.select(performers.alias("members"))
    return clique_pagerank(casts).toDF("person_name", "n_partners", "influence")
