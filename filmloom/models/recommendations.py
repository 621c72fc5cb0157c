"""Exact top-N recommendations of unrated films, without scoring every user-film pair.

A film's score for a user is its predicted rating plus a popularity bonus. The user-independent
part is the film's base score, ``appeal``. Films are sorted by it and split into blocks, and every
user is scored against the first block. The dot product of two factor vectors is bounded by the
product of their norms, which determines for each user which remaining blocks can be pruned.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from filmloom.models.evaluation import EvaluationResult, hold_out_last_ratings
from filmloom.models.tastes import TasteModel, fit_als
from filmloom.operators.dedup import top_per_group
from filmloom.operators.running import with_running_aggregates
from filmloom.operators.skew import find_hot_keys, lookup_join
from filmloom.plans.ratings import RATING_KEY
from filmloom.workspace import stage

POPULARITY_WEIGHT = 1.5
FILMS_PER_BLOCK = 256
USERS_PER_TASK = 20_000

_TOP_N_SCHEMA = "user_id bigint, bias double, taste array<double>, movie_id array<bigint>, score array<double>"


def _with_rank(films: DataFrame, metric_col: str) -> DataFrame:
    """Add a zero-based rank, ``place``, ordered by ``metric_col`` descending and then by id."""
    ranked = with_running_aggregates(
        films.withColumn("n", lit(1)), [], [desc(metric_col), "movie_id"], ["n"]
    )
    return ranked.select(*films.columns, col("n_before").alias("place"))


def _l2_norm(vector_col: str) -> Column:
    return sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + x * x))


def recommend(
    model: TasteModel,
    users: DataFrame,
    ratings: DataFrame,
    n: int = 10,
    films_per_block: int = FILMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``n`` films for each user_id in ``users``, excluding pairs in ``ratings``."""
    base_score = col("bias") + log("n_ratings") * POPULARITY_WEIGHT + model.mean
    films = _with_rank(
        model.films.select("movie_id", base_score.alias("appeal"), "taste"), "appeal"
    )
    films = stage(films.withColumn("block", floor(col("place") / films_per_block)))
    user_factors = model.users.join(users, "user_id", "left_semi").select(
        "user_id", "bias", "taste"
    )

    first_pass = _top_n_from_broadcast_block(
        user_factors, films.filter("block = 0"), ratings, n
    )
    first_pass = first_pass.withColumn("last_block", _last_candidate_block(films, n))
    factors_if_pending = {
        c: when(col("last_block") > 0, col(c)) for c in ("bias", "taste")
    }
    first_pass = stage(first_pass.withColumns(factors_if_pending))
    pending = first_pass.filter("last_block > 0")
    exploded = posexplode(arrays_zip("movie_id", "score"))
    columns = ("user_id", "pos + 1 AS rank_no", "col.movie_id", "col.score")
    completed = (
        first_pass.filter("last_block = 0")
        .select("user_id", exploded)
        .selectExpr(*columns)
    )
    if pending.isEmpty():
        return completed

    pending_users = stage(pending.select("user_id"))
    seen = stage(
        lookup_join(
            ratings.select(*RATING_KEY),
            pending_users,
            "user_id",
            spread_by=["movie_id"],
        )
    )
    seen = lookup_join(
        seen, films.select("movie_id", "block"), "movie_id", spread_by=["user_id"]
    )
    remaining_blocks = explode(sequence(lit(1), "last_block")).alias("block")
    second_pass = _top_n_per_block(
        pending.select(*user_factors.columns, remaining_blocks), films, seen, n
    )
    candidates = second_pass.unionByName(pending.drop("last_block")).select(
        "user_id", exploded
    )
    order_by = [desc("score"), "movie_id"]
    return completed.unionByName(
        top_per_group(candidates.select("user_id", "col.*"), ["user_id"], order_by, n)
    )


def _last_candidate_block(films: DataFrame, n: int) -> Column:
    """Return the last block that could beat a user's current n-th score, or 0 if none can."""
    # Upper bounds are computed per tier of blocks. Tiers double in size, so there are fewer than 64.
    tiers = (
        films.filter("block > 0")
        .groupBy(floor(log2("block")))
        .agg(F.max("block").alias("last"), F.max("appeal"), F.max(_l2_norm("taste")))
        .collect()
    )
    threshold = coalesce(get("score", n - 1), lit(-math.inf)) - col("bias") - 1e-9
    last_block = lit(0).cast("bigint")
    for _, tier_last_block, max_base_score, max_norm in sorted(tiers):
        is_candidate = _l2_norm("taste") * max_norm + max_base_score >= threshold
        last_block = when(is_candidate, tier_last_block).otherwise(last_block)
    return last_block


def _make_top_n_scorer(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that returns each user's top ``n`` unseen films and their scores as arrays."""

    def score_top_n(users: pa.Table, candidates: pa.Table) -> pa.Table:
        def to_factor_matrix(table: pa.Table) -> np.ndarray:
            values = pc.list_flatten(table["taste"]).to_numpy()
            return values.reshape(table.num_rows, len(candidates["taste"][0]))

        candidates = candidates.sort_by("movie_id")
        movie_ids = candidates["movie_id"].to_numpy()
        scores = np.einsum(
            "uk,fk->uf", to_factor_matrix(users), to_factor_matrix(candidates)
        )
        scores += candidates["appeal"].to_numpy() + users["bias"].to_numpy()[:, None]
        seen_lists = users["seen"].combine_chunks()
        seen_indices = np.searchsorted(movie_ids, seen_lists.flatten().to_numpy())
        scores[seen_lists.value_parent_indices().to_numpy(), seen_indices] = -np.inf

        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        is_unseen = np.isfinite(top_scores)
        offsets = np.append(0, np.cumsum(is_unseen.sum(axis=1))).astype(np.int32)
        return (
            users.select(["user_id", "bias", "taste"])
            .append_column(
                "movie_id",
                pa.ListArray.from_arrays(offsets, movie_ids[top_indices][is_unseen]),
            )
            .append_column(
                "score", pa.ListArray.from_arrays(offsets, top_scores[is_unseen])
            )
        )

    return score_top_n


def _top_n_from_broadcast_block(
    users: DataFrame, films: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen films from one block small enough to send to every task."""
    scorer = _make_top_n_scorer(n)
    candidates = films.select("movie_id", "appeal", "taste").toArrow()
    seen = ratings.filter(col("movie_id").isin(candidates["movie_id"].to_pylist()))
    seen_lists = seen.groupBy("user_id").agg(collect_list("movie_id").alias("seen"))

    def score_batches(batches):
        for batch in batches:
            if candidates.num_rows:
                yield from scorer(pa.table(batch), candidates).to_batches()

    return users.join(seen_lists, "user_id", "left").mapInArrow(
        score_batches, _TOP_N_SCHEMA
    )


def _top_n_per_block(
    user_blocks: DataFrame, films: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return arrays of the top ``n`` unseen films and their scores for each (user, block) pair."""
    # Grouping by block caps each list at the block size, however many films the user has rated.
    seen_lists = seen.groupBy("user_id", "block").agg(
        collect_list("movie_id").alias("seen")
    )
    n_shards = ceil(count("*") / USERS_PER_TASK).alias("n_shards")
    shard_counts = stage(user_blocks.groupBy("block").agg(n_shards))
    sharded_users = (
        lookup_join(user_blocks, shard_counts, "block", spread_by=["user_id"])
        .join(seen_lists, ["user_id", "block"], "left")
        .withColumn("shard", pmod(xxhash64("user_id"), "n_shards"))
    )
    candidates = films.join(shard_counts, "block").selectExpr(
        "block AS film_block",
        "explode(sequence(0, n_shards - 1)) AS film_shard",
        *films.columns,
    )
    return (
        sharded_users.groupBy("block", "shard")
        .cogroup(candidates.drop("block").groupBy("film_block", "film_shard"))
        .applyInArrow(_make_top_n_scorer(n), _TOP_N_SCHEMA)
    )


def _popularity_baseline_hits(
    training: DataFrame, held_out: DataFrame, n: int
) -> DataFrame:
    """Return users whose held-out film is among the ``n`` most rated films they have not rated."""
    popularity = training.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    # Only films a user has rated are skipped, so no rank past this cutoff can be a hit.
    max_user_ratings = (
        training.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    )
    ranks = _with_rank(stage(popularity), "n_ratings").drop("n_ratings")
    ranks = stage(ranks.filter(col("place") < max_user_ratings + n))
    ranked_held_out, ranked_training = (
        lookup_join(df, ranks, "movie_id", spread_by=["user_id"])
        for df in (held_out, training)
    )
    targets = ranked_held_out.selectExpr("user_id", "place AS goal")
    is_top_n = col("goal") < n
    hot_users = find_hot_keys(training, "user_id")
    return (
        lookup_join(
            ranked_training,
            targets.filter(~is_top_n),
            "user_id",
            spread_by=["movie_id"],
            hot=hot_users,
        )
        .groupBy("user_id", "goal")
        .agg(count_if(col("place") < col("goal")).alias("skipped"))
        .filter(col("goal") - col("skipped") < n)
        .drop("skipped")
        .unionByName(targets.filter(is_top_n))
    )


def recommend_to_active_users(ratings: DataFrame, n: int = 10) -> EvaluationResult:
    """Recommend films with each active user's latest rating held out, and report the hit rate."""
    training, held_out = hold_out_last_ratings(ratings)
    recommendations = recommend(
        fit_als(training).for_active_users(), held_out, training, n
    )

    def compute_hit_rate(hits: DataFrame) -> Column:
        return try_divide(hits.agg(count("*")).scalar(), "n_held_out")

    report = held_out.agg(count("*").alias("n_held_out")).withColumns(
        {
            "hit_rate": compute_hit_rate(
                recommendations.join(held_out, list(RATING_KEY), "left_semi")
            ),
            "baseline_hit_rate": compute_hit_rate(
                _popularity_baseline_hits(training, held_out, n)
            ),
        }
    )
    return EvaluationResult(recommendations, report)
