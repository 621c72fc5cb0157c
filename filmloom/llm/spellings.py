"""Group rare spelling variants with their canonical spelling.

Two words at edit distance 1 match outside any window that contains the edit. Each word's character
positions are therefore split into a few windows, and the text outside a window is the blocking key.
An oversized block's window is split again until the block is small enough or the window covers one
position, which leaves at most one word per letter. Work thus scales linearly with the number of
words, not quadratically, regardless of shared prefixes. edit_tiles compares all pairs in a block.

A pair is counted only in the block whose window contains its first mismatch, and each task
aggregates its pairs by word, so pairs are never shuffled.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from filmloom.llm.corpus import long_id, sanitized_text
from filmloom.llm.edit_tiles import find_single_edit_pairs
from filmloom.operators.reshape import union_all
from filmloom.operators.skew import find_hot_keys_by_count, lookup_join
from filmloom.workspace import stage

LATIN_LETTERS = "A-Za-zÀ-ÿ"

_WINDOWS_PER_SPLIT = 3
_BLOCK_KEY_COLUMNS = ["block", "length", "low", "high"]
_NEIGHBOUR_COUNT_SCHEMA = (
    "word string, n bigint, n_near bigint, form string, form_n bigint"
)
_ROWS_AT_A_TIME = 50_000
_BYTES_PER_BATCH = 2**24


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased. Null texts produce no rows, and documents are not deduplicated.
    """
    runs = regexp_extract_all(
        sanitized_text(), lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    word = col("word")
    lowercased = when(
        word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase)
    )
    exploded = docs.select(long_id(), explode(runs).alias("word"))
    return exploded.withColumn("word", lowercased.otherwise(word))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
    max_block_size: int = 256,
) -> DataFrame:
    """Count each ``word`` and map likely misspellings to a much more frequent spelling.

    Returns one row, with its count ``n``, per word that has at least ``min_length`` code points
    and ``min_count`` occurrences. ``n_near`` counts its neighbours at edit distance 1 (one code
    point inserted, deleted or substituted). ``form`` is the most frequent neighbour, with ties
    broken by code-point order, provided its count ``form_n`` is at least ``min_ratio`` times ``n``;
    otherwise both are null. ``root`` is the end of the chain of forms and identifies the group.

    Null and empty words are dropped, words are never truncated, other columns are ignored, and
    empty input returns no rows. ``max_block_size`` does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"forms could run in a circle unless min_ratio exceeds 1: {min_ratio}"
        )
    sanitized = occurrences.select(make_valid_utf8("word").alias("word"))
    eligible = sanitized.filter(length("word") >= max(min_length, 1))
    counts = eligible.groupBy("word").agg(count("*").alias("n"))
    words = stage(counts.filter(col("n") >= min_count))

    blocks = (
        _assign_blocks(words, max_block_size)
        .repartition("block")
        .sortWithinPartitions(*_BLOCK_KEY_COLUMNS)
    )
    neighbour_counts = blocks.mapInArrow(
        _count_edit_neighbours, _NEIGHBOUR_COUNT_SCHEMA
    )
    candidate = when(isnotnull("form"), struct(-col("form_n"), "form", "form_n"))
    best_form = when(col("best.form_n") >= col("n") * min_ratio, col("best"))
    word_forms = stage(
        neighbour_counts.unionByName(
            words.withColumn("n_near", lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.min(candidate).alias("best"))
        .withColumn("best", best_form)
        .select("word", "n", "n_near", "best.form", "best.form_n")
    )
    root = coalesce("root", "word").alias("root")
    joined = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return joined.select("word", "form", root, "n", "n_near", "form_n")


def _assign_blocks(words: DataFrame, max_block_size: int) -> DataFrame:
    """Assign each word to its blocks, as both the longer and the shorter word of a pair."""
    word_length = length("word")
    members = words.withColumn("length", explode(array(word_length, word_length + 1)))
    members, completed = members.withColumns({"low": lit(0), "high": col("length")}), []
    while True:
        members = _split_windows(members)
        sizes = members.filter("high - low > 1").groupBy("block").count()
        oversized = stage(sizes.filter(col("count") > max_block_size))
        if oversized.isEmpty():
            return union_all(*completed, members)
        hot_keys = find_hot_keys_by_count(oversized, "block", "count")
        within_limit, to_split = (
            lookup_join(
                members, oversized, "block", how, spread_by=["word"], hot=hot_keys
            )
            for how in ("left_anti", "left_semi")
        )
        completed.append(within_limit)
        members = stage(to_split)


def _split_windows(members: DataFrame) -> DataFrame:
    """Split each [``low``, ``high``) window; ``block`` hashes the text outside each new window."""

    def split_point(index: int):
        return expr(f"int(low + (high - low) * {index}L DIV {_WINDOWS_PER_SPLIT})")

    windows = [
        struct(split_point(index).alias("low"), split_point(index + 1).alias("high"))
        for index in range(_WINDOWS_PER_SPLIT)
    ]
    block_expr = (
        "xxhash64(length, low, high, left(word, low), right(word, length - high))"
    )
    exploded = members.select("word", "n", "length", inline(array(*windows)))
    return exploded.filter("low < high").withColumn("block", expr(block_expr))


def _count_edit_neighbours(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and most frequent neighbour of each matched word in a block."""
    for rows, starts in _rebatch_by_block(batches):
        order = pc.sort_indices(
            rows, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(order)
        n_near = np.zeros(len(rows), np.int64)
        best_rank = np.full(len(rows), len(rows))
        windows = (rows[name].to_numpy()[starts] for name in _BLOCK_KEY_COLUMNS[1:])
        for pair in find_single_edit_pairs(
            rows["word"], np.diff(starts, append=len(rows)), *windows
        ):
            for word_idx, neighbour_idx in (pair, pair[::-1]):
                np.add.at(n_near, word_idx, 1)
                np.minimum.at(best_rank, word_idx, ranks[neighbour_idx])

        matched = np.flatnonzero(n_near)
        word_counts = rows.select(["word", "n"])
        words = word_counts.take(matched)
        forms = word_counts.take(order[best_rank[matched]])
        columns = [*words.columns, pa.array(n_near[matched]), *forms.columns]
        yield pa.record_batch(columns, names=["word", "n", "n_near", "form", "form_n"])


def _rebatch_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows at block boundaries, yielding each batch and its block start offsets."""
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        byte_limit_reached = sum(rows.nbytes for rows in pending) >= _BYTES_PER_BATCH
        if byte_limit_reached or sum(map(len, pending)) >= _ROWS_AT_A_TIME:
            rows = pa.concat_batches(pending)
            starts = _block_starts(rows)
            pending = [rows[starts[-1] :]]
            if len(starts) > 1:
                yield rows[: starts[-1]], starts[:-1]
    if pending:
        rows = pa.concat_batches(pending)
        yield rows, _block_starts(rows)


def _block_starts(rows: pa.RecordBatch) -> np.ndarray:
    changes = np.any(
        [np.diff(rows[name].to_numpy()) != 0 for name in _BLOCK_KEY_COLUMNS], axis=0
    )
    return np.flatnonzero(np.append(True, changes))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer doubling."""
    links = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = links.selectExpr("word AS root", "root AS further")
        joined = stage(
            lookup_join(links, next_hops, "root", "left", spread_by=["word"])
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return links
        links = joined.selectExpr("word", "coalesce(further, root) AS root")
