"""Word segmentation of concatenated names, such as ``bestfilmreviews``.

Uses a unigram model with the unknown-word penalty from Norvig, "Natural Language Corpus Data"
(2009). The vocabulary can be any size: it is joined to the names' substrings, so the Viterbi
algorithm only receives the words that occur in a given name.

Short words can match inside other words by chance, such as "bets" in "alphabets". They are
therefore only split off when the entire name consists of known words.
"""

import math
from collections import defaultdict
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    struct,
)

from filmloom.llm.corpus import stage_numbered
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

# Maximum length of a hostname label. Longer vocabulary entries are treated as noise.
MAX_WORD_LETTERS = 63
# Known words at least this long are split off even if the name also has unknown segments.
MIN_DISTINCTIVE_LETTERS = 6

_LETTERS_PER_WINDOW = 256
_LOG_ALPHABET = math.log10(26)


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words``, given one count ``n`` per ``word``.

    Long names are never truncated: substrings are generated from overlapping windows, and only
    vocabulary matches are collected. Null and empty names are dropped. If ``word_counts`` is
    empty, each name is returned as a single word.
    """
    is_word = length("word").between(1, MAX_WORD_LETTERS) & (col("n") > 0)
    counts = stage(word_counts.select("word", "n").filter(is_word))
    total, max_len = counts.agg(
        F.sum("n"), coalesce(F.max(length("word")), lit(1))
    ).first()
    log_total = math.log10((total or 0) + 100)

    unique_names = stage_numbered(
        names.select("name").filter(length("name") > 0).distinct()
    )
    step = _LETTERS_PER_WINDOW
    substrings = (
        unique_names.withColumn(
            "first", expr(f"explode(sequence(0, length(name) - 1, {step}))")
        )
        .selectExpr(
            "row_no", "first", f"substr(name, first + 1, {step + max_len}) AS window"
        )
        .withColumn(
            "at", expr(f"explode(sequence(0, least(length(window), {step}) - 1))")
        )
        .withColumn(
            "size", expr(f"explode(sequence(1, least({max_len}, length(window) - at)))")
        )
        .selectExpr(
            "row_no",
            "first + at AS start",
            "size",
            "substr(window, at + 1, size) AS word",
        )
    )
    matches = (
        lookup_join(substrings, counts, "word", spread_by=["row_no", "start"])
        .groupBy("row_no")
        .agg(collect_list(struct("start", "size", "n")).alias("known"))
    )
    lattices = unique_names.join(matches, "row_no", "left")
    lattices = lattices.select("name", coalesce("known", array()).alias("known"))

    def segment_batches(batches):
        for batch in batches:
            rows = zip(batch["name"].to_pylist(), batch["known"])
            words = [
                segment_conservatively(name, known.as_py(), log_total)
                for name, known in rows
            ]
            word_lists = pa.array(words, pa.list_(pa.string()))
            yield pa.record_batch({"name": batch["name"], "words": word_lists})

    return lattices.mapInArrow(segment_batches, "name string, words array<string>")


def segment_conservatively(
    name: str, known_words: list[dict], log_total: float
) -> list[str]:
    """Return the most likely segmentation, merging unreliable segments if any word is unknown.

    In that case, only known words of at least MIN_DISTINCTIVE_LETTERS letters stay separate.
    Large vocabularies contain nearly every one- or two-letter string, so these count as known
    only if they are more frequent than random letters would be.
    """
    words = most_likely_segmentation(name, known_words, log_total)
    valid_spans = {
        (word["start"], word["size"])
        for word in known_words
        if word["size"] > 2
        or log_total - math.log10(word["n"]) < word["size"] * _LOG_ALPHABET
    }
    spans = list(zip(accumulate(map(len, words), initial=0), map(len, words)))
    if valid_spans.issuperset(spans):
        return words
    segments = []
    for is_distinctive, run in groupby(
        spans, lambda s: s in valid_spans and s[1] >= MIN_DISTINCTIVE_LETTERS
    ):
        substrings = [name[start : start + size] for start, size in run]
        segments += substrings if is_distinctive else ["".join(substrings)]
    return segments


def most_likely_segmentation(
    name: str, known_words: list[dict], log_total: float
) -> list[str]:
    """Segment ``name`` at minimum cost, given known words' ``start``, ``size`` and count ``n``.

    A known word costs -log10 of its relative frequency. An unknown segment has a pseudo-count of 1
    for one letter, divided by 10 for each additional letter. Ties go to the longer final word.
    """
    words_by_end = defaultdict(list)
    for word in known_words:
        cost = log_total - math.log10(word["n"])
        words_by_end[word["start"] + word["size"]].append((word["start"], cost))

    costs, backpointers, unknown_start = [0.0], [0], 0
    for end in range(1, len(name) + 1):
        unknown = (
            costs[unknown_start] + log_total + (end - unknown_start - 1),
            unknown_start,
        )
        cost, start = min(
            [unknown, *((costs[i] + weight, i) for i, weight in words_by_end[end])]
        )
        costs.append(cost)
        backpointers.append(start)
        if cost - end < costs[unknown_start] - unknown_start:
            unknown_start = end

    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]
