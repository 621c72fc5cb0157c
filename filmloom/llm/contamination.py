"""Detect copies of benchmark items in training documents, including edited or reworded ones.

Uses seed-and-extend, as in sequence search. Seeds are an item's word n-grams that are unlikely to
occur in the corpus by chance. They are joined to the documents' n-grams, and Smith-Waterman then
aligns the item with the passage around each hit. Rarity is estimated from corpus word frequencies
rather than seed frequency, so an item that leaked a million times keeps its seeds. Passages with
too little overlap to reach the score threshold are pruned before alignment.

Text shared by many distinct items, such as an instruction, is treated as a template. It produces no
seeds and is not evidence of a copy, so a document that quotes it is not compared with those items.

Neither side is broadcast. A bounded-size Bloom filter removes nearly all of the corpus before the
join, and the joins are salted to handle skew from frequently matched seeds and items.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    xxhash64,
)

from filmloom.llm import ragged
from filmloom.llm.alignment import MATCH, align, score_upper_bounds
from filmloom.llm.bloom import probe_bloom_filter, broadcast_bloom_filter
from filmloom.llm.corpus import (
    content_hash,
    long_id,
    split_documents,
    stage_numbered,
    sanitized_text,
)
from filmloom.llm.words import HashedTexts, hash_ngrams, hash_words, slice_text_batches
from filmloom.operators.dedup import keep_first
from filmloom.operators.skew import lookup_join, many_to_many_join
from filmloom.workspace import stage

# The rarest n-gram in every window of this size is a seed, however common its words are.
SEED_SPACING = 8
TEMPLATE_WORDS = 4

_WORDS_PER_BATCH = 2**19
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_match_words: int = 13,
    seed_words: int = 3,
    max_seed_prob: float = 1e-8,
    min_template_items: int = 10,
    min_item_bytes: int = 12,
) -> DataFrame:
    """Return a row per document (``doc_id``, ``text``) and item (``item_id``, ``text``) it copies.

    Words are case-insensitive runs of letters and digits; in scripts without spaces, such as
    Chinese or Thai, each character is a word. An alignment scores +2 per matching word and -1 per
    substitution, insertion or deletion. ``similarity`` is ``alignment_score`` divided by the score
    of an exact copy. An alignment qualifies if it reaches ``min_similarity`` or the score of
    ``min_match_words`` consecutive matches. The best one (the earliest on ties) is returned as
    ``start_word`` and ``end_word`` (zero-based, end-exclusive). A copy is found if it retains a
    seed: ``seed_words`` consecutive words whose relative frequencies multiply to at most
    ``max_seed_prob``.

    A template is TEMPLATE_WORDS consecutive words shared by at least ``min_template_items``
    distinct items. If an item also has non-template words, a copy must meet the same threshold on
    those alone. An item shorter than a seed is used as its own seed if its words total at least
    ``min_item_bytes``; anything shorter is not evidence of a leak.

    Texts and items are not truncated, and the cost per passage is quadratic in the item length.
    Null texts are treated as empty. Each document row is searched independently, even if its id is
    null or duplicated; items that share an id count as one. Returns no rows if either input is
    empty.
    """
    items = _hash_benchmark_items(benchmark, seed_words, min_item_bytes)
    items = _remove_templates(items, seed_words, min_template_items)
    ngram_sizes = collect_set(least("length", lit(seed_words)))
    n_item_words, ngram_sizes = items.agg(
        coalesce(F.sum("length"), lit(0)), ngram_sizes
    ).first()
    word_freqs = _compute_word_frequencies(docs, items, n_item_words)
    seeds = stage(_select_rare_seeds(items, word_freqs, seed_words, max_seed_prob))
    candidates = _find_candidate_docs(
        docs, seeds, n_item_words, ngram_sizes or [seed_words]
    )

    def meets_threshold(
        score: Column | np.ndarray, max_score: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (score / max_score >= min_similarity) | (
            score >= MATCH * min_match_words
        )

    aligned = _align_passages(
        _merge_hits_into_passages(candidates, seeds), candidates, items, meets_threshold
    )
    score = col("alignment_score")
    max_score = MATCH * col("length")
    matches = aligned.withColumn("similarity", score / max_score).filter(
        meets_threshold(score, max_score)
        & meets_threshold(col("own_score"), col("own_perfect"))
    )
    sort_cols = [score.desc(), desc("similarity"), "start_word", "end_word"]
    return keep_first(matches, ["row_no", "item_id"], sort_cols).select(
        *("doc_id", "item_id", "similarity", "alignment_score"),
        *("start_word", "end_word", "content_hash"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    matches = find_contamination(docs, benchmark, **kwargs)
    clean_docs, _ = split_documents(docs, matches, content_hash())
    return clean_docs


def _hash_texts(texts: pa.Array) -> HashedTexts:
    return hash_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )


def _hash_ngrams(words: HashedTexts, size: int) -> pa.ListArray:
    hashes, counts = hash_ngrams(words, size)
    return ragged.as_lists(hashes.view(np.int64), counts)


def _hash_benchmark_items(
    benchmark: DataFrame, seed_words: int, min_item_bytes: int
) -> DataFrame:
    def hash_items(batches):
        for rows in slice_text_batches(batches):
            words = _hash_texts(rows["text"])
            ngrams = _hash_ngrams(words, seed_words)
            for size in range(1, seed_words):
                ngrams = pc.if_else(
                    words.lengths == size, _hash_ngrams(words, size), ngrams
                )
            columns = {
                "item_id": rows["item_id"],
                "length": words.lengths,
                "item": ragged.as_lists(words.hashes.view(np.int64), words.lengths),
                "runs": ngrams,
                "phrases": _hash_ngrams(words, TEMPLATE_WORDS),
            }
            has_min_bytes = ragged.segment_sums(words.sizes, words.lengths) >= max(
                min_item_bytes, 1
            )
            yield pa.record_batch(columns).filter(
                has_min_bytes | (words.lengths >= seed_words)
            )

    array_fields = ", ".join(
        f"{name} array<bigint>" for name in ("item", "runs", "phrases")
    )
    texts = benchmark.select(long_id("item_id"), sanitized_text())
    items = texts.mapInArrow(
        hash_items, f"item_id bigint, length bigint, {array_fields}"
    )
    return stage_numbered(items).withColumnRenamed("row_no", "item_no")


def _remove_templates(
    items: DataFrame, seed_words: int, min_template_items: int
) -> DataFrame:
    """Store each templated item's non-template words in ``own``.

    Only the n-grams with the most non-template words are kept; the rest are set to null.
    """
    item_hash = xxhash64("item").alias("wording")
    phrases = items.select(
        "item_no", item_hash, posexplode("phrases").alias("at", "phrase")
    )
    templates = phrases.groupBy("phrase").agg(count_distinct("wording").alias("n"))
    templates = stage(templates.filter(col("n") >= min_template_items))
    base_items = items.drop("phrases").withColumn(
        "own", lit(None).cast("array<bigint>")
    )
    if templates.isEmpty():
        return base_items

    def mask_template(item: dict) -> dict:
        is_content = np.ones(item["length"], bool)
        is_content[
            np.add.outer(item.pop("starts") or [], range(TEMPLATE_WORDS)).astype(int)
        ] = False
        if is_content.all() or not is_content.any():
            return item
        n_content = np.convolve(
            is_content, np.ones(min(seed_words, len(is_content))), "valid"
        )
        ngrams = [
            ngram if is_max else None
            for ngram, is_max in zip(item["runs"], n_content == n_content.max())
        ]
        return item | {"own": np.compress(is_content, item["item"]), "runs": ngrams}

    def mask_partition(batches):
        for batch in batches:
            schema = batch.drop_columns("starts").schema
            yield pa.RecordBatch.from_pylist(
                list(map(mask_template, batch.to_pylist())), schema
            )

    template_hits = lookup_join(
        phrases, templates, "phrase", "left_semi", spread_by=["item_no"]
    )
    starts = template_hits.groupBy("item_no").agg(collect_list("at").alias("starts"))
    with_starts = base_items.join(starts, "item_no", "left")
    return stage(
        with_starts.mapInArrow(
            mask_partition, with_starts.drop("starts").schema.toNullable()
        )
    )


def _compute_word_frequencies(
    docs: DataFrame, items: DataFrame, n_item_words: int
) -> DataFrame:
    """Return the log relative frequency (``log_share``) of each item ``word`` in the corpus."""
    bloom_filter = broadcast_bloom_filter(items.select(explode("item")), n_item_words)

    def count_words(batches):
        for batch in filter(len, batches):
            hashes = (
                _hash_texts(rows["text"]).hashes for rows in slice_text_batches([batch])
            )
            matched, sizes = zip(
                *(
                    (h[probe_bloom_filter(bloom_filter.value, h)], len(h))
                    for h in hashes
                )
            )
            words, counts = np.unique(
                np.concatenate(matched).view(np.int64), return_counts=True
            )
            yield pa.record_batch({"word": words, "n": counts})
            n_unmatched = sum(sizes) - counts.sum()
            yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [n_unmatched]})

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_words, "word bigint, n bigint"
    )
    counts = stage(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.dropna().select("word", log(col("n") / total).alias("log_share"))


def _select_rare_seeds(
    items: DataFrame, word_freqs: DataFrame, seed_words: int, max_seed_prob: float
) -> DataFrame:
    item_words = items.select(
        "item_no", "length", posexplode(arrays_zip("item", "runs")).alias("at", "here")
    ).selectExpr("item_no", "length", "at", "here.item AS word", "here.runs AS seed")
    item_window = Window.partitionBy("item_no").orderBy("at")
    # An n-gram with a word missing from the corpus cannot match and must not displace one that can.
    log_freq = coalesce("log_share", lit(math.inf))
    log_prob = F.sum(log_freq).over(item_window.rowsBetween(0, seed_words - 1))
    rolling_min = F.min("chance").over(item_window.rowsBetween(0, SEED_SPACING - 1))
    local_threshold = F.max("rarest_ahead").over(
        item_window.rowsBetween(1 - SEED_SPACING, 0)
    )
    return (
        lookup_join(item_words, word_freqs, "word", "left", spread_by=["item_no", "at"])
        .withColumn("chance", log_prob)
        .dropna(subset="seed")
        .withColumn("rarest_ahead", rolling_min)
        .withColumn("limit", greatest(local_threshold, lit(math.log(max_seed_prob))))
        .filter((col("chance") <= col("limit")) & (col("chance") < math.inf))
        .select("seed", "item_no", "length", "at")
    )


def _find_candidate_docs(
    docs: DataFrame, seeds: DataFrame, n_seeds: int, ngram_sizes: list[int]
) -> DataFrame:
    """Return documents that may contain a seed, with their ``words`` and Bloom filter ``hits``."""
    bloom_filter = broadcast_bloom_filter(seeds.select("seed"), n_seeds)

    def probe_ngrams(words: HashedTexts, size: int) -> list[np.ndarray]:
        ngrams, n_ngrams = hash_ngrams(words, size)
        hit_idx = probe_bloom_filter(bloom_filter.value, ngrams)
        row_idx = np.searchsorted(np.cumsum(n_ngrams), hit_idx, side="right")
        return [
            row_idx,
            ngrams[hit_idx].view(np.int64),
            hit_idx - ragged.start_offsets(n_ngrams)[row_idx],
        ]

    def scan_partition(batches):
        for rows in slice_text_batches(batches):
            words = _hash_texts(rows["text"])
            matches = np.hstack([probe_ngrams(words, size) for size in ngram_sizes])
            row_idx, *fields = np.ascontiguousarray(
                matches[:, np.argsort(matches[0], kind="stable")]
            )
            n_hits = np.bincount(row_idx, minlength=len(rows))
            hits = ragged.as_lists(
                pa.StructArray.from_arrays(fields, ["seed", "place"]), n_hits
            )
            word_lists = ragged.as_lists(words.hashes.view(np.int64), words.lengths)
            rows = rows.drop_columns("text").append_column("words", word_lists)
            yield rows.append_column("hits", hits).filter(n_hits > 0)

    schema = (
        "doc_id bigint, content_hash bigint, words array<bigint>,"
        " hits array<struct<seed: bigint, place: bigint>>"
    )
    texts = docs.select(long_id(), content_hash(), sanitized_text())
    return stage_numbered(texts.mapInArrow(scan_partition, schema))


def _merge_hits_into_passages(candidates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Merge seed hits that imply a similar start offset for an item into one word range."""
    hits = candidates.select("row_no", inline("hits"))
    item_start = col("place") - col("at")
    length = col("length")
    return (
        many_to_many_join(hits, seeds, "seed", spread_by=["row_no", "place"])
        .groupBy("row_no", "item_no", "length", floor(item_start / length))
        .agg(
            greatest(F.min(item_start) - length, lit(0)).alias("first"),
            (F.max(item_start) + 2 * length).alias("after"),
        )
        .select("row_no", "item_no", "first", "after")
    )


def _align_passages(
    passages: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    meets_threshold: Callable,
) -> DataFrame:
    passage = expr("slice(words, int(first + 1), int(after - first)) AS passage")
    excerpts = passages.join(candidates.drop("hits"), "row_no")
    excerpts = stage(
        excerpts.select("row_no", "doc_id", "content_hash", "item_no", "first", passage)
    )
    pairs = lookup_join(
        excerpts, items.drop("runs"), "item_no", spread_by=["row_no", "first"]
    )
    passthrough_cols = ["row_no", "doc_id", "content_hash", "item_id", "length"]
    result_cols = [
        "alignment_score",
        "start_word",
        "end_word",
        "own_score",
        "own_perfect",
    ]

    def prune_by_upper_bound(batches):
        for batch in batches:
            sizes = (
                batch["length"].to_numpy() + batch["passage"].value_lengths().to_numpy()
            )
            for batch_slice, _ in ragged.batch_slices(sizes, _WORDS_PER_BATCH):
                rows = batch[batch_slice]
                upper_bounds = score_upper_bounds(rows["item"], rows["passage"])
                yield rows.filter(
                    meets_threshold(upper_bounds, MATCH * rows["length"].to_numpy())
                )

    def align_partition(batches):
        for batch in filter(len, prune_by_upper_bound(batches)):
            score, start, end = align(batch["item"], batch["passage"])
            offset = batch["first"].to_numpy()
            content_score = score.copy()
            max_content_score = MATCH * batch["length"].to_numpy()
            if len(templated_idx := np.flatnonzero(batch["own"].is_valid())):
                content_score[templated_idx], max_content_score[templated_idx] = (
                    align(
                        batch["own"].take(templated_idx),
                        batch[name].take(templated_idx),
                    )[0]
                    for name in ("passage", "item")
                )
            results = map(
                pa.array,
                (score, offset + start, offset + end, content_score, max_content_score),
            )
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results],
                names=passthrough_cols + result_cols,
            )

    return pairs.mapInArrow(
        align_partition,
        ", ".join(f"{name} bigint" for name in passthrough_cols + result_cols),
    )
