"""Score whole documents with a recurrent language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lower-cased, and each gets one end token. The network
predicts units (output classes): the end token, each of the most frequent words, and groups of all
other words bucketed by spelling. Within a group, a word's hash defines its path through a binary
tree whose branches the network also predicts (hierarchical softmax). The same hash identifies the
word in the network's input. Only words that collide in one of the million leaves are distinguished
by their counts alone, and each group reserves smoothing mass for out-of-vocabulary (OOV) words.
Context therefore affects every word, while the network size stays fixed.

Training runs for one epoch, split into a few rounds. In each round, every task trains on its own
partition from the same initial weights, and Spark averages the results (McDonald et al. 2010).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    pmod,
    size,
    xxhash64,
)

from filmloom.llm import ragged
from filmloom.llm.corpus import long_id, stage_numbered, sanitized_text
from filmloom.llm.recurrent import (
    END,
    UNIT_BITS,
    Network,
    NetworkShape,
    Trainer,
    branch_log_odds,
    units_of,
)
from filmloom.llm.span_hashes import xxh64_spans
from filmloom.llm.words import (
    DictionaryEncodedTexts,
    dictionary_encode_chunks,
    count_words,
    to_space_delimited_bytes,
)
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

SMOOTHING = 0.5
# (relative share of the texts, learning rate) for each parameter averaging round.
SCHEDULE = ((1, 0.03), (3, 0.02), (12, 0.01))
_WORDS_PER_BATCH = 2**18
_WEIGHTS_PER_ROW = 1_024
_WEIGHTS_SCHEMA = "first int, n_tokens bigint, weights binary"


class Lexicon(NamedTuple):
    """Maps words to units: ``shortlist`` words are numbered from 1, others grouped by spelling."""

    shortlist: pa.Array
    n_units: int
    depth: int

    @property
    def first_group(self) -> int:
        return len(self.shortlist) + 1

    def units_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_space_delimited_bytes(words)
        byte_values = np.frombuffer(data, np.uint8)
        prefix = (
            byte_values[offsets[:-1]].astype(np.uint32) * 256
            + byte_values[offsets[:-1] + 1]
        )
        spelling_key = prefix * 2 + (byte_values[offsets[1:] - 2] < ord("a"))
        group = (spelling_key * np.uint32(2654435761) >> 12) % (
            self.n_units - self.first_group
        )
        shortlist_idx = pc.index_in(words, self.shortlist).fill_null(-1).to_numpy()
        return np.where(
            shortlist_idx >= 0, shortlist_idx + 1, self.first_group + group
        ).astype(np.uint16)

    def tokens_of(self, words: pa.Array) -> np.ndarray:
        """Pack each word's unit and, for words outside the shortlist, its tree path into a token."""
        units, (data, offsets) = self.units_of(words), to_space_delimited_bytes(words)
        paths = (
            xxh64_spans(data, offsets[:-1], offsets[1:] - 1, 0) % 2**self.depth
            + 2**self.depth
        )
        return (
            np.where(units < self.first_group, 0, paths << UNIT_BITS).astype(np.uint32)
            | units
        )

    def encode(self, texts: DictionaryEncodedTexts) -> np.ndarray:
        return np.insert(
            self.tokens_of(texts.words)[texts.codes], np.cumsum(texts.lengths), END
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only ``counts`` (``word``, ``n``) grows with the corpus."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    unit_mass: np.ndarray
    odds: np.ndarray
    shape: NetworkShape
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    window: int = 24,
    schedule: Sequence[tuple[int, float]] = SCHEDULE,
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates. Null text counts as empty.

    Backpropagation is truncated to ``window`` tokens. The weights depend slightly on the input
    partitioning; the counts do not. Empty input produces an untrained model.
    """
    if not 4 <= shape.units <= 2**16:
        raise ValueError(
            f"a network needs between 4 and 65,536 units, not {shape.units}"
        )
    if not 1 <= shape.depth <= 14:
        raise ValueError(
            f"a unit's tree has between 1 and 14 levels, not {shape.depth}"
        )
    counts = stage(count_words(docs))
    n_texts = docs.count()
    n_words, n_distinct = counts.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()
    shortlist = _most_frequent_words(counts, shape.units * 3 // 4 - 1)[
        "word"
    ].combine_chunks()
    lexicon = Lexicon(shortlist, shape.units, shape.depth)
    unit_mass, leaf_mass = _smoothed_counts(counts, lexicon, n_texts)
    log_odds = branch_log_odds(leaf_mass)

    weights = Network.untrained(shape, unit_mass).vector
    bounds = list(accumulate((share for share, _ in schedule), initial=0))
    bucket = pmod(xxhash64("text"), lit(bounds[-1]))
    for (low, high), (_, learning_rate) in zip(pairwise(bounds), schedule):
        texts = docs.filter(bucket.between(low, high - 1)).select(sanitized_text())
        weights = _train_and_average(
            texts, lexicon, Network(shape, weights, log_odds), learning_rate, window
        )
    totals = n_texts, n_words + n_texts, n_distinct + (n_texts > 0)
    return LanguageModel(counts, *totals, lexicon, unit_mass, log_odds, shape, weights)


def score_documents(
    model: LanguageModel, docs: DataFrame, shared_words: int = 2**18
) -> DataFrame:
    """Compute the log10 probability of each full text in ``docs`` (``doc_id``, ``text``).

    ``score`` comes from the model and ``base_score`` from a smoothed unigram baseline. ``n_known``
    of the ``n_tokens`` tokens occur among the ``train_tokens``. Null or empty text contains only
    the end token. Rows are scored independently, even with null or duplicate ids, and empty input
    returns no rows. Counts for up to ``shared_words`` frequent words are broadcast and the rest are
    joined; this setting does not affect the result.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_words(model.counts, shared_words)
    )
    lexicon = model.lexicon
    shape = model.shape
    weights = model.weights
    log_odds = model.odds
    log_mass = np.log10(np.maximum(model.unit_mass, SMOOTHING))

    def score_partition(batches):
        network = Network(shape, weights, log_odds)
        for chunk in dictionary_encode_chunks(batches, lower=True):
            tokens, n_tokens = lexicon.encode(chunk), chunk.lengths + 1
            unit_log_probs, adjustments = (
                x / math.log(10) for x in network.log_likelihoods(tokens, n_tokens)
            )
            word_idx = pc.index_in(chunk.words, broadcast_counts.value["word"])
            counts = broadcast_counts.value["n"].take(word_idx).fill_null(0).to_numpy()
            log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
            for text_slice, word_slice in ragged.batch_slices(
                chunk.lengths, _WORDS_PER_BATCH
            ):
                codes = chunk.codes[word_slice]
                lengths = chunk.lengths[text_slice]
                token_slice = slice(
                    word_slice.start + text_slice.start,
                    word_slice.stop + text_slice.stop,
                )
                batch_units = units_of(tokens[token_slice])
                batch_log_counts = log_counts[codes]
                batch_adjustments = adjustments[token_slice][batch_units != END]
                is_rare = batch_log_counts == 0
                rare_words = [
                    chunk.words.take(codes[is_rare]),
                    batch_adjustments[is_rare],
                ]
                rare_words = pa.StructArray.from_arrays(rare_words, ["word", "tilt"])
                columns = {
                    "doc_id": chunk.rows["doc_id"][text_slice],
                    "n_tokens": n_tokens[text_slice],
                    "units": unit_log_probs[text_slice]
                    - ragged.segment_sums(log_mass[batch_units], lengths + 1, float),
                    "common": ragged.segment_sums(batch_log_counts, lengths, float),
                    "tilts": ragged.segment_sums(
                        batch_adjustments * ~is_rare, lengths, float
                    ),
                    "rare": ragged.as_lists(
                        rare_words, ragged.segment_sums(is_rare, lengths)
                    ),
                }
                yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, n_tokens bigint, units double, common double, tilts double,"
        " rare array<struct<word: string, tilt: float>>"
    )
    scored = stage_numbered(
        docs.select(long_id(), sanitized_text()).mapInArrow(score_partition, schema)
    )
    rare_occurrences = scored.select("row_no", inline("rare"))
    # OOV words are outside their unit's tree, so the join also drops their context adjustment (tilt).
    known_rare_stats = (
        lookup_join(rare_occurrences, model.counts, "word", spread_by=["row_no"])
        .groupBy("row_no")
        .agg(
            count("*").alias("seen"),
            F.sum(log10(col("n") + SMOOTHING)).alias("logs"),
            F.sum("tilt").alias("rare_tilts"),
        )
    )

    n_oov = col("n_rare") - coalesce("seen", lit(0))
    count_term = (
        col("common") + coalesce("logs", lit(0.0)) + n_oov * math.log10(SMOOTHING)
    )
    count_term += math.log10(model.n_texts + SMOOTHING)
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    context_term = col("units") + col("tilts") + coalesce("rare_tilts", lit(0.0))
    partial_scores = scored.withColumn("n_rare", size("rare")).drop("rare")
    return partial_scores.join(known_rare_stats, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - n_oov - int(model.n_texts == 0)).alias("n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        (count_term - col("n_tokens") * log_total).alias("base_score"),
        (count_term + context_term).alias("score"),
    )


def _most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` words by descending count, excluding ties that span the limit."""
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = sorted(counts.groupBy("n").count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (n for (n, _), total in zip(histogram, running_totals) if total > max_words), 0
    )
    words = counts.filter(col("n") > cutoff).toArrow()
    return words.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()


def _smoothed_counts(
    counts: DataFrame, lexicon: Lexicon, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return smoothed counts per unit (including the mass reserved for OOV words) and per leaf."""

    def tokenize(batches):
        for batch in batches:
            tokens = lexicon.tokens_of(batch["word"]).astype(np.int32)
            yield pa.record_batch({"token": tokens, "n": batch["n"]})

    # Collects at most one row per network leaf, regardless of vocabulary size.
    by_token = counts.mapInArrow(tokenize, "token int, n bigint").groupBy("token")
    token_counts = by_token.agg(F.sum(col("n") + SMOOTHING)).toArrow()
    tokens, mass = (column.to_numpy() for column in token_counts.columns)
    units = units_of(tokens)
    paths = tokens >> UNIT_BITS
    n_leaves = 2**lexicon.depth

    unit_mass = np.bincount(units, mass, lexicon.n_units).astype(float)
    unit_mass[END] = n_texts + SMOOTHING
    unit_mass[lexicon.first_group :] += SMOOTHING
    leaf_mass = np.zeros((lexicon.n_units - lexicon.first_group, n_leaves))
    has_path = paths > 0
    leaf_mass[units[has_path] - lexicon.first_group, paths[has_path] - n_leaves] = mass[
        has_path
    ]
    return unit_mass, leaf_mass


def _train_and_average(
    texts: DataFrame,
    lexicon: Lexicon,
    initial_network: Network,
    learning_rate: float,
    window: int,
) -> np.ndarray:
    shape = initial_network.shape
    weights = initial_network.vector
    log_odds = initial_network.odds

    def train_partition(batches):
        trainer = Trainer(
            Network(shape, weights.copy(), log_odds), learning_rate, window
        )
        n_tokens = 0
        for tokens in map(
            lexicon.encode, dictionary_encode_chunks(batches, lower=True)
        ):
            trainer.learn(tokens)
            n_tokens += len(tokens)
        if n_tokens:
            offsets = range(0, len(weights), _WEIGHTS_PER_ROW)
            slices = np.split(trainer.network.vector, offsets[1:])
            yield _build_weight_batch(offsets, [n_tokens] * len(offsets), slices)

    partition_weights = texts.mapInArrow(train_partition, _WEIGHTS_SCHEMA).repartition(
        "first"
    )
    averaged = (
        partition_weights.mapInArrow(_average_weights, _WEIGHTS_SCHEMA)
        .toArrow()
        .sort_by("first")["weights"]
    )
    return (
        np.frombuffer(b"".join(averaged.to_pylist()), np.float32)
        if len(averaged)
        else weights
    )


def _average_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each slice, weighted by token count, holding only one running sum per slice."""
    sums, token_counts = {}, {}
    for batch in batches:
        for offset, n_tokens, data in zip(*batch.to_pydict().values()):
            weights = np.frombuffer(data, np.float32).astype(float)
            sums[offset] = sums.get(offset, 0) + n_tokens * weights
            token_counts[offset] = token_counts.get(offset, 0) + n_tokens
    if sums:
        yield _build_weight_batch(
            sums,
            token_counts.values(),
            (sums[offset] / token_counts[offset] for offset in sums),
        )


def _build_weight_batch(
    offsets: Iterable[int], n_tokens: Iterable[int], slices: Iterable[np.ndarray]
) -> pa.RecordBatch:
    columns = {
        "first": pa.array(list(offsets), pa.int32()),
        "n_tokens": list(n_tokens),
        "weights": [weights.astype(np.float32).tobytes() for weights in slices],
    }
    return pa.record_batch(columns)
