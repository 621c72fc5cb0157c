"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

A text block matches a template if it contains at least a given fraction of the template's distinct
tokens. Tokens are word bigrams, so prose that only contains scattered words from a notice does not
match. The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Tokens are ordered by the number of corpus blocks that contain them, rarest
first, and three filters prune the pairs that cannot reach a template's minimum overlap, ``needed``:

* prefix: both sides must share one of their first ``size - needed + 1`` tokens;
* length: the block must have at least ``needed`` tokens;
* position: at least ``needed`` tokens must remain in the block, starting at the first shared token.

Tokens that appear in no template cannot contribute to an overlap, so they are dropped from blocks
during the scan. Only the templates are broadcast, and no document text is shuffled.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    explode_outer,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from filmloom.llm.corpus import long_id, stage_numbered, sanitized_text
from filmloom.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    VARIANT_OF,
)

# Matches a word in lower-cased text: ASCII letters, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks at blank lines or after lines that end a sentence, so wrapped lines stay together.
BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
# The only non-ASCII character that lower-cases to ASCII.
_KELVIN = "\N{KELVIN SIGN}"

Templates = Mapping[str, Sequence[str]]


def scan_licenses(
    docs: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
    ngram_size: int = 2,
    variant_of: Mapping[str, str] = VARIANT_OF,
) -> DataFrame:
    """Label every row of ``docs`` (``doc_id``, ``text``) with the licenses that it mentions.

    ``n_base`` counts case-insensitive matches of ``phrases`` as consecutive words. ``first_word``
    and ``last_word`` are the start positions of the first and last match among the ``n_words``
    words, and ``base_labels`` lists the matched phrases' labels. ``labels`` adds those of matching
    ``templates``, and ``score`` is the highest containment of any match, or 0 if there is none.
    Templates are split into n-grams of ``ngram_size`` words; a shorter template is a single token.
    Within a block, a variant suppresses its parent in ``variant_of``; base labels are always kept.

    Null text is treated as empty: no words, null positions and empty labels. Texts are scanned in
    full and independently, even with null or duplicate ids. Empty input returns no rows.
    """
    tokens = _template_tokens(docs, templates, ngram_size)
    scanned = _scan_blocks(docs, tokens, phrases)
    matches = _aggregate_labels_by_row(
        _join_templates(scanned, templates, tokens, threshold), variant_of
    )
    all_labels = concat("places.label", coalesce("matched", array()))
    return scanned.join(matches, "row_no", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        array_min("places.word_no").alias("first_word"),
        array_max("places.word_no").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(all_labels).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )


def matching_blocks(
    docs: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    threshold: float = 0.8,
    ngram_size: int = 2,
) -> DataFrame:
    """Return matches as ``doc_id``, 0-based ``block_no``, ``label``, ``template``, ``containment``."""
    tokens = _template_tokens(docs, templates, ngram_size)
    scanned = _scan_blocks(docs, tokens, {})
    return _join_templates(scanned, templates, tokens, threshold).drop("row_no")


def _aggregate_labels_by_row(
    matches: DataFrame, variant_of: Mapping[str, str]
) -> DataFrame:
    """Aggregate block matches into the ``matched`` labels and maximum ``score`` per ``row_no``."""
    blocks = matches.groupBy("row_no", "block_no").agg(
        collect_set("label").alias("labels"), F.max("containment").alias("score")
    )
    suppressed = [
        when(array_contains("labels", variant), parent)
        for variant, parent in variant_of.items()
    ]
    retained_label = explode_outer(
        array_except("labels", array(*suppressed).cast("array<string>"))
    )
    return (
        blocks.select("row_no", "score", retained_label.alias("label"))
        .groupBy("row_no")
        .agg(collect_set("label").alias("matched"), F.max("score").alias("score"))
    )


def _extract_words(text: Column) -> Column:
    lowercased = lower(replace(text, lit(_KELVIN), lit("\N{REPLACEMENT CHARACTER}")))
    return regexp_extract_all(lowercased, lit(WORD), 0)


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _tokenize_strings(docs: DataFrame, strings: Sequence[str]) -> dict[str, list[str]]:
    """Tokenize ``strings`` in Spark so that casing and word boundaries match the documents."""
    tokenized = transform(lit(list(strings)).cast("array<string>"), _extract_words)
    return dict(
        zip(strings, docs.sparkSession.range(0, 1, 1, 1).select(tokenized).first()[0])
    )


def _template_tokens(
    docs: DataFrame, templates: Templates, ngram_size: int
) -> dict[str, set[str]]:
    """Map each template text to its distinct n-gram tokens."""
    if ngram_size < 1:
        raise ValueError(f"a token holds one word or more, not {ngram_size}")

    def build_ngrams(words: list[str]) -> set[str]:
        starts = range(max(len(words) - ngram_size, 0) + 1)
        return {" ".join(words[start : start + ngram_size]) for start in starts} - {""}

    template_words = _tokenize_strings(
        docs, [text for texts in templates.values() for text in texts]
    )
    return {text: build_ngrams(words) for text, words in template_words.items()}


def _scan_blocks(
    docs: DataFrame, tokens: Mapping[str, set[str]], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract phrase positions and each block's template tokens in a single pass over the texts."""
    phrase_words = _tokenize_strings(docs, list(phrases))
    vocabulary = sorted(set().union(*tokens.values()))
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})
    ngram_sizes = sorted({token.count(" ") + 1 for token in vocabulary}) or [1]
    positions = [
        _find_phrase_positions(phrase_words[phrase], label)
        for phrase, label in phrases.items()
        if phrase_words[phrase]
    ]
    empty_positions = array().cast("array<struct<word_no: bigint, label: string>>")

    def extract_known_ngrams(block: Column, size: int) -> Column:
        def build_ngram(word: Column, pos: Column) -> Column:
            return when(
                word.isin(first_words), array_join(F.slice(block, pos + 1, size), " ")
            )

        return F.filter(
            transform(block, build_ngram), lambda ngram: ngram.isin(vocabulary)
        )

    def extract_template_tokens(block: Column) -> Column:
        return array_distinct(
            concat(*(extract_known_ngrams(block, size) for size in ngram_sizes))
        )

    blocks = transform(split(sanitized_text(), BLOCK_END), _extract_words)
    tokenized = docs.select(long_id(), blocks.alias("blocks")).withColumn(
        "words", flatten("blocks")
    )
    return stage_numbered(
        tokenized.select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            concat(empty_positions, *positions).alias("places"),
            transform("blocks", extract_template_tokens).alias("blocks"),
        )
    )


def _find_phrase_positions(phrase: list[str], label: str) -> Column:
    def match_at(word: Column, pos: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice("words", pos + 1, len(phrase)) == lit(phrase)
        )
        return when(
            is_match,
            struct(pos.cast("long").alias("word_no"), lit(label).alias("label")),
        )

    matches = array_compact(transform("words", match_at))
    return when(array_contains("words", phrase[0]), matches).otherwise(array())


def _join_templates(
    scanned: DataFrame,
    templates: Templates,
    tokens: Mapping[str, set[str]],
    threshold: float,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a containment threshold lies above 0 and up to 1, not at {threshold}"
        )
    blocks = scanned.select(
        "row_no", "doc_id", posexplode("blocks").alias("block_no", "block")
    )
    # Safe to collect: at most one row per template token.
    counts = dict(blocks.select(explode("block")).groupBy("col").count().collect())
    token_order = sorted(
        set().union(*tokens.values()), key=lambda token: (counts.get(token, 0), token)
    )
    rank = {token: pos for pos, token in enumerate(token_order)}

    entries = []
    for label, texts in templates.items():
        for text in dict.fromkeys(texts):
            ngrams = sorted(tokens[text], key=rank.get)
            min_overlap = max(1, math.ceil(threshold * len(ngrams) - 1e-9))
            entries += [
                (token, label, text, ngrams, min_overlap)
                for token in ngrams[: len(ngrams) - min_overlap + 1]
            ]
    prefix_index = _build_prefix_index(scanned, entries)

    indexed_tokens = sorted({entry[0] for entry in entries})
    global_min_overlap = min((entry[-1] for entry in entries), default=1)
    size = F.size("block")
    prefix = F.slice("block", 1, size - global_min_overlap + 1)
    probes = (
        blocks.filter(
            (size >= global_min_overlap)
            & exists("block", lambda token: token.isin(indexed_tokens))
        )
        .withColumn(
            "block", array_intersect(lit(token_order).cast("array<string>"), "block")
        )
        .select("*", posexplode(prefix).alias("at", "token"))
    )
    length_filter = size >= col("needed")
    position_filter = size - col("at") >= col("needed")
    overlap = array_intersect("tokens", "block")
    # The join emits a pair once per shared prefix token; deduplicate by keeping only the first.
    is_match = (F.size(overlap) >= col("needed")) & (get(overlap, 0) == col("token"))
    return (
        probes.join(broadcast(prefix_index), "token")
        .filter(length_filter & position_filter & is_match)
        .withColumn("containment", F.size(overlap) / F.size("tokens"))
        .select("row_no", "doc_id", "block_no", "label", "template", "containment")
    )


def _build_prefix_index(docs: DataFrame, entries: list[tuple]) -> DataFrame:
    """Build a DataFrame of template prefix tokens. Its size depends only on the templates."""
    field_names = ("token", "label", "template", "tokens", "needed")
    row_schema = "token: string, label: string, template: string, tokens: array<string>, needed: int"
    entries_json = lit(json.dumps([dict(zip(field_names, entry)) for entry in entries]))
    one_row = docs.sparkSession.range(0, 1, 1, 1)
    return one_row.select(
        inline(from_json(entries_json, f"array<struct<{row_schema}>>"))
    )
