"""Classify pages by URL using explicit rules, with a naive Bayes model as the fallback.

Spam hostnames concatenate words, so letter sequences in the host and path are first segmented into
words. A multinomial naive Bayes model over those words is trained on a table of labelled hosts.
Without labels, it is trained on all URLs: those whose host contains a seed word are labelled
unwanted and the rest wanted, so it learns the words that co-occur with the seeds. Counts and
weights are stored as DataFrames, and joins on frequent words are salted.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    flatten,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from filmloom.llm.corpus import long_id
from filmloom.llm.segmentation import segment_names
from filmloom.llm.words import count_words
from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage

# Words that indicate gambling, pharmaceutical spam, adult and advertising hosts.
SEED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette", "slots"),
    *("pills", "steroids", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("ads", "adserver", "popunder", "spam"),
)
NAME_PATTERN = r"\p{L}++"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Pseudo-count added to each seed word's frequency for segmentation.
_SEED_COUNT = 100


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class NaiveBayesModel(NamedTuple):
    """Log-odds that a URL is unwanted, as a ``prior`` plus a ``weight`` per ``token``."""

    prior: float
    weights: DataFrame


def judge_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[UrlRule] = (),
    seed_words: Sequence[str] = SEED_WORDS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Assign each row of ``pages`` (``page_id``, ``url``) a ``verdict`` of allow or block.

    Also returns the URL's ``host`` and ``path``, the longest matching ``rule`` (ties resolve to
    block), the model's ``block_log_odds`` and the ``host_words``. If no rule matches, the URL is
    blocked when its log-odds are positive. ``word_counts`` (``word``, ``n``) is the vocabulary for
    word segmentation.

    If ``labels`` (``host``, ``unwanted``) is given, the model is trained only on pages from
    labelled hosts and hosts containing a seed word. Labels override seed words, conflicting labels
    for a host resolve to unwanted, and label rows containing a null are ignored.

    A URL that is null or lacks ``://`` gets an empty host and path and is scored by the prior alone.
    URLs are not truncated, each input row produces one output row, and empty input gives an empty
    result. URLs are deduplicated for training. If no host is unwanted, the model blocks nothing.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    parsed_urls = pages.select(
        long_id("page_id"),
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    parsed_urls = stage(parsed_urls.withColumn("address", concat("host", "path")))

    seeds = lit(list(seed_words)).cast("array<string>")
    seed_counts = pages.sparkSession.range(1).select(explode(seeds), lit(_SEED_COUNT))
    counts = word_counts.select("word", "n").union(seed_counts)
    tokenized_urls = _tokenize_urls(
        parsed_urls, counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    model = fit_naive_bayes(_build_training_examples(tokenized_urls, seeds, labels))
    scored_urls = stage(
        tokenized_urls.drop("tokens").join(
            log_odds(model, tokenized_urls, "address"), "address"
        )
    )

    matched_rule = _longest_matching_rule(rules)
    model_verdict = when(col("log_odds") > 0, "block").otherwise("allow")
    return lookup_join(
        parsed_urls, scored_urls, "address", spread_by=["page_id"]
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], model_verdict).alias("verdict"),
        col("log_odds").alias("block_log_odds"),
        array_join("host_words", " ").alias("host_words"),
    )


def count_page_words(pages: DataFrame) -> DataFrame:
    """Count the words in ``html``, excluding tags, to build a vocabulary for judge_urls."""
    plain_text = regexp_replace("html", r"<[^<>]*+>|[^\p{L} ]", " ")
    return count_words(pages.select(lower(plain_text).alias("text")))


def fit_naive_bayes(examples: DataFrame, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit a model on all rows, using ``tokens`` as features and ``unwanted`` as the label.

    Each token's ``smoothing`` pseudo-count is split in proportion to class size, so rare tokens
    do not bias predictions towards the minority class.
    """
    class_counts = count_if("unwanted").alias("bad"), count_if(~col("unwanted")).alias(
        "good"
    )
    occurrences = examples.select("unwanted", explode("tokens").alias("token"))
    token_counts = stage(occurrences.groupBy("token").agg(*class_counts))
    n_bad_rows, n_good_rows = examples.agg(*class_counts).first()
    bad_total, good_total = (
        (n or 0) + 1 for n in token_counts.agg(F.sum("bad"), F.sum("good")).first()
    )

    smoothing_term = smoothing / (bad_total + good_total)
    weight = log(
        (col("bad") / bad_total + smoothing_term)
        / (col("good") / good_total + smoothing_term)
    )
    prior = math.log((n_bad_rows + 0.5) / (n_good_rows + 0.5))
    return NaiveBayesModel(prior, token_counts.select("token", weight.alias("weight")))


def log_odds(model: NaiveBayesModel, df: DataFrame, key: str) -> DataFrame:
    """Compute ``log_odds`` from ``tokens`` per unique row ``key``; unseen tokens have weight 0."""
    occurrences = df.select(key, explode_outer("tokens").alias("token"))
    weighted_tokens = lookup_join(
        occurrences, model.weights, "token", "left", spread_by=[key]
    )
    total_weight = coalesce(F.sum("weight"), lit(0.0))
    return weighted_tokens.groupBy(key).agg(
        F.round(total_weight + model.prior, 9).alias("log_odds")
    )


def _build_training_examples(
    tokenized_urls: DataFrame, seeds: Column, labels: DataFrame | None
) -> DataFrame:
    """Select the URLs to train on and add their ``unwanted`` label."""
    has_seed = arrays_overlap("host_words", seeds)
    if labels is None:
        return tokenized_urls.withColumn("unwanted", has_seed)
    host = translate("host", ascii_uppercase, ascii_lowercase).alias("host")
    host_labels = labels.groupBy(host).agg(bool_or("unwanted").alias("label"))
    urls_with_host = tokenized_urls.withColumn(
        "host", substring_index("address", "/", 1)
    )
    labelled_urls = lookup_join(
        urls_with_host, host_labels, "host", "left", spread_by=["address"]
    )
    unwanted = coalesce("label", when(has_seed, True)).alias("unwanted")
    return stage(labelled_urls.select("tokens", unwanted).dropna())


def _tokenize_urls(parsed_urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each distinct address with its ``host_words`` and its host and path ``tokens``."""
    host_names, path_names = (
        regexp_extract_all(lower(c), lit(NAME_PATTERN), 0) for c in ("host", "path")
    )
    addresses = parsed_urls.select("address", "host", "path").distinct()
    names = stage(
        addresses.select(
            "address",
            size(host_names).alias("host_names"),
            posexplode_outer(concat(host_names, path_names)).alias("at", "name"),
        )
    )
    segmented = stage(segment_names(names, word_counts))

    def collect_words(condition: Column) -> Column:
        sorted_segments = sort_array(
            collect_list(when(condition, struct("at", "words")))
        )
        return flatten(sorted_segments["words"])

    is_in_host = col("at") < col("host_names")
    url_words = (
        lookup_join(names, segmented, "name", "left", spread_by=["address"])
        .groupBy("address")
        .agg(
            collect_words(is_in_host).alias("host_words"),
            collect_words(~is_in_host).alias("path_words"),
        )
    )
    tokens = concat(
        "host_words", transform("path_words", lambda w: concat(lit("/"), w))
    )
    return stage(url_words.select("address", "host_words", tokens.alias("tokens")))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & col("path").startswith(rule.path)
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    return coalesce(*map(match_rule, sorted_rules), lit(None).cast("array<string>"))
