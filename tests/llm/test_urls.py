"""Tests for URL classification. All hosts and URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest

from filmloom.llm.queries import URL_RULES, classify_urls
from filmloom.llm.segmentation import most_likely_segmentation
from filmloom.llm.urls import (
    SEED_WORDS,
    UrlRule,
    fit_naive_bayes,
    judge_urls,
    log_odds,
    count_page_words,
)
from tests.llm.samples import make_dataframe, read_stored_rows
from tests.support import assert_same_rows, rows_of

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML = "<p class='x'>Best film reviews, lucky online news; garden tips.</p> " * 50


def reference_url_match(page_id, url):
    rest = url.partition("://")[2] if url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = host.encode().lower().decode()
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        page_id,
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def extract_rule_verdicts(verdicts):
    return [(*row[:4], row[4] if row[3] else None) for row in verdicts]


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(2)
    for _ in range(200):
        name = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        counts = {
            "".join(rng.choices("abc", k=k)): rng.randint(1, 900) for k in (1, 2, 2, 3)
        }
        word_matches = [
            {"start": start, "size": len(word), "n": n}
            for word, n in counts.items()
            for start in range(len(name))
            if name.startswith(word, start)
        ]

        def cost(words, counts=counts):
            return sum(
                3 - math.log10(counts[w]) if w in counts else 2 + len(w) for w in words
            )

        offsets = range(1, len(name))
        splits = [
            (0, *c, len(name))
            for n in range(len(name))
            for c in combinations(offsets, n)
        ]
        min_cost = min(
            cost([name[a:b] for a, b in pairwise(split)]) for split in splits
        )
        words = most_likely_segmentation(name, word_matches, 3.0)
        assert "".join(words) == name and cost(words) == pytest.approx(min_cost)


def test_naive_bayes_matches_hand_computed_log_odds(spark):
    schema = "id bigint, tokens array<string>, unwanted boolean"
    examples = [
        (1, ["a", "a", "b"], True),
        (2, ["b", "c"], False),
        (3, ["c", "c"], False),
    ]
    model = fit_naive_bayes(make_dataframe(spark, examples, schema))
    test_df = make_dataframe(
        spark, [(1, ["a", "c", "new"], None), (2, [], None)], schema
    )
    prior = math.log(1.5 / 2.5)
    log_ratio = math.log((2 / 4 + 1 / 9) / (1 / 9)) + math.log(
        (1 / 9) / (3 / 5 + 1 / 9)
    )
    actual = dict(rows_of(log_odds(model, test_df, "id")))
    assert actual == pytest.approx({1: prior + log_ratio, 2: prior})


def test_applies_rules_and_model_and_handles_malformed_urls(spark, as_if_huge):
    hosts = [
        "luckyonlinecasino",
        "luckyonlinepoker",
        "bestfilmreviews",
        "gardentips",
        "filmnews",
    ]
    urls = [f"https://{host}.test/story/{n}" for host in hosts for n in range(12)]
    probes = {
        100: "http://onlinelucky.test/story",
        101: "http://bestgardennews.test/story",
    }
    edge_cases = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "x://org",
            "x://org/",
            "x://borg/",
            "x://a.org?/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1#a",
            "x://example.org/ES/",
            "x://É.example.org/en/12?a://b",
        ),
        *(
            "x://casino.com/fr/",
            "x://a.com:80/de/",
            "x://a.com/de/\nb",
            "x://" + "film" * 500,
        ),
    ]
    rows = [
        *enumerate(urls),
        *probes.items(),
        *enumerate(edge_cases, 200),
        (None, urls[0]),
        (0, urls[0]),
    ]
    pages = make_dataframe(
        spark, [(*row, HTML if row[0] else None) for row in rows], PAGE_SCHEMA
    )
    actual = rows_of(judge_urls(pages, count_page_words(pages), URL_RULES))

    assert_same_rows(
        extract_rule_verdicts(actual), [reference_url_match(*row) for row in rows]
    )
    by_id = {row[0]: (row[4], row[6]) for row in actual}
    assert by_id[0] == ("block", "lucky online casino test")
    assert by_id[100] == ("block", "online lucky test")
    assert by_id[101] == ("allow", "best garden news test")
    assert by_id[200] == ("allow", "")


def test_segments_long_hosts_and_prefers_block_rule_on_tie(spark):
    rows = [
        (n, f"x://{'film' * n}casino.test/a", HTML) for n in (14, 15, 63, 64, 1_000)
    ]
    pages = make_dataframe(spark, rows, PAGE_SCHEMA)
    rules = [UrlRule("allow", "test", "/a"), UrlRule("block", "test", "/a")]
    actual = judge_urls(pages, count_page_words(pages), rules)
    expected = [(n, "block", "film " * n + "casino test") for n, _, _ in rows]
    assert_same_rows(actual.select("page_id", "verdict", "host_words"), expected)


def test_seed_substring_in_benign_word_does_not_block(spark, sample_dir):
    verdicts = dict.fromkeys(["alphabets", "oilspills", "sewingthreads"], "allow")
    verdicts |= dict.fromkeys(["qzxcasino", "pokerbets", "qzx-bets"], "block")
    probes = [(-n, f"http://{host}.test/", None) for n, host in enumerate(verdicts, 1)]
    pages = make_dataframe(
        spark,
        read_stored_rows(sample_dir, "pages", "page_id", "url", "html") + probes,
        PAGE_SCHEMA,
    )
    actual = judge_urls(pages, count_page_words(pages)).filter("page_id < 0")
    expected = [(f"{host}.test", verdict) for host, verdict in verdicts.items()]
    assert_same_rows(actual.select("host", "verdict"), expected)


@pytest.mark.parametrize("with_labels", [True, False])
def test_model_outperforms_seed_baseline_on_held_out_hosts(
    spark, as_if_huge, with_labels
):
    spam_words = "casino poker slots jackpot betting roulette lucky bonus spin".split()
    benign_words = "film reviews garden tips news recipes travel school music books maps trains".split()
    ground_truth = {
        "".join(words) + ".test": unwanted
        for vocabulary, unwanted in ((spam_words, True), (benign_words, False))
        for words in permutations(vocabulary, 3)
    }
    seed_matches = {
        host for host in ground_truth if re.search("|".join(SEED_WORDS), host)
    }
    held_out = set(
        random.Random(4).sample(sorted(ground_truth), len(ground_truth) // 2)
    )
    train_labels = [
        (host.upper(), unwanted)
        for host, unwanted in ground_truth.items()
        if host not in held_out
    ]
    edge_cases = [(None, True), ("filmnewstips.test", None), train_labels[0]]
    labels = (
        make_dataframe(
            spark, train_labels + edge_cases, "host string, unwanted boolean"
        )
        if with_labels
        else None
    )

    pages = make_dataframe(
        spark,
        [(n, f"x://{host}/", None) for n, host in enumerate(ground_truth)],
        PAGE_SCHEMA,
    )
    counts = make_dataframe(
        spark,
        [(word, 50) for word in spam_words + benign_words],
        "word string, n bigint",
    )
    actual = dict(
        rows_of(judge_urls(pages, counts, labels=labels).select("host", "verdict"))
    )
    assert any((host in seed_matches) != ground_truth[host] for host in held_out)
    assert all((actual[host] == "block") == ground_truth[host] for host in held_out)


def test_explicit_label_overrides_seed_word(spark):
    unwanted = {"adult-school.test": False, "lucky-spin.test": True}
    rows = [(n, f"x://{host}/{n}", HTML) for host in unwanted for n in range(5)]
    pages = make_dataframe(spark, rows, PAGE_SCHEMA)
    schema = "host string, unwanted boolean"
    labels = make_dataframe(
        spark, [*unwanted.items(), ("lucky-spin.test", False)], schema
    )
    actual = judge_urls(pages, count_page_words(pages), labels=labels)
    assert dict(rows_of(actual.selectExpr("host", "verdict = 'block'"))) == unwanted


def reference_log_odds(verdicts):
    """Compute Naive Bayes log odds over distinct URLs, assuming paths need no word segmentation."""
    tokens_by_url = {
        host
        + path: words.split()
        + [f"/{name}" for name in re.findall("[a-z]+", path.lower())]
        for _, host, path, *_, words in verdicts
    }
    token_counts = {True: Counter(), False: Counter()}
    class_counts = Counter()
    for tokens in tokens_by_url.values():
        unwanted = not set(SEED_WORDS).isdisjoint(tokens)
        token_counts[unwanted].update(tokens)
        class_counts[unwanted] += 1
    totals = {unwanted: counts.total() + 1 for unwanted, counts in token_counts.items()}

    def log_score(tokens, label):
        probs = (
            token_counts[label][t] / totals[label] + 1 / sum(totals.values())
            for t in tokens
        )
        return math.log(class_counts[label] + 0.5) + sum(map(math.log, probs))

    odds = {
        url: log_score(tokens, True) - log_score(tokens, False)
        for url, tokens in tokens_by_url.items()
    }
    return [odds[host + path] for _, host, path, *_ in verdicts]


def test_empty_input_returns_no_rows(spark):
    pages = make_dataframe(spark, [], PAGE_SCHEMA)
    assert judge_urls(pages, count_page_words(pages)).count() == 0


def test_sample_verdicts_match_reference(spark, sample_dir):
    actual = rows_of(classify_urls(spark, sample_dir))
    rows = read_stored_rows(sample_dir, "pages", "page_id", "url")
    assert_same_rows(
        extract_rule_verdicts(actual), [reference_url_match(*row) for row in rows]
    )
    assert [row[5] for row in actual] == pytest.approx(reference_log_odds(actual))
    for _, host, _, rule, verdict, *_ in actual:
        unwanted = re.search("casino|bets|pills|adult|ads|spam", host)
        assert rule or verdict == ("block" if unwanted else "allow")
