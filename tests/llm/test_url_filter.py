"""Test URL rules, and character n-gram models against a reference and held-out URLs. All URLs are synthetic."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from matinee.llm import corpus
from matinee.llm.queries import URL_RULES
from matinee.llm.url_filter import (
    ALLOW,
    BLOCK,
    END,
    START,
    UrlRule,
    calibrate_threshold,
    classify_urls,
    score_urls,
)
from tests.compare import rows
from tests.llm.texts import generate_words

PAGES_SCHEMA = "page_id long, url string"


def test_parses_host_and_path_and_applies_longest_matching_rule(documents):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://a.net", "a.net", "", None),
        ("http://a.net?u=http://b.org/fr/", "a.net", "", None),
        ("http://a.net:80/", "a.net:80", "/", None),
        (
            "https://É.example.com/de/\n1#z",
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
        ),
        (
            "https://a.org/fr/" + "long" * 50_000,
            "a.org",
            "/fr/" + "long" * 50_000,
            "org/fr/",
        ),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages = [(page_id, url) for page_id, (url, *_) in enumerate(cases)]
    classified_rows = classify_urls(
        documents([*pages, pages[0], (None, None)], PAGES_SCHEMA), URL_RULES
    ).collect()
    expected = [(page_id, *fields) for page_id, (_, *fields) in enumerate(cases)]
    assert Counter(row[:4] for row in classified_rows) == Counter(
        [*expected, expected[0], (None, "", "", None)]
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict == verdicts.get(row.rule, row.model_verdict)
        for row in classified_rows
    )


def test_scores_match_reference_witten_bell_models(frame, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(10)
    urls = {
        "".join(rng.choices("ab/é🙂", k=rng.randrange(9))): rng.choice(
            [ALLOW, BLOCK, None]
        )
        for _ in range(80)
    }
    scored_rows = score_urls(
        frame(list(urls.items()), "url string, label string"), order=2
    ).collect()

    def extract_ngrams(url: str) -> list[tuple[str, str]]:
        padded = START * 2 + url + END
        return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]

    ngram_counts = defaultdict(Counter)
    for row in scored_rows:
        for context, character in extract_ngrams(row.url) * (not row.held_out):
            for length in range(3):
                ngram_counts[row.label, context[2 - length :]][character] += 1

    def estimate_prob(label: str, context: str, character: str) -> float:
        backoff_prob = (
            estimate_prob(label, context[1:], character) if context else 1 / 256
        )
        counts = ngram_counts[label, context]
        return (
            (counts[character] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    assert len(scored_rows) == len(urls)
    for row in scored_rows:
        log_ratios = [
            log(estimate_prob(ALLOW, *ngram) / estimate_prob(BLOCK, *ngram))
            for ngram in extract_ngrams(row.url)
        ]
        assert row.score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-8)


def test_model_generalizes_to_urls_without_a_matching_rule(documents):
    rng, words = random.Random(11), generate_words()
    topics = {
        ALLOW: ["science", "library", "history"],
        BLOCK: ["casino", "jackpot", "pills"],
    }

    def make_url(label: str, tld: str) -> str:
        return f"http://{rng.choice(topics[label])}-{rng.choice(words)}.{tld}/{rng.choice(topics[label])}"

    rule_matched_urls = [make_url(ALLOW, "good") for _ in range(300)] + [
        make_url(BLOCK, "bad") for _ in range(100)
    ]
    true_labels = [ALLOW, BLOCK] * 50
    pages_df = documents(
        list(
            enumerate(
                [make_url(label, "test") for label in true_labels] + rule_matched_urls
            )
        ),
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "good", "/"), UrlRule(BLOCK, "bad", "/")]
    )
    assert (
        sum(
            verdict == label
            for (_, verdict), label in zip(
                rows(classified_df, "page_id", "verdict"), true_labels
            )
        )
        >= 95
    )


def test_threshold_separates_held_out_classes(frame):
    scored_rows = [
        (1.0, BLOCK, True),
        (2.0, BLOCK, True),
        (4.0, ALLOW, True),
        (-9.0, ALLOW, False),
    ]
    assert calibrate_threshold(
        frame(scored_rows, "score double, label string, held_out boolean")
    ) == pytest.approx(3, 0.01)


def test_model_defaults_to_allow_when_a_class_is_missing(documents):
    classified_df = classify_urls(
        documents([(1, "http://a.net/"), (2, "http://a.nett/")], PAGES_SCHEMA),
        URL_RULES,
    )
    assert rows(classified_df, "page_id", "verdict", "score") == [
        (1, BLOCK, 0),
        (2, ALLOW, 0),
    ]
    assert classify_urls(documents([], PAGES_SCHEMA), []).isEmpty()
