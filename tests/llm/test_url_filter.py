"""Test URL rules and the language-model log-likelihood ratio against pure-Python references. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pytest import approx

from farpoint.llm import queries
from farpoint.llm.url_filter import (
    ALPHABET_SIZE,
    UrlModel,
    count_contexts,
    fit_url_model,
    classify_urls,
)
from farpoint.sources.storage import checkpoint_dataframe
from tests.comparison import assert_same_rows
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.support import read_table_rows, get_physical_plan

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/no-scheme",
    "HTTP://WWW.Example.NET/en/x",
    "http://example.net/EN/",
    "http://example.net",
    "http://example.net?/en/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://planet/",
    "://net/",
    "see ftp://org/fr/?u=http://a.net/",
    "http://É.example.com/de/\n\U0001f600#frag",
    "http://a.org/fr" + "/x" * 10_000,
]


def reference_rule_match(url: str | None) -> tuple[str, str, str | None]:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule, (domain, _, prefix) in zip(
            RULES, (rule.partition("/") for rule in RULES)
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def reference_log_ratio(
    address: str, examples: list[tuple[str, bool]], max_context: int, min_count: int
) -> float:
    def extract_ngrams(text: str) -> list[tuple[list[str], str]]:
        padded = "S" * max_context + text + "E"
        ends = range(max_context, len(padded))
        return [
            ([padded[end - n : end] for n in range(max_context + 1)], padded[end])
            for end in ends
        ]

    ngram_counts = defaultdict(Counter)
    for text, accepted in examples:
        for contexts, symbol in extract_ngrams(text):
            for context in contexts:
                ngram_counts[accepted, context][symbol] += 1

    def estimate_probability(accepted: bool, contexts: list[str], symbol: str) -> float:
        estimate = 1 / ALPHABET_SIZE
        for context in contexts:
            counts = ngram_counts[accepted, context]
            if (
                counts
                and counts.total() + ngram_counts[not accepted, context].total()
                >= min_count
            ):
                estimate = (counts[symbol] + len(counts) * estimate) / (
                    counts.total() + len(counts)
                )
        return estimate

    return np.mean(
        [
            math.log(
                estimate_probability(True, *ngram) / estimate_probability(False, *ngram)
            )
            for ngram in extract_ngrams(address)
        ]
    )


def test_log_ratio_matches_reference_witten_bell_smoothing(table, no_broadcasts):
    examples = [
        ("news.test/a0", True),
        ("news.test/sport", True),
        ("bets.test/a0", False),
        ("best-bets.test", False),
    ]
    contexts_df = checkpoint_dataframe(
        count_contexts(table("address string, accepted boolean", examples), 3, 2)
    )
    urls = {
        "HTTPS://News.test/a7": "news.test/a0",
        "bets.test/é 9": "bets.test/XX0",
        "zz": "zz",
        None: "",
    }
    scored_df = UrlModel(contexts_df, 3).score(
        table("page_id int, url string", enumerate(urls))
    )
    expected = {
        url: reference_log_ratio(address, examples, 3, 2)
        for url, address in urls.items()
    }
    assert {row.url: row.log_ratio for row in scored_df.collect()} == approx(
        expected, abs=1e-5
    )


def test_model_classifies_unseen_hosts(table):
    rng = random.Random(0)
    words = {
        "allow": ["library", "science", "museum", "school"],
        "block": ["casino", "pills", "jackpot", "xxx"],
    }

    def make_pages(n_per_class: int):
        def make_url(verdict: str) -> str:
            return "https://{}-{}.test/{}/{}".format(
                *rng.choices(words[verdict], k=3), rng.randbytes(3).hex()
            )

        rows = [
            (page_id, make_url(verdict), verdict)
            for verdict in words
            for page_id in range(n_per_class)
        ]
        return table("page_id int, url string, truth string", rows)

    rows = classify_urls(
        make_pages(50), [], fit_url_model(make_pages(150), verdict="truth")
    ).collect()
    assert all(
        row.verdict == row.truth and abs(row.allow_probability - 0.5) > 0.4
        for row in rows
    )


def test_applies_rules_and_classifies_all_edge_case_urls(cluttered):
    pages = [*enumerate(EDGE_CASE_URLS), (3, EDGE_CASE_URLS[3]), (None, None)]
    stale_verdicts_df = cluttered(
        "page_id bigint, url string, verdict int", [(*page, 0) for page in pages]
    )
    rows = classify_urls(stale_verdicts_df, queries.URL_RULES).collect()
    actual = [(row.page_id, row.url, row.host, row.path, row.rule) for row in rows]
    assert_same_rows(
        actual, [(page_id, url, *reference_rule_match(url)) for page_id, url in pages]
    )
    assert all(
        (
            row.verdict == RULES[row.rule]
            if row.rule
            else row.verdict in ("allow", "block")
        )
        for row in rows
    )
    assert len({row.log_ratio for row in rows if not row.url}) == 1
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMN_NAMES)


def test_empty_input(table):
    assert (
        classify_urls(
            table("page_id bigint, url string", []), queries.URL_RULES
        ).collect()
        == []
    )


def test_query_uses_no_python_udfs_and_model_agrees_with_rules(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    rows = verdicts_df.collect()
    plan = get_physical_plan(verdicts_df)
    expected = [
        (page["page_id"], *reference_rule_match(page["url"]))
        for page in read_table_rows(corpus_dir, "pages")
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert not re.search("Python|Arrow|Pandas|html", plan)
    assert (
        np.mean(
            [
                (row.allow_probability >= 0.5) == (row.verdict == "allow")
                for row in rows
                if row.rule
            ]
        )
        > 0.9
    )
