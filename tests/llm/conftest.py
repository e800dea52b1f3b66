"""Shared data directory and config fixtures for the corpus operator tests."""

import random

import pytest

from tests.llm.corpus import (
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    write_corpus,
)
from topicweave.llm.frames import BROADCAST_ROWS_SETTING

# Synthetic URLs, many of them malformed.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://ORG./",
        "x://.org/",
    ),
    *(
        "http://A.Example.ORG/es/1",
        "http://example.org/ES/",
        "http://badexample.org/es/",
    ),
    *(
        "http://example.org/en/1",
        "http://example.org/en/19?a#b",
        "http://example.org/en/2",
    ),
    *(
        "http://example.org?/es/",
        "http://example.org#/es/",
        "http://example.org:80/es/",
    ),
    *(
        "http://a.com/de/?u=http://b.org/",
        "http://me@É.com/fr/\n",
        "?u=http://a.com/de/x",
    ),
]


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    rng = random.Random(0)
    item = generate_text(rng, 30)
    base = generate_text(rng, 120)
    texts = [
        *generate_edge_case_texts(),
        base,
        base,
        *(apply_random_edits(rng, base, n) for n in range(8)),
        f"{base} {item}",
    ]
    html_bodies = [
        None,
        "",
        "é" * 499 + "x",
        "é" * 500,
        "x" * 1000,
        "a\r\n\r\nWARC/1.1\r\n" * 90_000,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (n - 5, text, None, [None, "a", "B"][n % 3]) for n, text in enumerate(texts)
        ],
        labels=[
            (n, [None, 0, 1, 1][n % 4], [0, 1, None][n % 3]) for n in range(-5, 40)
        ],
        benchmark=[(0, item), (1, None), (None, ""), (2, item)],
        pages=[
            (n, url, html_bodies[n % len(html_bodies)])
            for n, url in enumerate(EDGE_CASE_URLS)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    """Run a test with broadcast joins enabled, then with them disabled to force shuffle joins."""
    if request.param == "shuffled":
        configure(
            {BROADCAST_ROWS_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
