"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import hashlib
import itertools
import random
from collections import Counter

from tests.compare import assert_same_rows, collect_row_counts
from tests.llm.corpus import with_conflicting_columns
from topicweave.llm.url_filter import apply_url_rules
from topicweave.sources.tables import records_to_dataframe


def run_url_filter(spark, pages, rules, **options):
    return apply_url_rules(
        with_conflicting_columns(
            records_to_dataframe(spark, pages, "page_id BIGINT, url STRING")
        ),
        records_to_dataframe(spark, rules, "host STRING, path STRING, verdict STRING"),
        **options,
    )


def test_rule_precedence_is_length_then_block_then_host_length(spark, either_join):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randrange(1, 5)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("a/é", k=rng.randrange(5)))]
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    pages = [
        (rng.choice([None, *range(9)]), *generate_host_and_path()) for _ in range(1500)
    ]
    expected = Counter()
    for page_id, host, path in pages:
        matching_rules = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected[page_id, host, path, rule, verdict] += 1
    urls = [
        (page_id, f"https://{host.upper()}{path}?q") for page_id, host, path in pages
    ]
    assert_same_rows(
        collect_row_counts(run_url_filter(spark, urls, rules, default="block")),
        expected,
    )


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_hash_prefix = {}
    for host in (f"h{number}.test" for number in itertools.count()):
        colliding_host = host_by_hash_prefix.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    result_df = run_url_filter(
        spark,
        [(1, f"x://{host}/"), (2, f"x://{colliding_host}/")],
        [(colliding_host, "/", "block")],
    )
    assert collect_row_counts(result_df.select("page_id", "verdict")) == {
        (1, "allow"): 1,
        (2, "block"): 1,
    }


def test_handles_edge_case_rules_and_very_long_urls(spark):
    pages = [(1, None), (2, "x://" + "a." * 50_000 + "test/" + "b" * 500_000)]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("test", "/", None)]
    host_only_rules = [("TEST", None, "block")]
    for rules, verdict in [
        ([], "allow"),
        (invalid_rules, "allow"),
        (host_only_rules, "block"),
    ]:
        result_df = run_url_filter(spark, pages, rules).select("page_id", "verdict")
        assert collect_row_counts(result_df) == {(1, "allow"): 1, (2, verdict): 1}
