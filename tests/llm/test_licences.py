"""Tests for licence detection against a brute-force comparison of all passages and templates."""

import random
import re

import pytest
import regex

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    get_physical_plan,
    generate_text,
)
from topicweave.llm.licence_templates import LicenceTemplate, common_templates
from topicweave.llm.licences import scan_licences


def bigrams(text):
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return set(zip(words, words[1:]))


def brute_force_licence_scan(text, template_bigrams, threshold_percent):
    delimiters = (r"\n\s*\n", "\n", r"\n|[.!?]\s")
    passages = {
        text,
        *(
            part
            for delimiter in delimiters
            for part in re.split(delimiter, text, flags=re.ASCII)
        ),
    }
    best_matches = [
        min(
            (
                -2
                * len(passage_set & template_set)
                / (len(passage_set) + len(template_set)),
                name,
            )
            for name, template_set in template_bigrams
        )
        for passage_set in map(bigrams, passages)
    ]
    matches = [
        (neg_dice, name)
        for neg_dice, name in best_matches
        if -neg_dice >= threshold_percent / 100
    ]
    neg_dice, name = min(matches, default=(None, None))
    return name, neg_dice and -neg_dice, sorted({name for _, name in matches})


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_pruned_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    templates = common_templates()
    texts = generate_edge_case_texts()
    for template in templates * 2:
        words = apply_random_edits(rng, template.text, rng.randrange(3)).split()
        parts = [
            generate_text(rng, 20),
            rng.choice([" ", " ", "\n * "]).join(words[rng.randrange(2) :]),
        ]
        parts += [rng.choice(templates).text.upper()] * rng.randrange(2)
        texts.append(rng.choice(["\n", "\r\n \n", ". ", " "]).join(parts))

    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    result_rows = scan_licences(
        documents(spark, enumerate(texts)), templates, percent=percent
    ).collect()
    assert (
        len(result_rows) == len(texts)
        and sum(row.licence is not None for row in result_rows) > 50
    )
    for doc_id, *actual in result_rows:
        assert tuple(actual) == brute_force_licence_scan(
            texts[doc_id] or "", template_bigrams, percent
        )


def test_handles_ties_duplicate_rows_and_invalid_templates(spark):
    docs = documents(spark, [(None, "Free for all"), *[(1, "free, FOR all!")] * 2])
    invalid_templates = [LicenceTemplate("C", "free"), LicenceTemplate("D", None)]
    tied_templates = [
        LicenceTemplate("B", "free for all"),
        LicenceTemplate("A", "free for all"),
    ]
    result_df = scan_licences(docs, tied_templates + invalid_templates)
    assert [row[1:] for row in result_df.collect()] == [("A", 1.0, ["A"])] * 3
    assert [row[1:] for row in scan_licences(docs, invalid_templates).collect()] == [
        (None, None, [])
    ] * 3


def test_scan_uses_no_shuffle_or_python_udfs(spark, small_dir):
    result_df = scan_licences(
        spark.read.parquet(f"{small_dir}/documents.parquet"), common_templates()
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
