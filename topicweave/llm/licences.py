"""Finding licence wordings by the Dice coefficient of word bigrams, with built-in functions only.

A notice is a small part of most documents, so the whole text and each of its paragraphs, lines and
sentences are compared with the templates whose size allows a match. The scan is one projection,
without a shuffle.
"""

import itertools
import json
from collections.abc import Sequence

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    col,
    concat,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from topicweave.llm.frames import sanitised_text
from topicweave.llm.licence_templates import LicenceTemplate

# The templates become part of the plan, so their size is limited.
MAX_TEMPLATE_BIGRAMS = 200_000

_WORD = r"[\p{L}\p{N}]+"
_NOT_IN_WORD = r"[^\p{L}\p{N}]"
_PARAGRAPH_END = r"\n\s*\n"
_LINE_END = "\n"
_SENTENCE_END = r"\n|[.!?]\s"


def scan_licences(
    docs: DataFrame, templates: Sequence[LicenceTemplate], *, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `licence`, `dice` and `licences` for every row of `docs`.

    Texts are normalised to runs of letters and digits in lower case. A passage states the licence
    of its most similar template, if their coefficient is at least `percent` hundredths. `licences`
    lists all that a document states, and `licence` and `dice` are those of its best passage. Ties
    go to the identifier that sorts first.

    Documents that state none, such as null and empty texts, get nulls and an empty list. Repeated
    rows and null ids are scanned like any other row. Templates of under two words are ignored, as
    are other columns. The table and the list of templates may be empty.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    wordings = [
        {"licence": licence, "bigrams": bigrams}
        for licence, text in templates
        if (bigrams := _template_bigrams(text))
    ]
    if sum(len(wording["bigrams"]) for wording in wordings) > MAX_TEMPLATE_BIGRAMS:
        raise ValueError(
            f"templates may hold {MAX_TEMPLATE_BIGRAMS} bigrams; scan in several runs"
        )
    telltale = _build_prefilter_pattern(
        [wording["bigrams"] for wording in wordings], percent
    )
    listed = from_json(
        lit(json.dumps(wordings)),
        "ARRAY<STRUCT<licence STRING, bigrams ARRAY<STRING>>>",
    )

    def is_enough(shared: Column, first: Column, second: Column) -> Column:
        return 200 * shared.cast("long") >= percent * (first.cast("long") + second)

    def best_match(bigrams: Column) -> Column:
        size = F.size(bigrams)

        def fits_in_size(wording: Column) -> Column:
            other = F.size(wording["bigrams"])
            return is_enough(least(size, other), size, other)

        def compare(wording: Column) -> Column:
            other = F.size(wording["bigrams"])
            shared = F.size(array_intersect(bigrams, wording["bigrams"]))
            rank = (-2 * shared / (size + other)).alias("rank")
            match = struct(rank, wording["licence"].alias("licence"))
            return when(is_enough(shared, size, other), match)

        return array_min(transform(F.filter(listed, fits_in_size), compare))

    ends = (_PARAGRAPH_END, _LINE_END, _SENTENCE_END)
    passages = array_distinct(
        concat(array("text"), *(split("text", end) for end in ends))
    )
    promising = F.filter(passages, lambda passage: passage.rlike(telltale))
    words = transform(
        promising, lambda passage: regexp_extract_all(passage, lit(_WORD), 0)
    )
    found = array_compact(transform(transform(words, _bigrams), best_match))
    matches = when(col("text").rlike(telltale), found).otherwise(array())
    best = array_min("matches")
    return (
        docs.select("doc_id", lower(sanitised_text()).alias("text"))
        .select("doc_id", matches.alias("matches"))
        .select(
            "doc_id",
            best["licence"].alias("licence"),
            (-best["rank"]).alias("dice"),
            sort_array(array_distinct("matches.licence")).alias("licences"),
        )
    )


def _build_prefilter_pattern(templates: Sequence[Sequence[str]], percent: int) -> str:
    """Return a regular expression that occurs in every passage that can match a template.

    Even a passage with nothing else in it may lack only so many of a template's bigrams. It thus
    has one out of any larger choice of them, and the longest ones are the least likely by chance.
    """
    telltales = set()
    for bigrams in templates:
        dispensable = len(bigrams) * (200 - 2 * percent) // (200 - percent)
        telltales.update(sorted(bigrams, key=len, reverse=True)[: dispensable + 1])
    branches = [
        f"{initial}(?:{'|'.join(bigram[1:] for bigram in alike)})"
        for initial, alike in itertools.groupby(
            sorted(telltales), lambda bigram: bigram[0]
        )
    ]
    return f"(?<![a-z])(?:{'|'.join(branches) or '(?!)'})".replace(
        " ", f"{_NOT_IN_WORD}++"
    )


def _bigrams(words: Column) -> Column:
    following = F.slice(words, 2, F.size(words))
    return array_distinct(
        transform(following, lambda word, n: concat(get(words, n), lit(" "), word))
    )


def _template_bigrams(text: str | None) -> list[str]:
    words = regex.findall(_WORD, (text or "").lower())
    return sorted({f"{first} {second}" for first, second in zip(words, words[1:])})
