"""Licence detection with a positional index of rare words, using only DataFrame functions.

Each template's highest-IDF words are its anchors, and the index maps an anchor to its positions in the
templates. Each anchor found in a text therefore votes for a candidate start position of a template.
Key phrases and the remaining words are verified only where at least two anchors agree on the start.
The index is embedded in the query plan as a literal, so the scan needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tachbook.functions.evaluation import with_pushdown_barrier
from tachbook.llm.columns import (
    ascii_lower,
    nested_literal,
    bind_once,
    sanitize_text,
    integer_divide,
    expand_struct,
)
from tachbook.llm.license_templates import TEMPLATES, LicenseTemplate

# ASCII letters and digits, plus all non-ASCII characters. Java matches named classes much faster than ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_WORDS_PER_ANCHOR = 3
_TEMPLATE_ENTRIES_TYPE = (
    "array<struct<label: string, length: int, slack: int, key_phrases: array<string>, "
    "weights: array<struct<word: string, idf: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    text: str = "text",
    idf: Mapping[str, float] | None = None,
    min_score: float = 0.7,
    slack: int = 8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` (all template matches), replacing any existing columns of those names.

    Each match has the ``template`` index, its ``label``, the zero-based word offset ``start`` and a
    ``score``: the IDF-weighted fraction of the template's words that are present. Names score 1. Notices
    score at least ``min_score``, and their words may fall up to ``slack`` words outside the expected span.
    A notice with inserted words may match at several nearby offsets. Matching ignores ASCII case, punctuation
    and line breaks. By default, ``idf`` is computed in a separate pass over all of ``docs``.

    Null and empty texts have no words and no matches. Long texts are not truncated. Every row, including
    duplicates, gets a result regardless of its other columns. An empty input returns no rows.
    """
    if (
        any(len(_tokenize(template.text)) < 2 for template in templates)
        or not templates
    ):
        raise ValueError("There must be templates, and each needs at least two words")
    if idf is None:
        idf = inverse_document_frequencies(docs, templates, text)
    entries = nested_literal(
        [_build_template_entry(template, idf, slack) for template in templates],
        _TEMPLATE_ENTRIES_TYPE,
    )

    def scan(words: Column) -> Column:
        candidates = _find_candidate_starts(
            words, _build_postings(templates, idf), len(templates)
        )
        scored = transform(
            candidates,
            lambda candidate: _verify_candidate(
                words, candidate, entries, len(templates)
            ),
        )
        matches = F.filter(scored, lambda candidate: candidate.score >= min_score)
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("licenses")
        )

    return expand_struct(docs, with_pushdown_barrier(bind_once(_words(text), scan)))


def inverse_document_frequencies(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text: str = "text",
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    terms = array_distinct(F.filter(_words(text), lambda word: word.isin(vocabulary)))
    # Append an empty-string sentinel to every document, so its count gives the number of documents.
    counts = dict(
        docs.select(explode(array_append(terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log(1 + (counts.get("", 0) + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def format_match_labels(matches: Column) -> Column:
    """Return the distinct labels of ``matches`` as a sorted, comma-separated string."""
    return array_join(array_sort(array_distinct(matches.label)), ",")


def _words(text: str) -> Column:
    return regexp_extract_all(ascii_lower(sanitize_text(text)), lit(_WORD_PATTERN), 0)


def _tokenize(text: str) -> list[str]:
    return regex.findall(_WORD_PATTERN, text.encode().lower().decode())


def _build_template_entry(
    template: LicenseTemplate, idf: Mapping[str, float], slack: int
) -> dict:
    words = _tokenize(template.text)
    return {
        "label": template.label,
        "length": len(words),
        "slack": slack if template.key_phrases else 0,
        "key_phrases": [
            f" {' '.join(_tokenize(phrase))} "
            for phrase in template.key_phrases or [template.text]
        ],
        "weights": [
            {"word": f" {word} ", "idf": idf[word]} for word in dict.fromkeys(words)
        ],
    }


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Build an inverted index from each anchor word to its (template, position) postings."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        rarest_first = sorted(
            enumerate(_tokenize(template.text)), key=lambda item: -idf[item[1]]
        )
        for position, word in rarest_first[
            : max(2, len(rarest_first) // _WORDS_PER_ANCHOR)
        ]:
            postings[word].append({"template": template_id, "position": position})
    return postings


def _find_candidate_starts(
    words: Column, postings: Mapping[str, list[dict]], n_templates: int
) -> Column:
    """Return candidates supported by at least two anchors, encoded as ``start * n_templates + template``."""
    index = nested_literal(
        postings, "map<string, array<struct<template: long, position: long>>>"
    )
    anchor_positions = array_compact(
        transform(words, lambda word, i: when(word.isin(*postings), i))
    )

    def lookup_candidates(i: Column) -> Column:
        return transform(
            index[words[i]],
            lambda posting: (i - posting.position) * n_templates + posting.template,
        )

    return bind_once(
        sort_array(flatten(transform(anchor_positions, lookup_candidates))),
        lambda starts: array_distinct(
            F.filter(starts, lambda start, i: start == get(starts, i + 1))
        ),
    )


def _verify_candidate(
    words: Column, candidate: Column, entries: Column, n_templates: int
) -> Column:
    """Return the scored match for a candidate. The score is null if a key phrase is missing."""
    template_id = pmod(candidate, lit(n_templates)).cast("int")
    start = integer_divide(candidate - template_id, n_templates).cast("int")
    entry = entries[template_id]
    span = sequence(start - entry.slack, start + entry.length + entry.slack - 1)
    passage = concat(
        lit(" "), array_join(transform(span, lambda i: get(words, i)), " "), lit(" ")
    )

    def sum_idf(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term.idf)

    def score_passage(text: Column) -> Column:
        matched_terms = F.filter(entry.weights, lambda term: text.contains(term.word))
        has_key_phrases = forall(
            entry.key_phrases, lambda phrase: text.contains(phrase)
        )
        return when(has_key_phrases, sum_idf(matched_terms) / sum_idf(entry.weights))

    return struct(
        template_id.alias("template"),
        entry.label.alias("label"),
        greatest(start, lit(0)).cast("long").alias("start"),
        bind_once(passage, score_passage).alias("score"),
    )
