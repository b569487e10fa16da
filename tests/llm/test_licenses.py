"""Test license name detection against a brute-force search, and fuzzy matching of license notices."""

import math
import random
import re

import pytest

from tachbook.llm import queries
from tachbook.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from tachbook.llm.licenses import inverse_document_frequencies, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_doc_ids,
    generate_text,
    stored,
)
from tests.support import assert_rows_equal, get_executed_plan

LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_license_matches(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (i, label)
        for label, phrase in LICENSE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_occurrences_of_common_license_names(spark, tmp_path):
    rng = random.Random(0)
    words = [
        "MIT",
        "mit",
        "License",
        "license",
        "licenses",
        "Apache",
        "general",
        "PUBLIC",
        "mİt",
        "émit",
        "2",
    ]
    separators = [" ", "\n", "-", "_", ", ", " "]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))
        for size in range(120)
    ]
    rows = with_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, "General Public License", "MIT License " * 20_000]
    )
    actual = queries.license_labels(spark, stored(tmp_path, rows)).collect()
    assert_rows_equal(
        [row[:6] for row in actual], [reference_license_matches(*row) for row in rows]
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in actual
    )


def test_matches_every_template_at_correct_offset(spark):
    texts = [
        f"three words before {template.text.upper()} {generate_text(0, 30)}"
        for template in TEMPLATES
    ]
    for row in scan_licenses(documents(spark, with_doc_ids(texts))).collect():
        assert (row.doc_id, TEMPLATES[row.doc_id].label, 3, 1.0) in row.licenses


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark, tmp_path):
    [notice] = [template.text for template in NOTICES if template.label == "mit"]
    texts = [
        notice.replace("any person", "any natural or legal person").replace(
            "associated", "its"
        ),
        " *\n * ".join(notice.split()),
        notice.replace("free of charge", "for a fee"),
        "Permission is hereby granted, free of charge, to park here without restriction.",
        "Licensed under CC BY-NC 4.0. All rights reserved. See the GNU Lesser General Public License.",
    ]
    actual = (
        queries.license_labels(spark, stored(tmp_path, with_doc_ids(texts)))
        .sort("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == [
        "mit",
        "mit",
        "",
        "",
        "all-rights-reserved,cc-by-nc,gpl,lgpl",
    ]
    assert 0.7 < actual[0].score < actual[1].score == 1 and actual[0].n_base == 0


def test_idf_counts_documents_and_scan_avoids_python_udfs_and_shuffles(spark, tmp_path):
    docs = queries.read_documents(
        spark, stored(tmp_path, with_doc_ids(["own own terms", "terms", None]))
    )
    templates = [LicenseTemplate("own", "Own terms apply")]
    expected = {"own": math.log(3), "terms": math.log(1 + 4 / 3), "apply": math.log(5)}
    assert inverse_document_frequencies(docs, templates) == pytest.approx(expected)
    plan = get_executed_plan(
        scan_licenses(docs, templates).filter("size(licenses) > 0 and n_words > 1")
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
