"""Detect and mask credentials.

A conditional random field (CRF) assigns a BIO tag (beginning, inside or outside a secret) to every token.
It is trained on a bounded sample of the corpus, in which regex patterns label existing secrets and
synthetic ones are injected. Regex matches are always reported alongside the tagger's predictions.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    substring,
    transform,
    when,
)

from tachbook.llm.batches import apply_in_chunks
from tachbook.llm.columns import sample_values, seeded_hash, sanitize_text
from tachbook.llm.crf import BEGIN, INSIDE, OUTSIDE, Tagger, tags_to_spans
from tachbook.llm.secret_examples import Example, ExampleGenerator
from tachbook.llm.secret_features import FEATURE_COUNT, TokenBatch


class SecretPattern(NamedTuple):
    """A ``regex`` whose matches count only if the trailing ``group`` has at least ``shortest`` characters."""

    regex: str
    group: int
    shortest: int


class Span(NamedTuple):
    """A detected secret in code point offsets, end exclusive. Any assignment prefix precedes ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


# Values assigned to a credential-like name, cloud access key IDs, and long hexadecimal strings.
PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": SecretPattern(r"[0-9a-f]{24,}", 0, 24),
}
TAGGER_KIND = "crf"
MASK = "<SECRET>"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)
_CHUNK_BYTES = 512 * 1024


def find_secrets(
    docs: DataFrame, tagger: Tagger | None = None, *, text: str = "text"
) -> DataFrame:
    """Add or replace the ``secrets`` column with the spans detected in each text.

    A span's kind is the name of a pattern, or ``crf`` for the tagger, which is fitted on ``docs`` unless
    one is given. Spans of different kinds may overlap. They are ordered by start, then by kind in the
    order of ``PATTERNS``, with the tagger last. Null and empty texts have no spans. Each row is scanned
    independently and in full, regardless of other columns or duplicates. Empty input returns no rows.
    """
    tagger = tagger or fit_tagger(docs, text=text)
    spans = apply_in_chunks(
        lambda texts: pa.array(scan(texts, tagger), _SPANS_TYPE),
        sanitize_text(text),
        _SPANS_TYPE,
        _CHUNK_BYTES,
    )
    return docs.withColumn("secrets", spans)


def mask_secrets(
    docs: DataFrame,
    tagger: Tagger | None = None,
    *,
    text: str = "text",
    mask: str = MASK
) -> DataFrame:
    """Replace values that ``find_secrets`` detects in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows and other columns are preserved, and null text stays null.
    """
    tagger = tagger or fit_tagger(docs, text=text)

    def mask_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), scan(texts, tagger))
        return pa.array(
            [_mask_spans(doc_text, spans, mask) for doc_text, spans in pairs],
            pa.string(),
        )

    masked = apply_in_chunks(mask_batch, sanitize_text(text), pa.string(), _CHUNK_BYTES)
    return docs.withColumn(text, when(col(text).isNotNull(), masked))


def fit_tagger(
    docs: DataFrame,
    *,
    text: str = "text",
    num_examples: int = 3000,
    passage_chars: int = 250,
    seed: int = 0
) -> Tagger:
    """Fit the tagger on ``num_examples`` examples, each built from ``passage_chars`` characters of a sampled document.

    Passages are reused if the corpus is small. Training is deterministic for the same texts and seed.
    """
    text_col = sanitize_text(text)
    start = (
        seeded_hash(seed, text) % greatest(length(text_col) - passage_chars, lit(1)) + 1
    )
    excerpts = docs.select(
        substring(text_col, start.cast("int"), passage_chars).alias("passage")
    )
    passages = sorted(
        row.passage
        for row in sample_values(excerpts, "passage", num_examples, seed).collect()
    ) or [""]
    generator = ExampleGenerator(seed)
    tokens, tags = _label_examples(
        [
            generator.example(passages[index % len(passages)])
            for index in range(num_examples)
        ]
    )
    return Tagger.fit(tokens.features(), tags, FEATURE_COUNT, seed=seed)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def scan(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    """Return the spans detected in each text by the regex patterns and the tagger."""
    spans_by_text = _find_pattern_spans(texts)
    tokens = TokenBatch(texts)
    first_tokens, last_tokens = tags_to_spans(
        tagger.decode(tagger.emissions(tokens.features()), tokens.is_first),
        tokens.is_first,
    )
    text_indices, ends = tokens.owners[first_tokens], tokens.ends[last_tokens]
    # Include up to two Base64 padding characters, which are not part of any token.
    for _ in range(2):
        ends += tokens.data[ends] == ord("=")
    continuation_offsets = np.flatnonzero(tokens.data & 0xC0 == 0x80)
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (
            tokens.text_starts[text_indices],
            tokens.starts[first_tokens],
            ends,
        )
    )
    for text_index, start, end in zip(
        text_indices.tolist(),
        (starts - text_starts).tolist(),
        (ends - text_starts).tolist(),
    ):
        spans_by_text[text_index].append(Span(TAGGER_KIND, start, end, start))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        # Prefilter with Arrow, which rules out non-matching texts much faster than Python.
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.regex)
        ).to_pylist():
            matches = re.finditer(pattern.regex, texts[text_index].as_py(), re.ASCII)
            spans = (
                Span(kind, *match.span(), match.start(pattern.group))
                for match in matches
            )
            spans_by_text[text_index] += [
                span
                for span in spans
                if span.end - span.value_start >= pattern.shortest
            ]
    return spans_by_text


def _label_examples(examples: list[Example]) -> tuple[TokenBatch, np.ndarray]:
    """Tokenize the examples and assign BIO tags. Synthetic secrets take precedence over pattern matches."""
    texts = ["".join(segment for segment, _ in example) for example in examples]
    tokens = TokenBatch(pa.array(texts))
    tags = np.full(len(tokens.starts), OUTSIDE)

    def tag_span(start: int, end: int) -> None:
        span_tags = tags[
            np.searchsorted(tokens.ends, start, "right") : np.searchsorted(
                tokens.starts, end
            )
        ]
        span_tags[:1], span_tags[1:] = BEGIN, INSIDE

    for offset, text, example, spans in zip(
        tokens.text_starts, texts, examples, _find_pattern_spans(pa.array(texts))
    ):
        for span in spans:
            tag_span(
                offset + len(text[: span.value_start].encode()),
                offset + len(text[: span.end].encode()),
            )
        for segment, is_secret in example:
            start, offset = offset, offset + len(segment.encode())
            if is_secret:
                tag_span(start, offset)
    return tokens, tags


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
