"""Test BPE encoding and decoding against the tokenizers library, a naive merge loop and exact round trips."""

import json
import struct
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tachbook.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    stored,
    get_tokenizer_path,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 500),
    "It's<|endoftext|>we'LL  <|EndOfText|> 2024,\n\n  x <|startoftext|>",
    "ab" * 5000,
]
TEXT_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "the",
    "ing",
    "Σ",
    "́",
    "<|endoftext|>",
    "<|",
    "12",
    "!?",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.permutations([(0, 0), (0, 1), (1, 2), (3, 3), (4, 0), (2, 5)]),
)
def test_heap_merge_matches_naive_merge(symbols, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = range(3, 9)
    expected = list(symbols)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(expected))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [merged_ids[rank]]
    assert bpe.merge_symbols(symbols, ranks, merged_ids) == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    parts=st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=12)
)
def test_encode_and_decode_match_reference_tokenizer(both, parts):
    vocab, reference = both
    ids = reference.encode("".join(parts), add_special_tokens=False).ids
    encoded = vocab.encode(pa.array(["".join(parts)]))
    assert encoded.to_pylist() == [ids]
    assert vocab.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False)
    ]


def test_token_digests_match_reference_tokenizer(spark, tmp_path):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in with_doc_ids(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert (
        sorted(
            queries.token_digests(
                spark, stored(tmp_path, with_doc_ids(TEXTS))
            ).collect()
        )
        == expected
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = bpe.decode(
        bpe.encode(documents(spark, with_doc_ids(TEXTS)), path), path
    ).collect()
    assert all(row.decoded == (row.text or "") for row in rows) and len(rows) == len(
        TEXTS
    )


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = spark.createDataFrame(
        [([64, None, -1, 10**12, 65],), (None,), ([],)], "ids array<long>"
    )
    decoded = bpe.decode(
        ids_df.coalesce(1), get_tokenizer_path("byte_bpe_50k.json")
    ).collect()
    assert [row.decoded for row in decoded] == ["ab", "", ""]


def test_rejects_unsupported_tokenizer_options(tmp_path):
    spec = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.Vocabulary(str(tmp_path / "other.json"))
