"""Tests for fuzzy matching of mistyped IDs, with insertions, substitutions and deletions across positions."""

import random
from string import ascii_uppercase

import pytest

from tachbook.operators.orphans import match_orphan_ids
from tests.support import assert_rows_equal


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "aircraft_id string")


@pytest.mark.parametrize(("length", "stride"), [(3, 1), (601, 1), (100_000, 50_000)])
def test_matches_only_within_edit_distance_one_for_any_id_length(spark, length, stride):
    known_id = "".join(random.Random(length).choices(ascii_uppercase, k=length))
    edits = [("7", 0), ("7", 1), ("", 1)]
    one_edit = {
        known_id[:i] + char + known_id[i + skip :]
        for i in range(0, length + 1, stride)
        for char, skip in edits
    }
    one_edit.discard(known_id)
    two_edits = [
        "77" + known_id[2:],
        "77" + known_id[1:],
        "7" + known_id[2:],
        "7" + known_id[1:-1] + "7",
    ]
    df = match_orphan_ids(
        ids(spark, [known_id]),
        ids(spark, [known_id, known_id.lower(), *one_edit, *two_edits]),
    )
    assert_rows_equal(
        df,
        [
            (known_id.lower(), known_id, 0, 1),
            *((orphan, known_id, 1, 1) for orphan in one_edit),
        ],
    )
