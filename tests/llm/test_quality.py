"""Tests for quality metrics against a reference implementation, individual filter rules, and rule ordering."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from tachbook.llm import queries
from tachbook.llm.quality import (
    RULES,
    TextMetrics,
    make_abuse_rule,
    apply_rules,
    order_by_rejection_per_cost,
    learn_insults,
    order_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_rows_equal

CLEAN_TEXT = generate_text(0, 200)
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_words": f"{CLEAN_TEXT} {CLEAN_TEXT}".replace("\n", " "),
    "repeated_lines": CLEAN_TEXT + "\nMenu" * 20,
    "symbols": " | ".join(CLEAN_TEXT.split()),
    "word_length": " ".join(word * 8 for word in CLEAN_TEXT.split()),
    "capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(100, 200))),
    "abuse": f"Idiot! {CLEAN_TEXT} Pathetic, stupid.",
}


def reference_quality_metrics(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        repeated_word_count,
        len(words) < 50 or 100 * repeated_word_count > 50 * len(words),
    )


def test_metrics_match_reference_and_base_failures_are_rejected(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a", "é", "b#", "<\U0001f6e9>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 400, 4)]
    words = [f"word{i}x" for i in range(50)]
    boundary_texts = [
        " ".join([*words[:15], *words[20 : 50 - num_dropped], *words[:15]])
        for num_dropped in (0, 1)
    ]
    rows = with_doc_ids(
        [
            " ".join(words),
            *boundary_texts,
            *texts,
            *EDGE_CASE_TEXTS,
            *LOW_QUALITY_TEXTS.values(),
        ]
    )
    actual = sorted(queries.quality_verdicts(spark, stored(tmp_path, rows)).collect())
    assert_rows_equal(
        [row[:-1] for row in actual], [reference_quality_metrics(*row) for row in rows]
    )
    assert [row.kept for row in actual[:3]] == [True, True, False]
    assert not any(row.kept and row.base_failed for row in actual)


@pytest.mark.parametrize("name", RULES)
def test_each_rule_rejects_only_its_own_sample_and_accepts_clean_text(name):
    assert [
        rule
        for rule, rejects in RULES.items()
        if rejects(TextMetrics(LOW_QUALITY_TEXTS[name].encode()))
    ] == [name]
    for clean_text in (
        CLEAN_TEXT,
        generate_text(1, 50),
        generate_text(2, 20_000),
        generate_text(3, 200, ["жи", "ла", "то", "ну", "BB"]),
    ):
        assert not RULES[name](TextMetrics(clean_text.encode()))


def test_verdicts_match_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    outcomes_df = (
        labelled_df.filter("n_words >= 50 and toxic = 0")
        .select("quality", "kept")
        .distinct()
    )
    assert_rows_equal(outcomes_df, [(0, False), (1, True)])


def test_learned_insults_reject_held_out_toxic_texts_in_every_language(
    spark, data_root
):
    docs_df = queries.read_documents(spark, f"{data_root}/sf0.1")
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rules = {
        "abuse": make_abuse_rule(
            learn_insults(docs_df, labels_df.filter("doc_id % 4 > 0"))
        )
    }
    verdicts_df = apply_rules(
        docs_df.join(labels_df.filter("doc_id % 4 = 0 and quality = 1"), "doc_id"),
        rules,
    )
    pass_rates = {
        row[:2]: row[2]
        for row in verdicts_df.groupBy("lang", "toxic")
        .agg(avg(col("kept").cast("int")))
        .collect()
    }
    assert len(pass_rates) == 8
    assert all(
        rate <= 0.25 if toxic else rate == 1 for (_, toxic), rate in pass_rates.items()
    ), pass_rates


def test_learns_only_words_common_in_toxic_texts_and_rare_in_clean_texts(spark):
    # The insults are synthetic.
    toxic_texts = [
        f"Grumpf! twice thrice {'z' * 65} {'seldom' * (i < 3)} own{i}" for i in range(4)
    ]
    texts = [
        *toxic_texts,
        *["copied words"] * 9,
        None,
        "",
        "twice thrice",
        "thrice twice",
        "thrice",
        generate_text(0, 30_000),
    ]
    docs_df = documents(spark, [*with_doc_ids(texts), (None, "lost")]).withColumns(
        {"toxic": lit(1), "word": lit("mine")}
    )
    label_rows = [(i, int(i < 13)) for i in range(len(texts))] * 2 + [
        (None, 1),
        (0, None),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int").withColumn(
        "text", lit("mine")
    )
    assert learn_insults(docs_df, labels_df) == {b"grumpf", b"twice"}
    assert (
        learn_insults(docs_df, labels_df, labelled_rows=3)
        == learn_insults(docs_df.limit(0), labels_df)
        == set()
    )
    assert (
        learn_insults(docs_df, labels_df.filter("toxic = 1"))
        == learn_insults(docs_df, labels_df.limit(0))
        == set()
    )


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    costs = {"wide": 2, "inside": 1, "other": 4, "never": 0.5, "slow never": 9}
    rejected = {
        "wide": set(range(10)),
        "inside": {0, 1, 2, 3},
        "other": {10},
        "never": set(),
        "slow never": set(),
    }
    assert order_by_rejection_per_cost(costs, rejected) == [
        "wide",
        "other",
        "never",
        "inside",
        "slow never",
    ]


def test_cheap_selective_rule_short_circuits_expensive_rule(spark, tmp_path):
    call_log = tmp_path / "calls"

    def expensive_rule(metrics):
        with call_log.open("a") as file:
            file.write("x")
        return sum(range(50_000)) > 0 and metrics.n_words < 85

    rules = {
        "costly": expensive_rule,
        "lenient": lambda metrics: False,
        "strict": lambda metrics: metrics.n_words < 80,
    }
    docs_df = documents(
        spark, with_doc_ids([generate_text(size, size) for size in range(100)])
    )
    assert order_rules(docs_df, rules) == ["strict", "costly", "lenient"]
    verdicts_df = apply_rules(docs_df, rules)
    call_log.write_text("")
    assert Counter(row.rejected_by for row in verdicts_df.collect()) == {
        "strict": 80,
        "costly": 5,
        None: 15,
    }
    assert len(call_log.read_text()) == 20
    assert apply_rules(docs_df, rules, sample_rows=1).filter("kept").count() == 15
