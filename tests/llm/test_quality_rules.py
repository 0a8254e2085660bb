"""Tests for quality rules against hand-computed metrics, reference SQL, labels and individually applied policies."""

from __future__ import annotations

import random
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, plan_of, records, collect_tuples
from tillroll.llm.corpus import Corpus
from tillroll.llm.quality_rules import (
    CURRENT_POLICY,
    RULES,
    ablate,
    apply_policy,
    document_quality,
    get_rule_mask,
    evaluate_quality_rules,
)
from tillroll.scratch import materialize
from tillroll.statements import load_statement

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def run_reference_quality_sql(parquet_path: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{parquet_path}'")
        return connection.sql(load_statement("document_quality")).fetchall()


def test_metrics_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    expected = {
        None: (0, 0, 0, 0, 0),
        "😀# <b>\tx\vy": (3, 8, 3, 0, 0),
        "a\n\n \n \na\na \na\r\na": (5, 5, 0, 2, 0),
        f"{eight_words} x {eight_words}": (17, 17, 0, 0, 16),
        f"y {eight_words} i z\n{eight_words}\ti": (20, 20, 0, 0, 18),
        f"{eight_words} {eight_words.upper()}": (16, 16, 0, 0, 0),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9: (9, 9, 0, 0, 9),
    }
    quality_df = evaluate_quality_rules(documents(spark, enumerate(expected)))
    assert collect_tuples(
        quality_df.orderBy("doc_id").select(BASE_METRIC_COLUMNS)
    ) == list(expected.values())


def test_edge_case_and_repetitive_texts_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "B!\n", "é.\n", "|\t", "\n", "7\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments[: 3 + n % 7], k=rng.randrange(120))))
        for n in range(150)
    ]
    documents(spark, rows + make_edge_case_rows(200)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        document_quality(spark, str(tmp_path)),
        run_reference_quality_sql(f"{tmp_path}/documents.parquet/*.parquet"),
    )


def test_random_text_metrics_match_python_reference(spark):
    def compute_reference_metrics(text: str) -> tuple:
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for offset in range(8)
        }
        n_symbols = sum(character in "#*$%&|<>" for character in text)
        return (
            len(words),
            len(b"".join(words).decode()),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "b ",
        "a\n",
        "😀#",
        "\u00a0",
        "<\t",
        "\r\n",
        "\v\f",
    ]
    texts = [
        "".join(rng.choices(fragments[: 3 + n % 7], k=rng.randrange(120)))
        for n in range(200)
    ]
    quality_df = evaluate_quality_rules(documents(spark, enumerate(texts)))
    assert collect_tuples(
        quality_df.orderBy("doc_id").select(BASE_METRIC_COLUMNS)
    ) == list(map(compute_reference_metrics, texts))


def test_corpus_output_matches_reference_sql_and_labels(spark, medium):
    actual_df = document_quality(spark, medium)
    assert_same_rows(
        actual_df, run_reference_quality_sql(f"{medium}/documents.parquet")
    )
    labeled_df = actual_df.where(~F.col("base_failed")).join(
        Corpus(spark, medium).labels, "doc_id"
    )
    assert (
        labeled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        >= 0.99
    )


def test_policy_allows_at_most_one_minor_failure(spark):
    line = generate_text(random.Random(2), 30)
    quality_df = materialize(
        evaluate_quality_rules(
            documents(spark, enumerate([f"{line}.", line, f"{line}\nmenu\nmenu\nmenu"]))
        )
    )
    assert collect_tuples(
        apply_policy(quality_df).orderBy("doc_id").select("kept", "failed_rules")
    ) == [
        (True, ""),
        (True, "unfinished_lines"),
        (False, "repeated_lines,unfinished_lines"),
    ]


@pytest.mark.parametrize("rule", ["too_short", "repeated_lines", "unfinished_lines"])
def test_ablation_matches_policy_without_rule(spark, rule):
    quality_df = spark.range(1 << len(RULES)).select(
        F.col("id").alias("failure_bits"), (F.col("id") % 7).alias("n_words")
    )
    remaining_rules = {
        severity: tuple(set(getattr(CURRENT_POLICY, severity)) - {rule})
        for severity in ("fatal", "minor")
    }
    before, after = (
        apply_policy(quality_df, policy)
        .where("kept")
        .agg(F.count("*"), F.sum("n_words"))
        .first()
        for policy in (CURRENT_POLICY, replace(CURRENT_POLICY, **remaining_rules))
    )
    (actual,) = records(
        ablate(quality_df, [CURRENT_POLICY]).where(F.col("rule") == rule)
    )
    assert (actual["regained_documents"], actual["regained_words"]) == (
        after[0] - before[0],
        after[1] - before[1],
    )


def test_ablation_reports_co_occurring_rule_failures(spark):
    failures = [
        ["many_symbols", "few_letters"],
        ["many_symbols", "few_letters", "too_short"],
        ["few_letters"],
    ]
    quality_df = spark.createDataFrame(
        [(get_rule_mask(rules), 1) for rules in failures],
        "failure_bits long, n_words long",
    )
    actual = {
        row["rule"]: (row["always_with"], row["ever_with"])
        for row in records(ablate(quality_df, [CURRENT_POLICY]))
    }
    assert actual["many_symbols"] == ("few_letters", "too_short,few_letters")
    assert actual["few_letters"] == ("", "too_short,many_symbols")


def test_rule_evaluation_plan_has_no_python_udf_or_shuffle(spark, small):
    plan = plan_of(evaluate_quality_rules(Corpus(spark, small).documents))
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and "struct<doc_id:bigint,text:string>" in plan
    )


def test_handles_empty_input(spark):
    assert ablate(evaluate_quality_rules(documents(spark, []))).isEmpty()
