"""Test that each pipeline stage processes the previous stage's output. All injected texts and secrets are synthetic."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.llm.test_token_files import encode_reference_ids
from tests.support import assert_same_rows, records
from tillroll.llm.corpus import DOCUMENTS_SCHEMA


def test_pipeline_drops_bad_documents_redacts_secrets_and_packs_the_rest(
    spark, tmp_path
):
    rng = random.Random(1)
    vocabulary = words(rng, 200)
    benchmark_text, *clean_texts = [
        " ".join(rng.choices(vocabulary, k=150)) for _ in range(22)
    ]
    private_key = r"\n".join(
        "".join(rng.choices(string.ascii_letters, k=24)) for _ in range(3)
    )
    config_template = (
        r'"-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----", "pwd": "{}"'
    )
    expected = dict(enumerate(clean_texts[:18]))
    dirty_texts = {
        20: "1234 !!! 5678",
        21: clean_texts[0],
        22: f"{clean_texts[1]} {vocabulary[0]}",
        23: f"{clean_texts[18]} {benchmark_text[:150]}",
        24: f"{clean_texts[19]} password = hunter2222",
        26: f"{clean_texts[20]} {config_template.format(private_key, 'P@ss word')}",
    }
    rows = [
        (doc_id, text, "xx", "site", len(text))
        for doc_id, text in (expected | dirty_texts).items()
    ]
    documents(
        spark, [*rows, (25, generate_text(rng, 80), None, "site", 0)], DOCUMENTS_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    packed = defaultdict(bytes)
    for piece in records(corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")):
        packed[piece["doc_id"]] += piece["ids"]
    expected[24] = f"{clean_texts[19]} password = [SECRET]"
    expected[26] = f"{clean_texts[20]} {config_template.format('[SECRET]', '[SECRET]')}"
    assert packed == {
        doc_id: encode_reference_ids(text, "byte_bpe_50k.json", 0)
        for doc_id, text in expected.items()
    }


# Expected output of each stage when every edge-case row appears twice in the input.
EXPECTED_EDGE_CASE_ROWS = {
    "language_id": lambda rows: [
        row for row in rows * 2 if any(map(str.isalpha, row[1] or ""))
    ],
    "near_duplicates": lambda rows: rows[1:2] + rows[3:-1],
    "decontamination": lambda rows: rows * 2,
    "secret_scan": lambda rows: [
        (*row[:-1], None if row[1] is None else len(row[1])) for row in rows * 2
    ],
}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, small, name, texts):
    rows = [
        (i or None, text, None, [None, "s", ""][i % 3], None)
        for i, text in enumerate(texts)
    ]
    docs = documents(spark, rows * 2, DOCUMENTS_SCHEMA)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small)
    if name == "packing":
        token_counts = result.groupBy("doc_id").sum("length")
        assert_same_rows(
            token_counts,
            [
                (
                    row[0],
                    len(encode_reference_ids(row[1] or "", "byte_bpe_50k.json", 0))
                    // 2,
                )
                for row in rows
            ],
        )
    else:
        assert result.dtypes == docs.dtypes
        assert_same_rows(
            result,
            documents(spark, EXPECTED_EDGE_CASE_ROWS[name](rows), DOCUMENTS_SCHEMA),
        )
