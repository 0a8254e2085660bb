"""Text quality rules, evaluated into a metrics table with a failure bitmask.

Texts are scanned once to compute metrics and evaluate every rule. Policies and ablations then use
only the stored metrics, so trying another policy never rescans the texts. Everything is a built-in
Spark expression, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import Corpus
from tillroll.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# Failure condition for each rule. A rule's position is its bit index, so only append new rules;
# any other change to the order invalidates stored bitmasks.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "many_exclamations": "100 * n_exclamations > 20 * n_words",
    "echoed_words": "100 * n_echoed_words > 30 * n_words",
    "unfinished_lines": "100 * n_unfinished_lines > 70 * n_lines",
}


def get_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A filtering policy that keeps texts failing no `fatal` rule and at most `tolerated` of the `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column indicating whether a text with these failures passes the policy."""
        minor_failures = F.bit_count(failure_bits.bitwiseAND(get_rule_mask(self.minor)))
        return (failure_bits.bitwiseAND(get_rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "mostly_capitals",
        "many_exclamations",
        "echoed_words",
    ),
    minor=("repeated_lines", "odd_word_length", "few_letters", "unfinished_lines"),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def evaluate_quality_rules(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, quality metrics over its full `text`, and `failure_bits`.

    A null or empty text gets 0 for every metric and fails `too_short`. Duplicate rows and rows with a
    null id each produce their own output row. Other columns are ignored. Materialize the result before
    filtering it, or Spark will recompute the metrics inside the filter.

    | Metric | Counts |
    | --- | --- |
    | `n_words`, `word_chars` | Words, and the code points in them |
    | `n_symbols`, `n_letters`, `n_capitals`, `n_exclamations` | Characters of that class |
    | `n_lines`, `n_dup_lines` | Non-blank lines; those that duplicate an earlier line |
    | `n_unfinished_lines` | Non-blank lines without terminal punctuation |
    | `n_repeat_words` | Words covered by an 8-gram that occurs more than once in the text |
    | `n_echoed_words` | Words equal to the previous word |
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    rare_chars = F.col("rare_characters")
    tokenized = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Strip lowercase ASCII letters and spaces once so the character counts scan a much shorter string.
            "rare_characters": F.regexp_replace(text, r"[a-z\x20]+", ""),
        }
    )
    metric_exprs = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count(rare_chars, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(words),
        "n_lines": F.size(lines),
        "n_letters": F.col("word_chars")
        - F.regexp_count(rare_chars, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": F.regexp_count(rare_chars, F.lit(r"\p{Lu}")),
        "n_exclamations": F.regexp_count(rare_chars, F.lit("!")),
        "n_echoed_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_unfinished_lines": F.size(
            F.filter(lines, lambda line: ~_last_character(line).isin(*".!?\"'”…。"))
        ),
    }
    metrics = tokenized.withColumn(
        "word_chars", F.length(F.concat_ws("", words))
    ).select(
        "doc_id",
        *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()],
    )
    failures = [
        F.shiftleft(F.expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    ]
    return metrics.withColumn("failure_bits", sum(failures))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the `kept` flag, the `policy_version` and the names of the `failed_rules` to each row."""
    bits = F.col("failure_bits")
    return metrics.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": _decode_rule_names(bits),
        }
    )


def ablate(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. Empty input produces no rows.

    `failing_documents` counts the documents that fail the rule. `regained_documents` and `regained_words`
    count what would also be kept without it. `always_with` lists the other rules that every failing
    document also fails, which reveals redundant rules; `ever_with` lists those that at least one fails.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    bits = F.col("failure_bits")

    def ablate_rule(policy: QualityPolicy, rule: str) -> Column:
        other_bits = bits.bitwiseAND(~get_rule_mask([rule]))
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.when(other_bits != bits, other_bits).alias("other_failures"),
            (policy.keeps(other_bits) & ~policy.keeps(bits)).alias("regained"),
        )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    ablations = bitmask_counts.select(
        "*",
        F.inline(
            F.array(
                *[ablate_rule(policy, rule) for policy in policies for rule in RULES]
            )
        ),
    )
    return ablations.groupBy("policy_version", "rule").agg(
        sum_if("documents", F.col("other_failures").isNotNull()).alias(
            "failing_documents"
        ),
        sum_if("documents", F.col("regained")).alias("regained_documents"),
        sum_if("words", F.col("regained")).alias("regained_words"),
        _decode_rule_names(F.bit_and("other_failures")).alias("always_with"),
        _decode_rule_names(F.bit_or("other_failures")).alias("ever_with"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy and whether the current policy keeps it."""
    results = apply_policy(
        materialize(evaluate_quality_rules(Corpus(spark, data_dir).documents))
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents and words each quality rule removes by itself, under every policy."""
    return ablate(
        materialize(evaluate_quality_rules(Corpus(spark, data_dir).documents))
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check short-circuits the common case of no repeats. Otherwise, windows are sorted and compared exactly.
    """
    n_windows = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_windows)

    def get_window(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_repeat(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_repeat)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        word_counts = F.transform(
            repeat_starts,
            lambda start, i: F.least(F.get(repeat_starts, i + 1) - start, width),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    def combine_hashes(hashes: Column, width: int) -> Column:
        shifted = F.slice(hashes, width + 1, F.size(hashes))
        return F.zip_with(
            hashes,
            shifted,
            lambda left, right: left.bitwiseXOR(F.shiftleft(right, width)),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        hashes = _let(hashes, partial(combine_hashes, width=width))
    n_distinct_hashes = F.size(F.array_distinct(F.slice(hashes, 1, n_windows)))
    windows = F.transform(
        starts,
        lambda start: F.struct(get_window(start).alias("window"), start.alias("start")),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(n_distinct_hashes == n_windows, 0)
        .otherwise(
            _let(_let(F.sort_array(windows), find_repeat_starts), count_covered_words)
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _last_character(line: Column) -> Column:
    return F.substring(F.rtrim(line, F.lit(" \t\r\v\f")), -1, 1)


def _decode_rule_names(bits: Column) -> Column:
    return F.concat_ws(
        ",",
        *[F.when(bits.bitwiseAND(get_rule_mask([rule])) != 0, rule) for rule in RULES],
    )
