"""Rule-based quality filtering with a per-document failure bitmask, using only built-in Spark functions.

Metrics are computed once per text, without a shuffle, and each failed rule sets one bit. A policy is a mask over those
bits, so evaluating another policy or a rule's impact only reads the stored metrics and never rescans the texts.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.llm.corpus import SPACE, WORD, let, null_to_empty, split_words

REPEAT_WINDOW = 5
# Common English insults. Callers pass their own list for other languages or for stricter screening.
DEFAULT_BLOCKED_WORDS = (
    "idiot",
    "imbecile",
    "moron",
    "stupid",
    "loser",
    "scum",
    "pathetic",
    "worthless",
    "disgusting",
)

# Each rule's failure predicate over the text metrics. Bit positions follow this order, so append new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbol_heavy": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: (m.n_dup_lines > 2)
    & (10 * m.n_dup_lines > 3 * m.n_lines),
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "shouting": lambda m: 2 * m.n_capitals > m.word_chars,
    "stuttering": lambda m: 3 * m.n_doubled_words > m.n_words,
    "few_letters": lambda m: 2 * m.n_letterless_words > m.n_words,
    "blocked_words": lambda m: m.n_blocked_words > 0,
}
RULE_BITS = {name: 1 << i for i, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """Bitmask of the rules this policy enforces."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def accepts(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true when none of the policy's rules failed."""
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
_JUNK_RULES = (
    "symbol_heavy",
    "repeated_lines",
    "odd_word_length",
    "shouting",
    "stuttering",
    "few_letters",
)
STANDARD_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, *_JUNK_RULES))
# A blocklist also rejects texts that only quote or discuss the blocked words, so it is opt-in.
STRICT_POLICY = QualityPolicy(3, (*STANDARD_POLICY.rules, "blocked_words"))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, blocked_words: Sequence[str] = DEFAULT_BLOCKED_WORDS
) -> DataFrame:
    """Return `doc_id`, the full-text quality metrics and `failure_bits` for each row of `docs`.

    A null or empty text has 0 for every metric and fails only `too_short`. Duplicate rows are preserved.
    """
    metrics = docs.select(
        "doc_id", _text_metrics(null_to_empty("text"), blocked_words).alias("measured")
    )
    return metrics.select(
        "doc_id", "measured.*", _failure_bits(F.col("measured")).alias("failure_bits")
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `policy_version`, the `kept` flag and `failed_rules` (limited to the policy's rules) to `metrics`."""
    bits = F.col("failure_bits")
    failed = F.array_compact(
        F.array(
            *(
                F.when(bits.bitwiseAND(RULE_BITS[name]) != 0, name)
                for name in policy.rules
            )
        )
    )
    result_columns = {
        "kept": policy.accepts(bits),
        "failed_rules": failed.cast("array<string>"),
    }
    return metrics.withColumns(
        {"policy_version": F.lit(policy.version), **result_columns}
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    blocked_words: Sequence[str] = DEFAULT_BLOCKED_WORDS,
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated during the scan, so no text is shuffled."""
    return docs.filter(
        policy.accepts(
            let(_text_metrics(null_to_empty("text"), blocked_words), _failure_bits)
        )
    )


def rule_ablation_report(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Report each rule's impact on the corpus, per policy. Empty input produces no rows.

    `docs_failing` counts the documents that fail the rule. `docs_regained` and `words_regained` cover those that fail
    no other rule in the policy, and so would pass without it. `overlap_bits` marks the other rules failed by any of
    the failing documents, and `implied_bits` those failed by all of them.
    """
    counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_specs = [
        (policy.version, name, policy.mask, RULE_BITS[name])
        for policy in policies
        for name in policy.rules
    ]
    rule_array = F.array(*(F.struct(*map(F.lit, spec)) for spec in rule_specs))
    per_rule = counts.select(
        "*", F.inline(rule_array).alias("policy_version", "rule", "mask", "bit")
    )

    policy_failures = F.col("failure_bits").bitwiseAND(F.col("mask"))
    rule_bit = F.col("bit")
    fails_rule = policy_failures.bitwiseAND(rule_bit) != 0
    other_failures = F.when(fails_rule, policy_failures.bitwiseXOR(rule_bit))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return per_rule.groupBy("policy_version", "rule").agg(
        sum_if("docs", policy_failures == 0).alias("docs_kept"),
        sum_if("docs", fails_rule).alias("docs_failing"),
        sum_if("docs", policy_failures == rule_bit).alias("docs_regained"),
        sum_if("words", policy_failures == rule_bit).alias("words_regained"),
        F.coalesce(F.bit_or(other_failures), F.lit(0)).alias("overlap_bits"),
        F.coalesce(F.bit_and(other_failures), F.lit(0)).alias("implied_bits"),
    )


def _failure_bits(measured: Column) -> Column:
    return sum(
        predicate(measured).cast("long") * RULE_BITS[name]
        for name, predicate in RULES.items()
    )


def _text_metrics(text: Column, blocked_words: Sequence[str]) -> Column:
    blocklist_pattern = (
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, blocked_words))})(?!\p{{L}})"
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW,
                let(_word_ngrams(words), _count_duplicate_ngram_words),
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_letterless_words": F.regexp_count(
                text, F.lit(rf"(?<![^{SPACE}])[^\p{{L}}{SPACE}]++(?![^{SPACE}])")
            ),
            "n_blocked_words": (
                F.regexp_count(text, F.lit(blocklist_pattern))
                if blocked_words
                else F.lit(0)
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )


def _count_duplicate_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.window == F.get(ngrams, i - 1).window) | (
                ngram.window == F.get(ngrams, i + 1).window
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
