"""Tests for quality metrics, rule-based filter policies and rule ablations."""

import re
from functools import reduce
from operator import and_, or_

import pytest

from plantcast.llm import jobs
from plantcast.llm import quality_rules as rules
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.samples import (
    find_repeated_word_positions,
    make_documents,
    make_distinct_words,
    sample_rows,
    words,
)


def reference_metrics(doc_id, text):
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "doc_id": doc_id,
        "n_words": len(words(text)),
        "word_chars": sum(map(len, words(text))),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_word_positions([text], 5)[0]),
    }


def test_quality_metrics_match_reference(docs, corpus):
    expected = [reference_metrics(*row) for row in corpus]
    assert_same_rows(rules.compute_quality_metrics(docs).select(*expected[0]), expected)


def test_each_rule_sets_its_own_bit(spark):
    # Synthetic low-quality texts, each written to fail one rule.
    texts_by_rule = {
        "too_short": None,
        "repeated_passages": f"{make_distinct_words('a', 10)} {make_distinct_words('b', 20)} {make_distinct_words('a', 10)}",
        "symbol_heavy": make_distinct_words("#", 20),
        "repeated_lines": "\nmenu\n".join(
            make_distinct_words(prefix, 5) for prefix in "abcdef"
        ),
        "odd_word_length": make_distinct_words("overlong" * 3, 20),
        "shouting": make_distinct_words("loud", 20).upper(),
        "stuttering": " ".join(
            f"{word} {word}" for word in words(make_distinct_words("w", 20))
        ),
        "few_letters": " ".join(map(str, range(100, 120))),
        "blocked_words": f"{make_distinct_words('w', 20)} Idiot!",
    }
    rows = list(
        enumerate(
            [*texts_by_rule.values(), f"{make_distinct_words('w', 20)} closer oxymoron"]
        )
    )
    verdicts = collect_rows(
        rules.apply_policy(
            rules.compute_quality_metrics(make_documents(spark, rows)),
            rules.STRICT_POLICY,
        ).orderBy("doc_id")
    )
    assert [row["failure_bits"] for row in verdicts] == [
        *(rules.RULE_BITS[name] for name in texts_by_rule),
        0,
    ]
    assert [row["failed_rules"] for row in verdicts] == [
        *([name] for name in rules.RULES),
        [],
    ]
    assert [row["kept"] for row in verdicts] == [False] * len(texts_by_rule) + [True]


def test_filter_matches_apply_policy_without_shuffle_or_python_udfs(docs):
    filtered_df = rules.filter_by_policy(docs)
    assert filtered_df.schema == docs.schema
    assert_same_rows(
        filtered_df.select("doc_id"),
        rules.apply_policy(rules.compute_quality_metrics(docs))
        .filter("kept")
        .select("doc_id"),
    )
    assert not re.search(
        "Exchange|Python", filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_ablation_report_matches_applying_policy_without_each_rule(spark):
    rows = [(i * i * 37 % 512 & i * 11, i) for i in range(300)]
    expected = []
    for policy in rules.POLICIES:
        for name in policy.rules:
            ablated_mask = policy.mask & ~rules.RULE_BITS[name]
            failing = [
                (bits & ablated_mask, n_words)
                for bits, n_words in rows
                if bits & rules.RULE_BITS[name]
            ]
            regained_word_counts = [
                n_words for other_bits, n_words in failing if not other_bits
            ]
            expected.append(
                {
                    "policy_version": policy.version,
                    "rule": name,
                    "docs_kept": sum(not bits & policy.mask for bits, _ in rows),
                    "docs_failing": len(failing),
                    "docs_regained": len(regained_word_counts),
                    "words_regained": sum(regained_word_counts),
                    "overlap_bits": reduce(
                        or_, (other_bits for other_bits, _ in failing), 0
                    ),
                    "implied_bits": (
                        reduce(and_, (other_bits for other_bits, _ in failing))
                        if failing
                        else 0
                    ),
                }
            )
    assert_same_rows(
        rules.rule_ablation_report(
            table(spark, rows, "failure_bits long, n_words long")
        ),
        expected,
    )


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    empty_df = make_documents(spark, [])
    assert (
        rules.filter_by_policy(empty_df).isEmpty()
        and rules.rule_ablation_report(
            rules.compute_quality_metrics(empty_df)
        ).isEmpty()
    )
    with pytest.raises(ValueError, match="unknown"):
        rules.QualityPolicy(9, ("too_long",))


def test_job_keeps_only_high_quality_documents_that_pass_base_rules(spark, sample_root):
    verdicts = {
        row["doc_id"]: row
        for row in collect_rows(
            jobs.quality_verdicts(spark, str(sample_root / "sf0.01"))
        )
    }
    for row in verdicts.values():
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
    for label in sample_rows(sample_root / "sf0.01", "labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])
