"""Tests for reply tree path selection and chat formatting. All chat turns are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from plantcast.llm.chat_template import RESERVED, ChatTemplate
from plantcast.llm.reply_trees import MAX_TREE_ROWS, format_conversations, format_turns
from tests.helpers import LARGE_DATA_CONF, collect_rows, settings, table
from tests.llm.samples import sample_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def parse_formatted_turns(formatted_df):
    """Check the loss mask and return the (role, text) turns keyed by (conv_id, leaf_id)."""
    text_col = F.col("text")
    parsed_cols = TEMPLATE.turns(text_col).alias("turns"), TEMPLATE.trained_texts(
        text_col, F.col("loss_spans")
    ).alias("trained")
    paths = {}
    for row in collect_rows(
        formatted_df.select("conv_id", "leaf_id", "n_turns", *parsed_cols)
    ):
        turns = paths[row["conv_id"], row["leaf_id"]] = [
            (turn["role"], turn["text"]) for turn in row["turns"]
        ]
        assert row["n_turns"] == len(turns)
        assert row["trained"] == [text for role, text in turns if role == "assistant"]
    return paths


def test_escaping_removes_special_tokens_and_is_reversible(spark):
    special_tokens = [TEMPLATE.start, TEMPLATE.separator, TEMPLATE.end, *RESERVED]
    rng = Random(0)
    fragments = [
        *special_tokens,
        *(token[1:] for token in special_tokens),
        "<",
        "[",
        "\\",
        "\\",
        "$1",
        "é",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3000)
    ] + ["a < b \\ [c] <\\d>"]
    escaped_col = TEMPLATE.escape(F.col("text"))
    rows = (
        table(spark, list(zip(texts)), "text string")
        .select("text", escaped_col, TEMPLATE.unescape(escaped_col))
        .collect()
    )
    for text, escaped, unescaped in rows:
        assert unescaped == text and not any(
            token in escaped for token in special_tokens
        )
    assert rows[-1][1] == texts[-1]
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))


def test_formats_text_and_loss_mask_for_single_conversation(spark):
    turns_df = table(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "hi")], TURN_SCHEMA
    )
    (row,) = collect_rows(format_turns(turns_df))
    assert (
        row["text"]
        == "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>é<\\/s><|im_end|>"
    )
    assert [
        row["text"].encode()[span["start"] : span["end"]].decode()
        for span in row["loss_spans"]
    ] == ["é<\\/s>"]


@pytest.mark.parametrize(
    ("branches", "max_tree_rows"), [(2, MAX_TREE_ROWS), (None, 12)]
)
def test_best_paths_match_leaf_to_root_traversal(spark, branches, max_tree_rows):
    rng, messages, expected = Random(1), [], {}
    for conv_id in range(6):
        parents = {
            node: rng.randrange(max(node - 3, 0), node) if node else None
            for node in range(1 + 5 * conv_id)
        }
        scores = {node: float(rng.randrange(3)) for node in parents}
        turns = {
            node: (rng.choice(["user", "assistant"]), f"{conv_id}.{node}")
            for node in parents
        }
        messages += [
            (conv_id, node, parents[node], *turns[node], scores[node])
            for node in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, path[-1]): [turns[node] for node in path]
            for path in paths[:branches]
        }
    with settings(spark, LARGE_DATA_CONF):
        formatted_df = format_conversations(
            table(spark, messages, MESSAGE_SCHEMA), TEMPLATE, branches, max_tree_rows
        )
        assert parse_formatted_turns(formatted_df) == expected


@pytest.mark.parametrize("max_tree_rows", [MAX_TREE_ROWS, 1])
def test_handles_malformed_trees(spark, max_tree_rows):
    messages = [
        *[
            (1, 1, 2, "user", "cycle", 0.0),
            (1, 2, 1, "user", "cycle", 0.0),
            (1, 3, 2, "user", "below a cycle", 0.0),
        ],
        *[(2, 1, 1, "user", "own parent", 0.0), (2, None, None, "user", "no id", 0.0)],
        *[
            (3, 5, 99, None, None, None),
            (3, 6, 5, "assistant", "worse", 1.0),
            (3, 6, 5, "assistant", "better", 2.0),
        ],
        *[
            (3, 7, 5, "assistant", "unscored", float("nan")),
            (3, 6, 5, "assistant", "better", 2.0),
        ],
        *[
            (None, 1, None, "<|im_sep|>\n", "<", 0.0),
            (None, 2, 1, "assistant", "", 0.0),
        ],
    ]
    name_collision_df = table(spark, messages, MESSAGE_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("tree", "node", "above", "height")}
    )
    assert parse_formatted_turns(
        format_conversations(name_collision_df, max_tree_rows=max_tree_rows)
    ) == {
        (3, 6): [("", ""), ("assistant", "better")],
        (None, 2): [("<|im_sep|>\n", "<"), ("assistant", "")],
    }


def test_format_turns_preserves_every_row_without_python_udfs(spark, corpus_dir):
    rows = [tuple(row.values()) for row in sample_rows(corpus_dir, "conversations")]
    rows += [
        (-1, None, "user", "last"),
        (-1, 1, "user", "b"),
        (-1, 1, "user", "b"),
        (-1, 1, "user", None),
        (-1, 0, None, "a"),
    ]
    rows += [
        (-2, turn, "assistant", "😀" * (100_000 if turn == 7 else turn))
        for turn in range(33)
    ]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    formatted_df = format_turns(table(spark, rows, TURN_SCHEMA), max_tree_rows=7)
    assert {
        conv_id: turns
        for (conv_id, _), turns in parse_formatted_turns(formatted_df).items()
    } == expected
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_normal_sized_trees_shuffle_text_once(spark, corpus_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        formatted_df = format_turns(
            spark.read.parquet(f"{corpus_dir}/conversations.parquet")
        )
        assert (
            formatted_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
            == 1
        )


def test_empty_tables(spark):
    assert format_turns(table(spark, [], TURN_SCHEMA)).isEmpty()
    assert format_conversations(table(spark, [], MESSAGE_SCHEMA)).isEmpty()
