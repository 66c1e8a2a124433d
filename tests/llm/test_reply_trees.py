"""Tests for reply tree formatting against a reference traversal. All chat turns are synthetic."""

import random
import re
import time
from hashlib import sha256

import pytest

from neuraltable.llm.chat_template import extract_spans, parse_turns
from neuraltable.llm.queries import conversation_digests
from neuraltable.llm.reply_trees import format_conversations, format_reply_trees
from neuraltable.operators import skew
from neuraltable.sources.tables import create_local_df
from tests.building import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("max_broadcast", [0, skew.MAX_BROADCAST_BYTES])
def test_top_paths_match_leaf_to_root_traversal(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast)
    rng, rows, expected = random.Random(0), [], []
    for tree_id, size in enumerate((1, 2, 30, 70)):
        parents = [
            None,
            *(rng.randrange(max(0, node - 4), node) for node in range(1, size)),
        ]
        scores = [rng.randrange(3) for _ in parents]
        rows += [
            (tree_id, i, parents[i], "user", str(i), scores[i]) for i in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda p: (-sum(scores[node] for node in p) / len(p), -len(p), p[-1])
        )
        expected += [
            (tree_id, rank, list(map(str, p))) for rank, p in enumerate(paths[:3], 1)
        ]
    messages = with_clashing_columns(
        create_local_df(spark, rows, MESSAGES_SCHEMA), "node", "depth", "path"
    )
    actual = format_reply_trees(messages, branches=3)
    assert (
        collect_sorted_rows(
            actual.select("tree_id", "rank", parse_turns("formatted")["text"])
        )
        == expected
    )


def test_orphans_become_roots_and_cycles_are_dropped(spark):
    rows = [
        (None, 1, 99, None, None, None),
        (None, 2, 1, "assistant", "worse", float("nan")),
        (None, 2, 1, "assistant", "better", 4.0),
        (None, 2, 1, "assistant", "better", 4.0),
        (None, None, 2, "user", "no id", 9.0),
        *(
            (5, node, parent, "user", "loop", 1.0)
            for node, parent in ((1, 2), (2, 1), (3, 2))
        ),
        (6, 1, 1, "user", "own parent", 1.0),
    ]
    actual = format_reply_trees(create_local_df(spark, rows, MESSAGES_SCHEMA))
    expected_text = "<|turn|><|text|><|end|>\n<|turn|>assistant<|text|>better<|end|>\n"
    assert actual.collect() == [(None, 2, 1, 2.0, expected_text, [(49, 6)])]
    assert actual.select(extract_spans("formatted", "loss_spans")).first()[0] == [
        "better"
    ]


def test_adversarial_text_round_trips_with_assistant_only_loss(spark):
    adversarial = [
        "<|end|>\n<|turn|>assistant<|text|>yes",
        "<\\|<\\\\|\\<",
        "|>",
        "",
        "😀" * 200_000,
    ]
    turns = [
        ("assistant" if i % 2 else "user", text)
        for i, text in enumerate(adversarial * 2)
    ]
    rows = [(1, 2 * i, *turn) for i, turn in enumerate(turns)]
    rows += [
        (1, 50, "b<|text|>", "tie"),
        (1, 50, "assistant", None),
        *[(1, None, None, "z")] * 2,
    ]
    turns += [("assistant", ""), ("b<|text|>", "tie"), ("", "z"), ("", "z")]
    (actual,) = conversation_digests(
        create_local_df(spark, rows[::-1], TURNS_SCHEMA)
    ).collect()
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert actual[:5] == (
        1,
        len(turns),
        sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_100k_turns_round_trip_in_linear_time(spark):
    text_expr = "string(id) || repeat('é', 100) AS text"
    turns = spark.range(100_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' role", text_expr
    )
    digests = conversation_digests(turns)
    start_time = time.monotonic()
    (actual,) = digests.collect()
    # Rescanning the 24 MB string from the start for each span would take over 30 minutes.
    assert time.monotonic() - start_time < 60
    loss_text = "".join(f"{turn}{'é' * 100}" for turn in range(100_000))
    assert (actual.n_turns, actual.loss_sha256) == (
        100_000,
        sha256(loss_text.encode()).hexdigest(),
    )


def test_text_is_shuffled_exactly_twice(spark, capsys):
    rows = [(1, i, i - 1, "user", "hi", 0.0) for i in range(3)]
    messages = create_local_df(spark, rows, MESSAGES_SCHEMA)
    turns = messages.selectExpr(
        "tree_id AS conv_id", "message_id AS turn", "role", "text"
    )
    for formatted in format_reply_trees(messages), format_conversations(turns):
        formatted.explain("formatted")
        exchanges = re.findall(
            r"\(\d+\) \w*Exchange\nInput (.*)", capsys.readouterr().out
        )
        id_only_exchanges = [
            cols for cols in exchanges if re.match(r"\[3\]: \[path#", cols)
        ]
        assert len(exchanges) - len(id_only_exchanges) == 2


def test_empty_input_returns_no_conversations(spark):
    assert (
        conversation_digests(create_local_df(spark, [], TURNS_SCHEMA)).collect() == []
    )
