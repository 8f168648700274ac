"""Tests for conversation repair. All chat messages defined here are synthetic."""

import re
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockflow.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_messages,
)
from dockflow.llm.repair_grammar import Parser, best_edit_script
from tests.llm.corpus import table
from tests.llm.plain import build_conversation_report
from tests.support import group_rows, records, read_table_rows, collect_tuples

ROLES = [
    "system",
    "user",
    "user",
    "user",
    "assistant",
    "assistant",
    "assistant",
    "tool",
    "agent",
    "User",
    "",
    None,
]
TEXTS = ["Yes.", "Why?", "Go!\n", "and then", "é😀", "Done. ", " \t\x0b", "", None]


def messages(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def build_expected_reports(rows):
    conversations = group_rows((dict(enumerate(row)) for row in rows), 0)
    return {
        key: build_conversation_report(tuple(row.values())[1:] for row in conv_rows)
        for (key,), conv_rows in conversations.items()
    }


def reported(sections):
    return {
        conv_id: tuple(metrics)
        for conv_id, *metrics in collect_tuples(build_repair_report(sections))
    }


def generate_messages(seed, conv_id, num_messages):
    rng = Random(seed)
    for turn in range(num_messages):
        role = (
            rng.choice(ROLES) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
        )
        text = rng.choice(TEXTS) if rng.random() < 0.4 else f"Message {turn}."
        yield conv_id, rng.choice([turn] * 8 + [turn - 1, turn + 3, None]), role, text


def brute_force_repair(symbols):
    """Find the best edit script by trying every edit of each message, with up to two insertions at each position."""
    insertions = [
        (3 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    scripts = insertions
    for symbol in symbols:
        penalty = 3 * symbol.isupper()
        keep_or_relabel = [
            (penalty, "K", symbol.lower()),
            (penalty + 3, "R", "u"),
            (penalty + 3, "R", "a"),
        ]
        steps = list(
            product(
                [(4, "D", ""), *(keep_or_relabel if symbol != "x" else [])], insertions
            )
        )
        candidates = (
            tuple(a + b + c for a, b, c in zip(script, *step))
            for script in scripts
            for step in steps
        )
        scripts = [
            script for script in candidates if re.fullmatch("s?(ua)*u?", script[2])
        ]
    return min(script for script in scripts if re.fullmatch("(s?(ua)+)?", script[2]))[1]


def test_parser_finds_min_cost_script_with_lexicographic_tie_break():
    parser, rng = Parser(), Random(0)
    short_sequences = (
        "".join(symbols)
        for size in range(4)
        for symbols in product("suaoSUAOx", repeat=size)
    )
    for symbols in (
        *short_sequences,
        *("".join(rng.choices("suuaaoSUAx", k=4)) for _ in range(20)),
    ):
        assert best_edit_script(parser.cell(symbols)) == brute_force_repair(
            symbols
        ), symbols


def test_parser_result_is_independent_of_chart_width():
    rng = Random(1)
    for symbols in ("".join(rng.choices("suuuaaaoSUAx", k=40)) for _ in range(10)):
        assert (
            Parser(chart_width=40).cell(symbols)
            == Parser().cell(symbols)
            == Parser(chart_width=1).cell(symbols)
        )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Is it far?"),
        (1, 1, "user", "Is it far?"),
        (1, 2, "user", "Ten minutes."),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Thanks!"),
    ]
    sections = repair_conversations(messages(spark, rows))
    assert reported(sections)[1][:-1] == (2, 1, 1, 0, 2, 14, "KKDIKDR")
    assert collect_tuples(get_repaired_messages(sections).drop("conv_id")) == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Is it far?", "K"),
        (2, "assistant", "", "I"),
        (3, "user", "Ten minutes.", "K"),
        (4, "assistant", "Thanks!", "R"),
    ]


@pytest.mark.parametrize("section_messages", [256, 7, 1])
def test_edge_cases_match_reference_for_any_section_size(spark, section_messages):
    sizes = {
        None: 9,
        1000: 300,
        **{conv_id: 1 + conv_id % 12 for conv_id in range(150)},
    }
    rows = [
        row
        for seed, (conv_id, size) in enumerate(sizes.items())
        for row in generate_messages(seed, conv_id, size)
    ]
    rows += (
        rows[:40]
        + [(2000, None, None, None)] * 3
        + [(2001, 0, "user", "word " * 300_000 + "end.")]
    )
    sections = repair_conversations(
        messages(spark, rows), section_messages=section_messages
    )
    assert reported(sections) == build_expected_reports(rows)
    for conv_rows in group_rows(
        records(get_repaired_messages(sections).orderBy("turn")), "conv_id"
    ).values():
        assert [row["turn"] for row in conv_rows] == list(range(len(conv_rows)))
        assert re.fullmatch("s?(ua)+", "".join(row["role"][0] for row in conv_rows))


def test_large_conversation_and_duplicate_rows_are_split_into_bounded_sections(spark):
    rows = [*generate_messages(5, 1, 1500), *[(2, 0, "user", "Again?")] * 3000]
    sections = repair_conversations(messages(spark, rows), section_messages=100)
    assert reported(sections) == build_expected_reports(rows)
    assert (
        sections.agg(F.max(F.length(F.replace("audit", F.lit("I"))))).first()[0] <= 100
    )


def test_typical_conversations_need_one_shuffle(spark, larger_sample):
    sections = repair_conversations(
        spark.read.parquet(f"{larger_sample}/conversations.parquet")
    )
    assert reported(sections) == build_expected_reports(
        tuple(row.values()) for row in read_table_rows(larger_sample, "conversations")
    )
    plan = build_repair_report(sections)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    sections = repair_conversations(messages(spark, []))
    assert reported(sections) == {} and get_repaired_messages(sections).isEmpty()
