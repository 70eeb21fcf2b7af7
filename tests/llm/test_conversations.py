"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size

from reeltide.llm.conversations.edits import (
    END,
    START,
    EditCosts,
    find_min_cost_edits,
    crossings,
    merge_segment_paths,
)
from reeltide.llm.conversations.repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from reeltide.llm.conversations.segments import SegmentSize
from reeltide.llm.corpus import SCHEMAS
from tests.llm.samples import with_clashing_columns
from tests.support import make_arrow_table, get_final_plan, collect_rows

COSTS = st.builds(
    EditCosts,
    st.integers(0, 4),
    st.integers(0, 4),
    st.integers(1, 4),
    st.integers(0, 4),
)
ROLE_SEQUENCE_PATTERN = re.compile("(s?(ua)+)?")


def make_turns_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        make_arrow_table(rows, SCHEMAS["conversations"]), SCHEMAS["conversations"]
    )


def brute_force_repair(pattern: str, costs: EditCosts) -> tuple[int, str]:
    """Return the minimum ``(cost, audit)`` over all message edits, with up to two insertions per gap."""
    inserts = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for message in pattern:
        penalty = costs.truncated * message.isupper()
        retain_edits = [
            (penalty, "K", message.lower()),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *retain_edits * (message != "-")],
            inserts,
        ]
    scripts = (zip(*edits, strict=True) for edits in product(*choices))
    return min(
        (sum(step_costs), "".join(audit))
        for step_costs, audit, roles in scripts
        if ROLE_SEQUENCE_PATTERN.fullmatch("".join(roles))
    )


def reference_report(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> dict[int | None, tuple]:
    """Return the expected report and repaired messages by conversation ID. Edit scripts are tuples built left to right."""

    def select_best_by_last_role(scripts: list[tuple]) -> list[tuple]:
        best = {}
        for script in sorted(scripts, reverse=True):
            initials = "".join(role[:1] or "?" for role, _ in script[2])
            if re.fullmatch("s?(ua)*u?", initials):
                best[initials[-1:]] = script
        return list(best.values())

    def extend_scripts(scripts: list[tuple], edits: list[tuple]) -> list[tuple]:
        return select_best_by_last_role(
            [
                tuple(a + b for a, b in zip(s, e, strict=True))
                for s in scripts
                for e in edits
            ]
        )

    inserts = [
        (0, "", ()),
        *((costs.insert, "I", ((role, ""),)) for role in ("user", "assistant")),
    ]
    grouped, reports = defaultdict(list), {}
    for conv_id, turn, *content in rows:
        grouped[conv_id].append(
            (
                turn is not None,
                turn or 0,
                *(" " if value is None else value for value in content),
            )
        )
    for conv_id, messages in grouped.items():
        sorted_messages, defect_codes, scripts = (
            [message[2:] for message in sorted(messages)],
            [],
            [(0, "", ())],
        )
        for index, (role, text) in enumerate(sorted_messages):
            last_char = text.strip(" \t\n\x0b\x0c\r")[-1:]
            defect_codes.append(
                [
                    not last_char,
                    (role, text) in sorted_messages[:index],
                    last_char not in ".!?",
                    True,
                ].index(True)
            )
            penalty = costs.truncated * (defect_codes[-1] == 2)
            reroles = [
                (penalty + costs.rerole, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
            retain_edits = [(penalty, "K", ((role, text),)), *reroles] * (
                defect_codes[-1] >= 2
            )
            scripts = extend_scripts(
                extend_scripts(scripts, inserts),
                [(costs.delete, "D", ()), *retain_edits],
            )
        final_scripts = extend_scripts(extend_scripts(scripts, inserts), inserts)
        cost, audit, repaired = min(
            script
            for script in final_scripts
            if ROLE_SEQUENCE_PATTERN.fullmatch(
                "".join(role[:1] for role, _ in script[2])
            )
        )
        turn_numbers = {turn for has_turn, turn, *_ in messages if has_turn} or {0}
        gaps = max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(sorted_messages)
        )
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        reports[conv_id] = (
            gaps,
            *map(defect_codes.count, range(3)),
            invalid_transitions,
            cost,
            audit,
            digest,
        ), repaired
    return reports


def assert_repairs_match_reference(
    repairs_df, rows: list[tuple], costs: EditCosts = EditCosts()
) -> None:
    expected = reference_report(rows, costs)
    assert {row[0]: row[1:] for row in collect_rows(repair_report(repairs_df))} == {
        conv_id: report for conv_id, (report, _) in expected.items()
    }
    expected_turns = [
        (conv_id, turn, *message)
        for conv_id, (_, repaired) in expected.items()
        for turn, message in enumerate(repaired)
    ]
    assert sorted(
        map(repr, collect_rows(repaired_turns(repairs_df).drop("given_turn")))
    ) == sorted(map(repr, expected_turns))


def generate_messy_rows(seed: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [
        None,
        "",
        " \t\x0b",
        "\xa0",
        "Hi.",
        "Hi. \n",
        "cut of",
        *map("".join, product("123456789", "!?")),
    ]
    ids_and_lengths = zip([None, *range(len(lengths) - 1)], lengths, strict=True)
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, length in ids_and_lengths
        for _ in range(length)
    ]
    return rng.sample(rows, len(rows)) + rows[::7]


@given(st.text("suaoSUAO-", max_size=3), COSTS)
@settings(deadline=None, max_examples=60)
def test_min_cost_edits_match_brute_force_including_tie_breaks(pattern, costs):
    assert find_min_cost_edits(pattern, END, costs)[START][::-1] == brute_force_repair(
        pattern, costs
    )


@given(
    st.lists(st.text("suaoUA-", min_size=1, max_size=5), min_size=1, max_size=6), COSTS
)
@settings(deadline=None, max_examples=300)
def test_merged_segment_paths_give_globally_optimal_repair(segments, costs):
    paths = merge_segment_paths([crossings(segment, costs) for segment in segments])
    (best_path,) = (path for path in paths if (path.entry, path.exit) == (START, END))
    segment_states = zip(segments, pairwise(best_path.states), strict=True)
    audit = "".join(
        find_min_cost_edits(segment, exit_state, costs)[entry_state][0]
        for segment, (entry_state, exit_state) in segment_states
    )
    assert (audit, best_path.cost) == find_min_cost_edits(
        "".join(segments), END, costs
    )[START]


def test_repairs_example_conversation_with_one_shuffle(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello!"),
        ("user", ""),
        ("user", "An"),
    ]
    repairs_df = repair_conversations(
        make_turns_df(
            spark, [(1, 2 * turn, *message) for turn, message in enumerate(messages)]
        )
    )
    assert collect_rows(repair_report(repairs_df).drop("repaired_sha256")) == [
        (1, 5, 1, 1, 1, 4, 7, "KKDRDD")
    ]
    assert collect_rows(repaired_turns(repairs_df).drop("conv_id")) == [
        (0, "system", "Be brief.", 0),
        (1, "user", "Hi?", 2),
        (2, "assistant", "Hello!", 6),
    ]
    assert get_final_plan(repair_report(repairs_df)).count("Exchange") == 1


def test_edge_case_rows(spark):
    rows = generate_messy_rows(1, [5, *range(1, 14)] * 6) + [
        (500, 1, "user", "word " * 400_000 + "."),
        (500, 2, "ai", "Yes."),
    ]
    input_df = with_clashing_columns(
        make_turns_df(spark, rows), "conversation", "segment", "pattern", "audit"
    )
    assert_repairs_match_reference(repair_conversations(input_df), rows)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=1)]
)
def test_large_conversation_repaired_in_bounded_segments_matches_reference(
    spark, as_if_huge, costs
):
    rows = generate_messy_rows(2, [9, 60, 2, 3]) + [(0, 7, "user", "Again.")] * 40
    rows += [(9, n, "user", f"{n:300}.") for n in (1, 2)]
    repairs_df = repair_conversations(
        make_turns_df(spark, rows), costs, SegmentSize(messages=5, text_bytes=500)
    )
    assert collect_rows(
        repairs_df.agg(F.max(size("messages")), count_if(col("conv_id") == 9))
    ) == [(5, 2)]
    assert_repairs_match_reference(repairs_df, rows, costs)


def test_gap_count_is_capped_at_max_bigint(spark):
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    assert collect_rows(
        repair_report(repair_conversations(make_turns_df(spark, rows))), "gaps", "audit"
    ) == [(2**63 - 1, "KK")]


def test_empty_input(spark):
    assert_repairs_match_reference(repair_conversations(make_turns_df(spark, [])), [])
