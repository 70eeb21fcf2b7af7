from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltide.llm import queries
from reeltide.llm import sql as statements
from reeltide.llm.fill_in_middle import (
    InfillingConfig,
    find_cuts,
    restored,
    with_fill_in_middle,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    documents,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, get_final_plan, collect_rows

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}
# Boundary values around the ASCII letters and line feed, including in the low bits of multi-byte characters.
EDGE_CASE_CHARS = "AZaz@[`{ \t\n\x0b\x00\x7f\x8aÁÚáúŁ漢🙂"


def reference_split(
    text: str, first_hash: int, second_hash: int, unit: str
) -> tuple[int, str, str, str]:
    units = re.findall(UNIT_PATTERNS[unit], text)
    start, end = sorted(value % (len(units) + 1) for value in (first_hash, second_hash))
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def test_report_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.infilling_round_trips(spark, corpus),
        statements.INFILLING_ROUND_TRIPS,
        corpus,
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@given(
    st.lists(
        st.tuples(
            st.text(EDGE_CASE_CHARS) | st.text(), *[st.integers(0, 2**32 - 1)] * 2
        ),
        min_size=2,
    )
)
@settings(deadline=None)
def test_find_cuts_matches_regex_reference(unit, rows):
    batch = pa.array(
        rows,
        pa.struct({"text": pa.string(), "first": pa.int64(), "second": pa.int64()}),
    )
    splits = [reference_split(*row, unit) for row in rows[1:]]
    expected = [
        (n_units, len(prefix), len(middle), len(prefix.encode()), len(middle.encode()))
        for n_units, prefix, middle, _ in splits
    ]
    assert [
        tuple(cut.values()) for cut in find_cuts(batch[1:], unit).to_pylist()
    ] == expected


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "has <S> inside",
        "<P<S<M",
        "P>S>M>",
        "x" * 1_000_000,
        "é ab" * 200_000,
    ]
    rows = [(doc_id, text) for text in texts for doc_id in (None, -7, 1, 1, 2, 3, 5, 8)]
    fim_df = with_fill_in_middle(
        with_clashing_columns(documents(spark, rows), "form", "Output")
    )
    actual = fim_df.withColumn("again", restored()).toArrow().to_pylist()
    assert len(actual) == len(rows) and {row["form"] for row in actual} == {
        "plain",
        "psm",
        "spm",
    }
    for row in actual:
        text = row["text"] or ""
        digest = sha256(
            f"1:{text if row['doc_id'] is None else row['doc_id']}".encode()
        ).hexdigest()
        first_hash, second_hash, sample_hash, order_hash = (
            int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)
        )
        n_units, prefix, middle, suffix = reference_split(
            text, first_hash, second_hash, "token"
        )
        if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
            expected = ("plain", None, None, text)
        elif order_hash % 100 < 20:
            expected = (
                "spm",
                len(prefix),
                len(middle),
                f"<S>{suffix}<P>{prefix}<M>{middle}",
            )
        else:
            expected = (
                "psm",
                len(prefix),
                len(middle),
                f"<P>{prefix}<S>{suffix}<M>{middle}",
            )
        assert list(row.values())[-6:] == [n_units, *expected, text]
    assert_clashing_columns_are_intact(actual)


def test_custom_config_round_trips_without_shuffle(spark):
    config = InfillingConfig("line", 100, 50, 7, "[pre]", "[suf]", "[mid]")
    fim_df = with_fill_in_middle(
        documents(spark, [(doc_id, "a <P>\nb\n\nc") for doc_id in range(40)]), config
    )
    restored_rows = collect_rows(fim_df, "form", restored(infilling=config))
    assert set(restored_rows) == {(form, "a <P>\nb\n\nc") for form in ("psm", "spm")}
    assert {size for (size,) in collect_rows(fim_df, "prefix_chars")} <= {
        0,
        6,
        8,
        9,
        10,
    }
    assert "Exchange" not in get_final_plan(fim_df)


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "page"},
        {"prefix_sentinel": ""},
        {"prefix_sentinel": "<S>"},
        {"middle_sentinel": "##"},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)


def test_empty_input(spark):
    assert collect_rows(with_fill_in_middle(documents(spark, []))) == []
