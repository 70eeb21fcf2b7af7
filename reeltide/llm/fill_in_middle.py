"""Fill-in-the-middle (FIM) transform: move a document's middle span to its end to train causal models on infilling.

The prefix-suffix-middle (PSM) and suffix-prefix-middle (SPM) formats follow Bavarian et al., "Efficient Training of
Language Models to Fill in the Middle" (2022). All random choices derive from a hash of the document id, so splits are
deterministic across task retries and reruns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from reeltide.functions.columns import ColumnLike, as_column
from reeltide.llm.batches import apply_arrow_kernel, struct_array, with_struct_fields
from reeltide.llm.corpus import empty_if_null
from reeltide.llm.swar import UNITS, UnitBoundaries

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_SCHEMA = "n_units bigint, prefix_chars bigint, middle_chars bigint, prefix_bytes bigint, middle_bytes bigint"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of texts are split at ``unit`` boundaries; ``suffix_first_percent`` of those use SPM.

    Change ``seed`` to get different splits, for example per epoch. Sentinels that could overlap are rejected, because
    one sentinel and its adjacent text could then form another.
    """

    unit: str = "token"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_sentinel: str = "<P>"
    suffix_sentinel: str = "<S>"
    middle_sentinel: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(
                f"unknown unit {self.unit!r}; use one of {', '.join(UNITS)}"
            )
        pairs = list(product(self.sentinels, repeat=2))
        has_nested = sum(left in right for left, right in pairs) > len(self.sentinels)
        if has_nested or any(
            left.endswith(right[:n])
            for left, right in pairs
            for n in range(1, len(right))
        ):
            raise ValueError("no sentinel may contain another or end as one begins")

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinels, in that order."""
        return self.prefix_sentinel, self.suffix_sentinel, self.middle_sentinel


def find_cuts(drawn: pa.StructArray, unit: str) -> pa.Array:
    """Return the unit count and the prefix and middle lengths for each struct of a text and two random values."""
    texts, *random_values = drawn.flatten()
    units = UnitBoundaries(texts, unit)
    characters = UnitBoundaries(texts, "character")
    unit_offsets = units.rank(units.offsets)
    n_units = np.diff(unit_offsets)
    split_points = np.sort(
        [values.to_numpy() % (n_units + 1) for values in random_values], axis=0
    )
    byte_offsets = np.vstack(
        [units.offsets[:-1], units.select(unit_offsets[:-1] + split_points)]
    )
    n_chars = np.diff(characters.rank(byte_offsets), axis=0)
    n_bytes = np.diff(byte_offsets, axis=0)
    return struct_array(
        n_units=n_units,
        prefix_chars=n_chars[0],
        middle_chars=n_chars[1],
        prefix_bytes=n_bytes[0],
        middle_bytes=n_bytes[1],
    )


def _seeded_random_values(key: Column, seed: int) -> list[Column]:
    """Hash ``key`` to four unsigned 32-bit values: two for the split points, one for sampling, one for the format."""
    digest = sha2(concat(lit(f"{seed}:"), key), 256)
    return [
        conv(substring(digest, start, 8), 16, 10).cast("bigint")
        for start in range(1, 32, 8)
    ]


def _format_fim_text(
    text: Column, form: Column, split: Column, infilling: InfillingConfig
) -> Column:
    text_bytes = text.cast("binary")
    n_prefix, n_middle = (
        split[name].cast("int") for name in ("prefix_bytes", "middle_bytes")
    )
    spans = [
        (lit(1), n_prefix),
        (n_prefix + n_middle + 1, length(text_bytes)),
        (n_prefix + 1, n_middle),
    ]
    prefix, suffix, middle = (
        (lit(sentinel), substring(text_bytes, *span).cast("string"))
        for sentinel, span in zip(infilling.sentinels, spans, strict=True)
    )
    return (
        when(form == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def with_fill_in_middle(
    documents: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n_units, form, prefix_chars, middle_chars`` and the ``output`` text, replacing same-named columns.

    Any span may be empty, and the two split points may coincide. A text stays ``plain``, with null span lengths, if it
    is not sampled, is empty or null, or already contains a sentinel. Texts of any length are processed in full, and
    there is no shuffle.

    Rows with a null id are seeded from their text instead. Duplicate rows get identical results, and empty input gives
    no rows.
    """
    text = empty_if_null("text")
    rand_a, rand_b, rand_sample, rand_form = _seeded_random_values(
        coalesce(col("doc_id").cast("string"), text), infilling.seed
    )
    is_plain = (rand_sample % 100 >= infilling.percent) | (text == "")
    for sentinel in infilling.sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, PLAIN)
        .when(rand_form % 100 < infilling.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    split = apply_arrow_kernel(
        struct(text, rand_a, rand_b),
        lambda: partial(find_cuts, unit=infilling.unit),
        _SPLIT_SCHEMA,
    )

    def build_fields(plan: Column) -> dict[str, Column]:
        lengths = {
            name: when(plan["form"] != PLAIN, plan["cuts"][name])
            for name in ("prefix_chars", "middle_chars")
        }
        output = _format_fim_text(text, plan["form"], plan["cuts"], infilling)
        return {
            "n_units": plan["cuts"]["n_units"],
            "form": plan["form"],
            **lengths,
            "output": output,
        }

    return with_struct_fields(
        documents, struct(form.alias("form"), split.alias("cuts")), build_fields
    )


def restored(
    output: ColumnLike = "output",
    form: ColumnLike = "form",
    infilling: InfillingConfig = InfillingConfig(),
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of :func:`with_fill_in_middle`."""
    output, form = as_column(output), as_column(form)
    prefix, suffix, middle = infilling.sentinels

    def between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == PREFIX_FIRST,
            concat(between(prefix, suffix), middle_text, between(suffix, middle)),
        )
        .when(
            form == SUFFIX_FIRST,
            concat(between(prefix, middle), middle_text, between(suffix, prefix)),
        )
        .otherwise(output)
    )
