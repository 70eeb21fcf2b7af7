"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer is ``k`` consecutive tokens. It is a closed syncmer (Edgar, PeerJ 2021) when its smallest s-mer (run of ``s``
tokens) is its first or its last. Selection depends only on the k-mer and not on its context, so a passage produces
the same anchors in every text that contains it. About two in every ``k - s + 1`` k-mers are anchors, and every window
of ``k - s`` consecutive k-mers contains at least one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bitwise_not,
    concat,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reeltide.functions.columns import ColumnLike, as_column, bind
from reeltide.llm.corpus import empty_if_null

# Thai, kana and Han characters. These scripts put no spaces between words, so each character is a token.
_UNSPACED = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
_TOKEN = rf"[^\s{_UNSPACED}]+|\S"
# Fast pre-check: a single enclosing range is much cheaper to test, and most texts do not match it.
_MAYBE_UNSPACED = r"[\x{0E00}-\x{9FFF}]"


def _tokens(text: Column) -> Column:
    mixed_tokens, word_tokens = (
        regexp_extract_all(text, lit(pattern), 0) for pattern in (_TOKEN, r"\S+")
    )
    return when(text.rlike(_MAYBE_UNSPACED), mixed_tokens).otherwise(word_tokens)


def _starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` items."""
    return when(size(items) >= width, sequence(lit(0), size(items) - width)).otherwise(
        array()
    )


def _consecutive_elements(items: Column, start: Column, width: int) -> list[Column]:
    """Return a window's elements by index. Slicing would allocate a new array at every position in the text."""
    return [items[start], *(items[start + offset] for offset in range(1, width))]


def _window_hasher(hashes: Column, width: int) -> Callable[[Column], Column]:
    return lambda start: xxhash64(*_consecutive_elements(hashes, start, width))


def _anchor(position: Column, hash_value: Column) -> Column:
    return struct(position.alias("position"), hash_value.alias("hash"))


@dataclass(frozen=True)
class Syncmers:
    """Selects ``k``-token anchors based on their ``s``-token s-mers. Tokens are words and are not normalized."""

    k: int = 7
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie strictly between 0 and k")

    def fingerprint(self, text: ColumnLike) -> Column:
        """Return the ``position, hash`` of every closed syncmer in the full text, ordered by position.

        A text too short to contain one, including a null or empty text, gets a single anchor over all its tokens.
        """
        return bind(
            transform(
                bind(empty_if_null(text), _tokens), lambda token: xxhash64(token)
            ),
            self._anchors,
        )

    def _anchors(self, tokens: Column) -> Column:
        def build_anchors(starts: Column) -> Column:
            anchors = transform(
                starts,
                lambda start: _anchor(start, _window_hasher(tokens, self.k)(start)),
            )
            return when(size(starts) > 0, anchors).otherwise(
                array(_anchor(lit(0), xxhash64(tokens)))
            )

        smers = transform(_starts(tokens, self.s), _window_hasher(tokens, self.s))
        return bind(bind(smers, self._closed_starts), build_anchors)

    def _closed_starts(self, smers: Column) -> Column:
        smers_per_kmer = self.k - self.s + 1

        def is_closed(start: Column) -> Column:
            first, *middle, last = _consecutive_elements(smers, start, smers_per_kmer)
            return least(first, last) <= reduce(least, middle or [first])

        return F.filter(_starts(smers, smers_per_kmer), is_closed)


def matching_positions(left: ColumnLike, right: ColumnLike) -> Column:
    """Return ``position, other_position`` for each shared anchor, using its first occurrence in each fingerprint.

    Anchors are matched by sort-merge, so the cost is close to linear even for very long texts.
    """

    def tag_side(anchors: ColumnLike, encode: Callable[[Column], Column]) -> Column:
        return transform(
            anchors,
            lambda x: struct(
                x["hash"].alias("hash"), encode(x["position"]).alias("place")
            ),
        )

    def find_matches(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            changes_side = (merged[i]["place"] < 0) & (merged[i + 1]["place"] >= 0)
            return changes_side & (merged[i]["hash"] == merged[i + 1]["hash"])

        def build_match(i: Column) -> Column:
            left_pos = bitwise_not(merged[i]["place"])
            right_pos = merged[i + 1]["place"]
            return struct(left_pos.alias("position"), right_pos.alias("other_position"))

        return transform(F.filter(_starts(merged, 2), is_match), build_match)

    # Applying bitwise NOT to the left positions makes an anchor's first occurrences on both sides sort adjacently.
    return bind(
        sort_array(
            concat(tag_side(left, bitwise_not), tag_side(right, lambda pos: pos))
        ),
        find_matches,
    )


def fingerprint_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the fraction of two fingerprints' distinct anchors that align: 1 for equal texts, 0 for unrelated ones.

    A shared anchor is aligned if its position shift is zero or equals that of another anchor. Copied passages
    therefore count at any offset, while a phrase that two texts share by chance does not.
    """

    def count_aligned(shifts: Column) -> Column:
        def is_aligned(shift: Column, i: Column) -> Column:
            return (
                (shift == 0)
                | (shift == get(shifts, i - 1))
                | (shift == get(shifts, i + 1))
            )

        return size(F.filter(shifts, is_aligned))

    hashes = as_column(left)["hash"], as_column(right)["hash"]
    shifts = transform(
        matching_positions(left, right),
        lambda match: match["other_position"] - match["position"],
    )
    similarity = bind(sort_array(shifts), count_aligned) / size(array_union(*hashes))
    return when(size(array_intersect(*hashes)) > 0, similarity).otherwise(0.0)


def digest(anchors: ColumnLike) -> Column:
    """Hash a fingerprint to a 32-character hex digest for equality checks."""
    halves = (F.hex(xxhash64(lit(salt), anchors)) for salt in range(2))
    return lower(concat(*(lpad(half, 16, "0") for half in halves)))


def compare_texts(
    df: DataFrame,
    text: ColumnLike,
    others: Mapping[str, ColumnLike],
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Add ``anchors`` for ``text``, plus ``<name>_anchors`` and a ``near_<name>`` similarity for each of ``others``.

    Rows are processed independently, without a shuffle: duplicate rows get identical results, and empty input gives
    empty output. Null text is treated as empty. Existing columns with the same names are overwritten.
    """
    anchor_cols = {
        f"{name}_anchors": syncmers.fingerprint(other) for name, other in others.items()
    }
    fingerprinted_df = df.withColumns(
        {"anchors": syncmers.fingerprint(text), **anchor_cols}
    )
    return fingerprinted_df.withColumns(
        {
            f"near_{name}": fingerprint_similarity("anchors", f"{name}_anchors")
            for name in others
        }
    )
