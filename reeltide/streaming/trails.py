"""Per-video streaming state for computing exact view deltas with arbitrarily late readings.

A *history* (the ``trail`` column) holds a video's recent readings in time order, starting from the last one that
precedes the latest by at least the longest horizon. The latest timestamp never decreases, so earlier readings can be
discarded. Merging two histories gives the history of their combined readings, regardless of merge order or repetition.
Each task therefore pre-aggregates its readings into histories before the shuffle, and the state store holds one history
per video. Histories of videos that share a state entry are merged together with vectorized array operations.

History length is capped to bound both shuffle and state size. A video sampled so often that its truncated history does
not cover a horizon is flagged as ``crowded``, and its deltas must be computed from the stored readings.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reeltide.functions.times import MICROS_PER_HOUR

MAX_HISTORY_LENGTH = 1024
HISTORY_SCHEMA = "external_id string, trail binary"

_READING_DTYPE = np.dtype(
    [("micros", "<i8"), ("id", "<i8"), ("views", "<i8"), ("has_views", "?")]
)
_ARROW_BATCHES_PER_CHUNK = 50
_MAX_BUFFERED_CHUNKS = 8
# State per group: the video ids as a JSON list, their history lengths, and the concatenated histories.
_STATE_SCHEMA = "external_ids string, lengths binary, readings binary"


def _unpack_histories(histories: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize histories into their lengths and their concatenated readings."""
    lengths = (
        np.fromiter(map(len, histories), np.int64, len(histories))
        // _READING_DTYPE.itemsize
    )
    return lengths, np.frombuffer(b"".join(histories), _READING_DTYPE)


@dataclass(frozen=True)
class ReadingHistories:
    """Builds and merges per-video histories that cover ``horizons`` hours, capped at ``longest`` readings."""

    horizons: Sequence[int]
    longest: int = MAX_HISTORY_LENGTH

    def of(self, readings_df: DataFrame) -> DataFrame:
        """Pre-aggregate batch or streaming video readings into :data:`HISTORY_SCHEMA` rows.

        There is no shuffle, so a video can appear in multiple rows.
        """
        views = col("view_count")
        fields = [
            unix_micros("fetched_at"),
            "id",
            coalesce(views, lit(0)),
            views.isNotNull(),
        ]
        projected_df = readings_df.select("external_id", *fields).toDF(
            "external_id", *_READING_DTYPE.names
        )
        return projected_df.mapInArrow(self._reduce, HISTORY_SCHEMA)

    def anchors(self, histories_df: DataFrame, group_key: Column) -> DataFrame:
        """Return the ``latest`` reading and the ``priors`` of each video updated by a batch of the history stream.

        Videos with the same ``group_key`` share a state store entry. The key must depend only on the video id.
        """
        view_columns = self._columns[3:]
        schema = "external_id string, crowded boolean, micros bigint" + "".join(
            f", {name} bigint" for name in view_columns
        )
        grouped = histories_df.withColumn("state_group", group_key).groupBy(
            "state_group"
        )
        anchors_df = grouped.applyInPandasWithState(
            self._follow, schema, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
        )
        latest, *priors = (
            struct(col(name).alias("view_count")) for name in view_columns
        )
        latest = latest.withField("fetched_at", timestamp_micros("micros"))
        return anchors_df.select(
            "external_id",
            latest.alias("latest"),
            array(*priors).alias("priors"),
            "crowded",
        )

    @cached_property
    def _columns(self) -> pd.Index:
        view_columns = (f"views_{index}" for index in range(len(self.horizons) + 1))
        return pd.Index(["external_id", "crowded", "micros", *view_columns])

    def _needed(self, video_codes: np.ndarray, readings: np.ndarray) -> np.ndarray:
        """Return the indices of the readings to retain, sorted by video and time. On ties, keep the highest id."""
        order = np.lexsort((readings["id"], readings["micros"], video_codes))
        order = order[
            np.append(
                np.diff(video_codes[order]) | np.diff(readings["micros"][order]), 1
            )
            != 0
        ]
        times = readings["micros"][order]
        last_idx = np.searchsorted(video_codes[order], video_codes[order], "right") - 1
        n_later = last_idx - np.arange(len(order))
        is_expired = (n_later > 0) & (
            np.roll(times, -1) <= times[last_idx] - max(self.horizons) * MICROS_PER_HOUR
        )
        return order[~is_expired & (n_later < self.longest)]

    def _reduce(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, _ARROW_BATCHES_PER_CHUNK)):
            encoded_ids = chunk["external_id"].dictionary_encode()
            readings = np.rec.fromarrays(
                [np.asarray(chunk[name]) for name in _READING_DTYPE.names],
                _READING_DTYPE,
            )
            keep_idx = self._needed(encoded_ids.indices.to_numpy(), readings)
            offsets = np.searchsorted(
                encoded_ids.indices.to_numpy()[keep_idx],
                np.arange(len(encoded_ids.dictionary) + 1),
            )
            packed = readings[keep_idx].tobytes()
            histories = [
                packed[start:end]
                for start, end in pairwise((offsets * _READING_DTYPE.itemsize).tolist())
            ]
            yield pa.record_batch(
                {"external_id": encoded_ids.dictionary, "trail": histories}
            )

    def _follow(
        self, _key: tuple[int], pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        ids_json, lengths, packed = state.get if state.exists else ("[]", b"", b"")
        video_ids = np.array(json.loads(ids_json), object)
        readings = np.frombuffer(packed, _READING_DTYPE)
        codes = np.repeat(np.arange(len(video_ids)), np.frombuffer(lengths, "<i8"))
        updated_codes = np.empty(0, np.int64)
        for pdfs in batched(pdf_iter, _MAX_BUFFERED_CHUNKS):
            id_codes, unique_ids = pd.factorize(
                np.concatenate(
                    [video_ids, *(pdf["external_id"].values for pdf in pdfs)]
                )
            )
            input_codes = id_codes[len(video_ids) :]
            video_ids = unique_ids
            lengths, input_readings = _unpack_histories(
                np.concatenate([pdf["trail"].values for pdf in pdfs])
            )
            codes = np.append(codes, np.repeat(input_codes, lengths))
            readings = np.append(readings, input_readings)
            keep_idx = self._needed(codes, readings)
            codes = codes[keep_idx]
            readings = readings.take(keep_idx)
            updated_codes = np.union1d(updated_codes, input_codes)
        lengths = np.bincount(codes)
        state.update(
            (
                json.dumps(video_ids.tolist()),
                lengths.astype("<i8").tobytes(),
                readings.tobytes(),
            )
        )
        yield self._anchored(video_ids, lengths, readings, updated_codes)

    def _anchored(
        self,
        video_ids: np.ndarray,
        lengths: np.ndarray,
        readings: np.ndarray,
        codes: np.ndarray,
    ) -> pd.DataFrame:
        """Build an anchor row for each video in ``codes``. Use object dtype, as floats would round large counts."""
        times = readings["micros"]
        ends = np.cumsum(lengths)
        starts, latest = ends - lengths, times[ends - 1]
        cutoffs = (
            np.repeat(latest, lengths)
            - np.array([[0, *self.horizons]]).T * MICROS_PER_HOUR
        )
        n_up_to_cutoff = np.add.reduceat(times <= cutoffs, starts, axis=1)[:, codes]
        anchor_idx = starts[codes] + n_up_to_cutoff - 1
        views = np.where(
            (n_up_to_cutoff > 0) & readings["has_views"][anchor_idx],
            readings["views"][anchor_idx],
            None,
        )
        is_truncated = (lengths[codes] == self.longest) & (n_up_to_cutoff == 0).any(
            axis=0
        )
        return pd.DataFrame(
            np.vstack([video_ids[codes], is_truncated, latest[codes], views]).T,
            None,
            self._columns,
            object,
        )
