from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, map_keys

from reeltide.gates.language import with_language
from reeltide.learning import engagement, queries
from reeltide.learning.forecast import forecast_gains
from reeltide.learning.label_names import LabelNameScorer
from reeltide.learning.language import LearnedDetector
from reeltide.learning.profiles import MART_INPUTS, cluster_performance_profiles
from reeltide.learning.scorers import BatchScorer, ClassifierScorer
from reeltide.learning.store import model_path, read_model_card
from reeltide.learning.topics import classify
from reeltide.mart.build import build_mart_rows
from reeltide.runtime.session import settings
from reeltide.sources.dataset import load
from reeltide.sources.sql import LATEST_VIDEO_RECORDS
from tests.awkward import write_table
from tests.support import jan, collect_rows, collect_sql_rows, table, make_video_record
from tests.tiny_model import write_tiny_model


@pytest.fixture(scope="module")
def large_sample(data_root):
    return data_root / "sf0.1"


def held_out_accuracy(
    predictions: dict[int, str], label_column: str, data_dir
) -> float:
    """Return prediction accuracy on the latest records of videos first annotated in the last week."""
    held_out_sql = f"""
        SELECT fetch_id, {label_column} FROM video_annotations JOIN ({LATEST_VIDEO_RECORDS}) USING (video_id)
        QUALIFY min(annotated_at) OVER (PARTITION BY video_id) >= TIMESTAMPTZ '2024-01-24 00:00:00+00'"""
    return np.mean(
        [
            predictions[fetch_id] == label
            for fetch_id, label in collect_sql_rows(held_out_sql, data_dir)
            if label
        ]
    )


def annotations(spark, label_column: str, labels: dict[int, str], day: int = 1):
    rows = [
        {"video_id": f"v{number}", "annotated_at": jan(day), label_column: label}
        for number, label in labels.items()
    ]
    return table(spark, "video_annotations", rows)


class TestLanguage:
    def test_detector_meets_held_out_accuracy_and_reloads_for_language_gate(
        self, spark, large_sample, tmp_path
    ):
        detected_df = queries.detect_language_learned(spark, large_sample, tmp_path)
        predictions = dict(collect_rows(detected_df, "fetch_id", "detected_language"))
        assert held_out_accuracy(predictions, "text_language", large_sample) >= 0.9

        records = [
            make_video_record(1, "Building cheap robots"),
            make_video_record(2, "  ", "\n"),
            make_video_record(3, "12 🙂"),
        ]
        gated_df = with_language(
            table(spark, "video_resources", records),
            ["en"],
            LearnedDetector.load(spark, tmp_path),
        )
        assert collect_rows(
            gated_df, "fetch_id", "detected_language", "language_ok"
        ) == [
            (1, "en", True),
            (2, "unknown", False),
            (3, "unknown", False),
        ]

    @pytest.mark.parametrize(("annotated_on", "expected"), [(1, "fr"), (9, "unknown")])
    def test_trains_only_on_annotations_before_cutoff(
        self, spark, tmp_path, annotated_on, expected
    ):
        videos_df = table(spark, "video_resources", [make_video_record(1, "bonjour")])
        annotations_df = annotations(spark, "text_language", {1: "fr"}, annotated_on)
        LearnedDetector.train(videos_df, annotations_df, before=jan(9)).save(
            spark, tmp_path
        )
        detected_df = with_language(
            videos_df, ["en"], LearnedDetector.load(spark, tmp_path)
        )
        assert collect_rows(detected_df, "detected_language") == [(expected,)]


def assert_well_formed(classified_rows: list[tuple], n_labels: int) -> None:
    for _, _, labels, scores, detected_topics, *_ in classified_rows:
        assert len(set(labels)) == len(labels) == len(scores) and len(labels) in (
            0,
            n_labels,
        )
        assert scores == sorted(scores, reverse=True) and all(
            0 <= score <= 1 for score in scores
        )
        assert not scores or sum(scores) == pytest.approx(1)
        assert detected_topics == [
            label for label, score in zip(labels, scores, strict=True) if score >= 0.3
        ]


class TestTopics:
    @pytest.mark.parametrize(
        ("query", "accuracy"),
        [(queries.classify_video_topics, 0.65), (queries.zero_shot_topic_scores, 0.55)],
    )
    def test_held_out_accuracy(self, spark, large_sample, query, accuracy):
        classified_rows = collect_rows(query(spark, large_sample))
        assert (
            len(classified_rows) == load(spark, large_sample, "video_resources").count()
        )
        assert_well_formed(classified_rows, n_labels=10)
        predictions = {
            fetch_id: labels[0] if labels else None
            for fetch_id, _, labels, *_ in classified_rows
        }
        assert held_out_accuracy(predictions, "topic", large_sample) >= accuracy

    def test_handles_edge_case_texts_and_labels_without_examples(
        self, spark, awkward_data
    ):
        classified_rows = collect_rows(
            queries.classify_video_topics(spark, awkward_data)
        )
        assert_well_formed(classified_rows, n_labels=6)
        full_text_sql = "SELECT fetch_id, concat(snippet.title, ' ', snippet.description) FROM video_resources"
        texts = dict(collect_sql_rows(full_text_sql, awkward_data))
        scores_by_text = {}
        for fetch_id, _, labels, scores, _, sample in classified_rows:
            text = texts[fetch_id]
            assert bool(labels) == bool(text.strip())
            assert sample == (
                text[:100] + "..." * (len(text) > 100) if text.strip() else None
            )
            assert scores_by_text.setdefault(text, scores) == scores

    def test_classifier_does_not_truncate_long_text(self, spark):
        records = [
            make_video_record(1, "rye yeast"),
            make_video_record(2, "servo motor"),
            make_video_record(3, "x " * 9000, "servo"),
        ]
        videos_df = table(spark, "video_resources", records)
        annotations_df = annotations(spark, "topic", {1: "Bread", 2: "Robots"})
        scorer = ClassifierScorer.from_annotations(videos_df, annotations_df, jan(9))
        topics = collect_rows(
            classify(videos_df, scorer, ["Bread", "Robots"]),
            "fetch_id",
            "ml_classification.detected_topics",
        )
        assert topics == [(1, ["Bread"]), (2, ["Robots"]), (3, ["Robots"])]

    def test_scores_are_uniform_without_evidence_and_nonzero_for_unseen_label(
        self, spark
    ):
        titles = [
            "how to bake a cake",
            "a servo",
            *["how to do robotics with a servo"] * 9,
            *["how to be a star"] * 30,
        ]
        videos_df = table(
            spark,
            "video_resources",
            [make_video_record(n, title) for n, title in enumerate(titles)],
        )
        labels = ["Robotics", "Cooking"]
        supervised_scorer = ClassifierScorer.from_annotations(
            videos_df, annotations(spark, "topic", {2: "Robotics"}), jan(9)
        )
        for scorer in (supervised_scorer, LabelNameScorer.fit(videos_df, labels)):
            classified_rows = collect_rows(
                classify(videos_df, scorer, labels),
                "fetch_id",
                "ml_classification.topic_scores",
            )
            cake_scores, servo_scores = (
                dict(scores) for _, scores in classified_rows[:2]
            )
            assert cake_scores == {"Robotics": 0.5, "Cooking": 0.5}
        assert servo_scores["Robotics"] > servo_scores["Cooking"] > 0

    def test_label_name_scorer_supports_large_label_sets(self, spark):
        labels = [
            "x" + "".join(chr(ord("a") + int(digit)) for digit in f"{n:03}")
            for n in range(501)
        ]
        videos_df = table(
            spark,
            "video_resources",
            [make_video_record(n, label) for n, label in enumerate(labels * 3)],
        )
        classified_df = classify(
            videos_df, LabelNameScorer.fit(videos_df, labels), labels
        )
        predictions = collect_rows(
            classified_df,
            "snippet.title",
            map_keys("ml_classification.topic_scores")[0],
        )
        assert np.mean([title == top_label for title, top_label in predictions]) > 0.97

    def test_scoring_failure_does_not_affect_other_rows_in_batch(self, spark):
        def load_model():
            def count_mentions(texts, labels):
                if any("poison" in text for text in texts):
                    raise ValueError("cannot score this")
                return [
                    [
                        math.nan if "nan" in text else text.count(label)
                        for label in labels
                    ]
                    for text in texts
                ]

            return count_mentions

        titles = ["x y y y", "poison", "nan", "neither", None]
        videos_df = table(
            spark,
            "video_resources",
            [make_video_record(n, title) for n, title in enumerate(titles)],
        ).coalesce(1)
        classified_df = classify(
            videos_df,
            BatchScorer("counter", load_model),
            ["x", "y", "x"],
            threshold=0.5,
        )
        assert [
            row[1:]
            for row in collect_rows(classified_df, "fetch_id", "ml_classification.*")
        ] == [
            (["y"], [("y", 0.75), ("x", 0.25)], "counter", 0.5),
            ([], [], "counter", 0.5),
            ([], [], "counter", 0.5),
            (["x", "y"], [("x", 0.5), ("y", 0.5)], "counter", 0.5),
            ([], [], "counter", 0.5),
        ]

    def test_pretrained_model_scores_arbitrary_labels_and_text_beyond_token_limit(
        self, spark, tmp_path
    ):
        write_tiny_model(tmp_path, ["bread", "robots"])
        titles = ["all about bread", "filler " * 3000 + "robots", "neither"]
        write_table(
            tmp_path,
            "video_resources",
            [make_video_record(n, title) for n, title in enumerate(titles)],
        )
        write_table(
            tmp_path,
            "gate_lists",
            [("niche_topics", "bread"), ("niche_topics", "robots")],
        )
        with settings(spark, {queries.ZERO_SHOT_MODEL_SETTING: tmp_path}):
            classified_rows = collect_rows(
                queries.zero_shot_topic_scores(spark, tmp_path)
            )
        assert_well_formed(classified_rows, n_labels=2)
        assert [row[4] for row in classified_rows] == [
            ["bread"],
            ["robots"],
            ["bread", "robots"],
        ]
        assert {row[5] for row in classified_rows} == {tmp_path.name}


class TestEngagement:
    def test_held_out_auc_meets_threshold_and_is_saved_in_model_card(
        self, spark, large_sample, tmp_path
    ):
        scored_pdf = queries.predict_high_engagement(
            spark, large_sample, tmp_path
        ).toPandas()
        is_positive = scored_pdf["is_high_engagement"]
        ranks = scored_pdf["probability"].rank()
        auc = (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
            ~is_positive
        ).sum()
        assert auc >= 0.72
        assert scored_pdf["probability"].between(0, 1).all()
        assert read_model_card(spark, tmp_path)["held_out_auc"] == pytest.approx(
            auc, abs=0.005
        )

    def test_scores_depend_only_on_feature_columns(self, spark, awkward_data, tmp_path):
        mart_df = build_mart_rows(
            load(spark, awkward_data, "raw_content"), jan(31), engagement.MART_INPUTS
        )
        scored_rows = collect_rows(
            engagement.train_and_score(mart_df, jan(24), tmp_path),
            "video_id",
            "probability",
        )
        rescored_df = engagement.score_videos(
            mart_df.select("video_id", *engagement.FEATURE_INPUTS), tmp_path
        )
        assert scored_rows and set(scored_rows) <= set(
            collect_rows(rescored_df, "video_id", "probability")
        )


class TestForecast:
    def test_error_is_at_most_half_of_median_baseline(
        self, spark, large_sample, tmp_path
    ):
        next_day_sql = """
            SELECT external_id, last(view_count ORDER BY fetched_at, id) FROM raw_metrics_snapshots
            WHERE source = 'youtube' AND view_count IS NOT NULL AND fetched_at > TIMESTAMPTZ '2024-01-30 00:00:00+00'
            GROUP BY ALL"""
        next_day_pdf = pd.DataFrame(
            collect_sql_rows(next_day_sql, large_sample),
            columns=["external_id", "views"],
        )
        joined_pdf = (
            queries.forecast_view_gain(spark, large_sample, tmp_path)
            .toPandas()
            .merge(next_day_pdf)
        )
        actual_log_gain = np.log1p(
            (joined_pdf["views"] - joined_pdf["last_views"]).clip(lower=0)
        )
        log_mae = (
            (np.log1p(joined_pdf["predicted_gain"]) - actual_log_gain).abs().mean()
        )
        assert log_mae <= (actual_log_gain - actual_log_gain.median()).abs().mean() / 2
        assert read_model_card(spark, tmp_path)["held_out_log_error"] == pytest.approx(
            log_mae, rel=0.5
        )

    def test_ignores_snapshots_after_cutoff(self, spark, awkward_data, tmp_path):
        snapshots_df = load(spark, awkward_data, "raw_metrics_snapshots")
        full_forecast = collect_rows(
            forecast_gains(snapshots_df, jan(30), tmp_path / "a")
        )
        cutoff_forecast = collect_rows(
            forecast_gains(
                snapshots_df.where(col("fetched_at") <= jan(30)),
                jan(30),
                tmp_path / "b",
            )
        )
        assert [row[:2] for row in full_forecast] == [
            row[:2] for row in cutoff_forecast
        ]
        assert [row[2] for row in full_forecast] == pytest.approx(
            [row[2] for row in cutoff_forecast]
        )
        assert all(0 <= gain < math.inf for *_, gain in full_forecast)

    def test_extrapolates_current_velocity_without_training_data(self, spark, tmp_path):
        points = [
            ("a", jan(1, 12), 100),
            ("a", jan(2), 150),
            ("new", jan(2), 7),
            ("stale", jan(1), 5),
        ]
        rows = [(n, "youtube", *point, 0, 0) for n, point in enumerate(points)]
        snapshots_df = table(spark, "raw_metrics_snapshots", rows)
        assert collect_rows(forecast_gains(snapshots_df, jan(2), tmp_path)) == [
            ("a", 150, pytest.approx(100)),
            ("new", 7, 0),
        ]
        assert not any(LinearRegressionModel.load(model_path(tmp_path)).coefficients)

    @pytest.mark.parametrize("n_examples", [5, 49, 50])
    def test_fits_regression_regardless_of_training_set_size_or_age(
        self, spark, tmp_path, n_examples
    ):
        day_and_views = [(-60, 100), (-59.5, 200), (-58.5, 201)]
        points = [
            (f"old{n}", jan(1, 12 + 24 * day), views)
            for n in range(n_examples)
            for day, views in day_and_views
        ]
        points += [("a", jan(1, 12), 100), ("a", jan(2), 200)]
        snapshots_df = table(
            spark,
            "raw_metrics_snapshots",
            [(n, "youtube", *point, 0, 0) for n, point in enumerate(points)],
        )
        ((_, _, gain),) = collect_rows(forecast_gains(snapshots_df, jan(2), tmp_path))
        assert 1 <= gain < 2
        assert read_model_card(spark, tmp_path)["n_training"] == n_examples
        assert any(LinearRegressionModel.load(model_path(tmp_path)).coefficients)


class TestProfiles:
    def test_clusters_are_compact_and_converged(self, spark, large_sample):
        videos_pdf = queries.cluster_video_profiles(spark, large_sample).toPandas()
        points, assignments = (
            videos_pdf[["log_velocity", "log_duration", "engagement"]].to_numpy(),
            videos_pdf["cluster_no"],
        )
        points = points / points.std(axis=0)
        assert set(assignments) == set(range(8))
        centroids = np.array(
            [points[assignments == cluster_no].mean(axis=0) for cluster_no in range(8)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.97
        assert (
            squared_distances[np.arange(len(points)), assignments].sum()
            <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
        )

    def test_clustering_is_independent_of_row_order_and_partitioning(self, spark):
        rng = random.Random(2)
        rows = [
            (f"v{n}", 1, rng.randrange(1, 999), rng.expovariate(0.1), rng.random() / 3)
            for n in range(300)
        ]
        original_df, reversed_df = (
            spark.createDataFrame(ordered_rows, MART_INPUTS)
            for ordered_rows in (rows, rows[::-1])
        )
        assert collect_rows(cluster_performance_profiles(original_df)) == collect_rows(
            cluster_performance_profiles(reversed_df.repartition(3))
        )

    @pytest.mark.parametrize("durations", [[60, 60, 60], [60, 60, 900]])
    def test_fewer_points_than_clusters(self, spark, durations):
        rows = [
            (f"v{n}", 1, duration, 2.0, 0.1) for n, duration in enumerate(durations)
        ]
        clusters = collect_rows(
            cluster_performance_profiles(spark.createDataFrame(rows, MART_INPUTS)),
            "cluster_no",
        )
        assert len(clusters) == 3 and len(set(clusters)) == len(set(durations))
