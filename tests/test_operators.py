from __future__ import annotations

import operator
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from reeltide.operators import queries, reshape, values
from reeltide.operators import sql as statements
from reeltide.operators.components import connected_components
from reeltide.operators.ranking import deduplicate, earliest_per_key, latest_per_key
from reeltide.operators.series import Calendar, integer_series
from reeltide.operators.union import find_tables, union_by_name, union_tables
from tests.support import assert_matches_sql, jan, collect_rows, parametrize_with_sql


@parametrize_with_sql(queries, statements)
def test_query_matches_its_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)


def test_deduplication_preserves_whole_rows_including_nulls(spark):
    rows = [(1, "play", 1), (1, None, 2), (None, "a", 1), (None, "b", 3)]
    events_df = spark.createDataFrame(rows, "user int, event string, version int")
    latest_df = deduplicate(events_df, ["user"], [desc("version")])
    assert (
        collect_rows(latest_df)
        == collect_rows(latest_per_key(events_df, ["user"], ["version"]))
        == [(None, "b", 3), (1, None, 2)]
    )
    assert collect_rows(
        deduplicate(latest_df, ["user"], [desc("version")])
    ) == collect_rows(latest_df)
    assert collect_rows(earliest_per_key(events_df, ["user"], ["version"])) == [
        (None, "a", 1),
        (1, "play", 1),
    ]


class TestStacking:
    @pytest.fixture
    def relations(self, spark):
        return {
            "one": spark.createDataFrame(
                [(1, "ann", "pi"), (2, "bo", "e")], "id int, name string, lucky string"
            ),
            "two": spark.createDataFrame(
                [(1, "green", 7)], "ID int, `colour.name` string, lucky int"
            ),
        }

    def test_union_takes_column_order_and_type_from_first_occurrence(self, relations):
        union_df = union_by_name(relations)
        assert union_df.columns == [
            "source_relation",
            "id",
            "name",
            "lucky",
            "colour.name",
        ]
        assert collect_rows(union_df) == [
            ("one", 1, "ann", "pi", None),
            ("one", 2, "bo", "e", None),
            ("two", 1, None, "7", "green"),
        ]

    def test_union_applies_column_type_and_filter_options(self, relations):
        union_df = union_by_name(
            relations,
            include=["Id"],
            types={"ID": "string"},
            where="id = 1",
            source_column=None,
        )
        assert collect_rows(union_df) == [("1",), ("1",)]
        assert "name" not in union_by_name(relations, exclude=["NAME"]).columns

    @pytest.mark.parametrize(
        "options", [{"include": ["id"], "exclude": ["name"]}, {"include": ["absent"]}]
    )
    def test_union_rejects_invalid_options(self, relations, options):
        with pytest.raises(ValueError, match="column"):
            union_by_name(relations, **options)

    def test_finds_and_unions_catalog_tables_by_pattern(self, spark, tmp_path):
        spark.sql(f"CREATE DATABASE shards LOCATION '{tmp_path}'")
        for name, column in [
            ("events_1", "a"),
            ("events_2", "b"),
            ("events_2_old", "a"),
            ("my_events_3", "a"),
        ]:
            spark.range(1).toDF(column).write.saveAsTable(f"shards.{name}")
        assert find_tables(spark, "SHARD_", "EVENTS%", "%old") == [
            "shards.events_1",
            "shards.events_2",
        ]
        union_df = union_tables(spark, "shards", "events__")
        assert collect_rows(union_df) == [
            ("shards.events_1", 0, None),
            ("shards.events_2", None, 0),
        ]


class TestReshaping:
    @pytest.fixture
    def shirts(self, spark):
        rows = [
            ("S", "red", 1),
            ("S", "blue", 2),
            ("S", "blue's", 3),
            ("M", "red", 4),
            ("M", None, 5),
        ]
        return spark.createDataFrame(rows, "size string, colour string, price int")

    def test_pivot_fills_empty_cells_with_zero(self, shirts):
        pivoted_df = shirts.groupBy("size").agg(
            *reshape.pivot_cells("colour", ["red", "blue's", "Sea-Green"])
        )
        assert pivoted_df.columns == ["size", "red", "blues", "sea_green"]
        assert collect_rows(pivoted_df) == [("M", 1, 0, 0), ("S", 1, 1, 0)]

    def test_pivot_supports_custom_aggregate_and_comparison(self, shirts):
        pivot_exprs = reshape.pivot_cells(
            "price",
            [2, 9],
            F.max,
            operator.gt,
            "over_",
            "_max",
            col("price"),
            default=-1,
        )
        pivoted_df = shirts.groupBy("size").agg(*pivot_exprs)
        assert pivoted_df.columns == ["size", "over__2_max", "over__9_max"]
        assert collect_rows(pivoted_df) == [("M", 5, -1), ("S", 3, -1)]

    def test_unpivot_preserves_nulls_and_casts_booleans_to_strings(self, spark):
        schema = "id int, note string, n int, ok boolean"
        df = spark.createDataFrame([(1, "x", 5, True), (2, "y", None, None)], schema)
        unpivoted_df = reshape.unpivot(
            df, keep=["ID"], remove=["Note"], name_column="field"
        )
        assert unpivoted_df.columns == ["id", "field", "value"]
        assert collect_rows(unpivoted_df) == [
            (1, "n", "5"),
            (1, "ok", "true"),
            (2, "n", None),
            (2, "ok", None),
        ]

    def test_select_except_and_group_by_first(self, shirts):
        assert reshape.select_except(
            shirts, ["PRICE", "absent"], "a_", "_z"
        ).columns == ["a_size_z", "a_colour_z"]
        assert reshape.select_except(shirts, shirts.columns).columns == []
        assert collect_rows(reshape.group_by_first(shirts, 1).sum("price")) == [
            ("M", 9),
            ("S", 6),
        ]

    def test_only_empty_strings_become_null(self, spark):
        df = spark.createDataFrame(
            [("", " ", 0), ("a", "", None)], "a string, b string, n int"
        )
        assert collect_rows(reshape.empty_strings_as_null(df)) == [
            (None, " ", 0),
            ("a", None, None),
        ]
        assert collect_rows(reshape.empty_strings_as_null(df, ["b", "n"])) == [
            ("", " ", 0),
            ("a", None, None),
        ]


class TestSeries:
    def test_integer_series_starts_at_one(self, spark):
        assert collect_rows(integer_series(spark, 10)) == [(n,) for n in range(1, 11)]
        with pytest.raises(ValueError, match="at least 1"):
            integer_series(spark, 0)

    @pytest.mark.parametrize(
        ("unit", "end", "starts"),
        [
            ("day", jan(10), [jan(day) for day in range(1, 10)]),
            ("hour", jan(1, 2.5), [jan(1), jan(1, 1), jan(1, 2)]),
            ("month", jan(92), [jan(1), jan(32), jan(61)]),
        ],
    )
    def test_calendar_end_is_exclusive(self, spark, unit, end, starts):
        spine_df = Calendar(jan(1), end, unit).spine(spark)
        assert collect_rows(spine_df, f"date_{unit}") == [(start,) for start in starts]

    def test_calendar_rejects_end_before_start(self):
        with pytest.raises(ValueError, match="after"):
            Calendar(jan(2), jan(1))


class TestValues:
    @pytest.fixture
    def letters(self, spark):
        return spark.createDataFrame(
            list(enumerate(["g", "g", "g", None, "b", "a"])), "n int, letter string"
        )

    def test_sorts_by_descending_frequency_with_nulls_last_on_ties(self, letters):
        frequencies_df = values.values_by_frequency(letters, "letter")
        assert collect_rows(frequencies_df) == [
            (1, "g", 3),
            (2, "a", 1),
            (3, "b", 1),
            (4, None, 1),
        ]
        assert collect_rows(
            values.values_by_frequency(letters, "letter", "n > 1", limit=2)
        ) == [(1, "a", 1), (2, "b", 1)]

    def test_column_values_returns_python_list(self, letters):
        assert values.column_values(letters, "letter", 2) == ["g", "a"]
        assert values.column_values(letters, "letter", 3, order_by=F.max("n")) == [
            "a",
            "b",
            None,
        ]
        assert values.column_values(
            letters, "letter", 3, where="n < 0", default=["none"]
        ) == ["none"]

    def test_single_value_returns_default_only_for_empty_dataframe(self, letters):
        assert values.single_value(letters.orderBy(desc("n"))) == 5
        assert values.single_value(letters.filter("n < 0"), default=-1) == -1
        assert (
            values.single_value(letters.filter("n = 3").select("letter"), default="x")
            is None
        )

    def test_ordered_lists_preserve_null_positions(self, letters):
        lists_df = values.collect_ordered_lists(
            letters, [], [-col("n")], {"letters": "letter", "numbers": "n"}
        )
        assert collect_rows(lists_df) == [
            (["a", "b", None, "g", "g", "g"], [5, 4, 3, 2, 1, 0])
        ]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(900, 999)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)
    ] * 2

    components: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]

    actual_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert collect_rows(actual_df) == sorted(
        (node, min(component)) for component in components for node in component
    )
