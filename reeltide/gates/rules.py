"""Gate configuration. It is small enough to inline into the query plan as literals, so gating needs no join."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from reeltide.sources.dataset import load

LIST_NAMES = (
    "allowed_languages",
    "allowed_categories",
    "denied_categories",
    "required_topics",
    "niche_topics",
)

# Rules are maintained by hand. Tables with more distinct entries than this are not configuration and are rejected.
MAX_RULE_ENTRIES = 100_000


@dataclass(frozen=True)
class GateRules:
    """Category names by ID, keywords by topic in tie-break order, and the lists that the gates filter on."""

    categories: Mapping[str, str] = field(default_factory=dict)
    topics: Mapping[str, Sequence[str]] = field(default_factory=dict)
    allowed_languages: Sequence[str] = ("en",)
    allowed_categories: Sequence[str] = ()
    denied_categories: Sequence[str] = ()
    required_topics: Sequence[str] = ()
    niche_topics: Sequence[str] = ()

    def with_lists(self, **overrides: Iterable[str] | None) -> GateRules:
        """Return a copy with the given lists overridden. None keeps the configured list; an empty list clears it."""
        unknown_names = set(overrides) - set(LIST_NAMES)
        if unknown_names:
            raise ValueError(f"unknown gate lists: {', '.join(sorted(unknown_names))}")
        return replace(
            self,
            **{
                name: tuple(dict.fromkeys(values))
                for name, values in overrides.items()
                if values is not None
            },
        )

    @classmethod
    def from_tables(
        cls,
        lists_df: DataFrame,
        categories: DataFrame | None = None,
        keywords: DataFrame | None = None,
    ) -> GateRules:
        """Load the rules from the list entry, category and topic keyword tables in one small Spark job."""
        entries_df = lists_df.select(lit("list"), lit(0), "list_name", "entry")
        if categories is not None:
            entries_df = entries_df.union(
                categories.select(
                    lit("category"), lit(0), "category_id", "category_name"
                )
            )
        if keywords is not None:
            entries_df = entries_df.union(
                keywords.select(
                    lit("topic"), "topic_rank", "topic", explode("keywords")
                )
            )
        rows = (
            entries_df.toDF("kind", "rank", "name", "value")
            .dropna()
            .distinct()
            .take(MAX_RULE_ENTRIES + 1)
        )
        if len(rows) > MAX_RULE_ENTRIES:
            raise ValueError(
                f"the gate configuration has more than {MAX_RULE_ENTRIES} entries"
            )
        entries_by_kind: dict[str, dict[str, list[str]]] = {
            "list": {},
            "category": {},
            "topic": {},
        }
        for kind, _, name, value in sorted(rows):
            entries_by_kind[kind].setdefault(name, []).append(value)
        rules = cls(
            {key: names[0] for key, names in entries_by_kind["category"].items()},
            entries_by_kind["topic"],
        )
        return rules.with_lists(
            **{name: entries_by_kind["list"].get(name) for name in LIST_NAMES}
        )

    @classmethod
    def from_file(cls, path: str | Path) -> GateRules:
        """Load a TOML file in the format of ``starter_rules.toml``. Missing keys or a missing file use the defaults."""
        path = Path(path)
        return (
            cls(**tomllib.loads(path.read_text(encoding="utf-8")))
            if path.exists()
            else cls()
        )

    @classmethod
    def starter(cls) -> GateRules:
        """Load the built-in rules for a technology and productivity niche, using the platform's public categories."""
        return cls(
            **tomllib.loads(
                resources.files(__package__)
                .joinpath("starter_rules.toml")
                .read_text("utf-8")
            )
        )


def load_rules(spark: SparkSession, data_dir: str) -> GateRules:
    """Load the gate rules from the configuration tables in ``data_dir``."""
    tables = ("gate_lists", "video_categories", "topic_keywords")
    return GateRules.from_tables(*(load(spark, data_dir, name) for name in tables))


def load_niche_topics(spark: SparkSession, data_dir: str) -> Sequence[str]:
    """Load the channel's niche topics, which are used as search terms and as candidate labels for topic models."""
    return GateRules.from_tables(load(spark, data_dir, "gate_lists")).niche_topics
