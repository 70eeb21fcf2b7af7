from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

from reeltide.quality.profile import profile_payloads
from reeltide.quality.queries import profile_payload_fields
from tests.support import jan, collect_rows, collect_sql_rows, table

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
}


def walk_json(path: str, value: object) -> Iterator[tuple[str, str]]:
    yield path, JSON_TYPE_NAMES.get(type(value), "null")
    for key, member in value.items() if isinstance(value, dict) else ():
        yield from walk_json(f"{path}.{key}", member)
    for element in value if isinstance(value, list) else ():
        yield from walk_json(f"{path}[]", element)


def reference_profile(documents: list[tuple]) -> list[tuple]:
    occurrences = defaultdict(list)
    doc_counts = Counter(source for _, source, *_ in documents)
    for _, source, _, fetched_at, payload in documents:
        try:
            field_counts = Counter(
                walk_json("$", json.loads(payload, parse_constant=int))
            )
        except ValueError:
            field_counts = {("$", "invalid"): 1}
        for field, n_values in field_counts.items():
            occurrences[source, *field].append((n_values, fetched_at))
    stats = (
        (key, *zip(*entries, strict=True))
        for key, entries in sorted(occurrences.items())
    )
    return [
        (*key, sum(n), len(n), len(n) / doc_counts[key[0]], min(times), max(times))
        for key, n, times in stats
    ]


def test_profile_matches_reference_implementation(spark, data_dir):
    assert collect_rows(profile_payload_fields(spark, data_dir)) == reference_profile(
        collect_sql_rows("FROM raw_content", data_dir)
    )


def test_profiles_edge_case_and_malformed_payloads(spark):
    # All payloads are synthetic, including the invalid ones.
    valid = [
        "null",
        " 5 ",
        '"5"',
        "false",
        "[]",
        "{}",
        '[[1, null], [[]], {"a": [true]}]',
        "[" * 200 + "]" * 200,
    ]
    valid += [
        '{"a": {"b": 1}, "a": "last"}',
        '{"a.b": 1, "a": {"b": 2}}',
        '{"": 1, "A b": 2, "\\u00e9\\n": -1e999}',
    ]
    valid += [f'{{"big": {"9" * 60}, "small": 1e-400, "text": "{{[", "none": null}}']
    invalid = [
        "",
        " ",
        "{",
        "{} x",
        "1, 2",
        "1]",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "01",
        '"a\nb"',
        "nul",
    ]
    documents = [
        (n, "ab"[n % 2], str(n), jan(1 + n), payload)
        for n, payload in enumerate((valid + invalid) * 2)
    ]
    assert collect_rows(
        profile_payloads(table(spark, "raw_content", documents))
    ) == reference_profile(documents)
