"""Test secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re

import pytest

from growth_metrics.llm import frames, queries
from growth_metrics.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from growth_metrics.llm.trigram_index import build_index, candidate_blocks
from growth_metrics.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, trigram_query
from tests.llm.corpus import EDGE_CASE_ROWS, sample_rows, with_conflicting_columns
from tests.support import assert_rows, get_final_plan, collect_rows, sample_data_dir

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "paſſword",
        "secret",
        "to\u212aen",
    ),
    *(
        "=",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "hunter2!",
        HEX,
        HEX[:23],
    ),
    *(
        "AKIA",
        "AKIA" + "X" * 16,
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 10,
        "sk_live_" + "x" * 16,
    ),
    *("AIza" + "x" * 35, " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx", "db://me:madeup@host"),
    *("Authorization: Bearer " + "x" * 16, "-----BEGIN PRIVATE KEY-----\nxxxx\n"),
    "-----END PRIVATE KEY-----",
]
# Unoptimized versions of the base rules, with all minimum lengths checked after matching.
PLAIN_RULES = [
    RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
]


def reference_scan(text, rules=(*PLAIN_RULES, *FORMAT_RULES)):
    def get_span_start(match, rule):
        return match.start() if rule.kind == "assign" else match.start(rule.group)

    return sorted(
        (get_span_start(match, rule), rule_index, match.end(rule.group), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def assert_matches_reference_scan(result_df, rows):
    spans = collect_rows(result_df.select("doc_id", "secrets"))
    assert_rows(
        [
            (doc_id, [tuple(span.values()) for span in secrets])
            for doc_id, secrets in spans
        ],
        [(doc_id, reference_scan(text)) for doc_id, text in rows],
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    alternatives = AnyOf(frozenset({"abc", "abd"}))
    assert trigram_query(r"ab(c|d)\d+xyz") == AllOf(frozenset({alternatives, "xyz"}))
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "(abc)?", "abc|d", r"\p{L}abc", "ab[c-e&&d]", "ab[c[d]]e", r"ab\vc", "ééé"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def make_pattern(depth):
        if not depth:
            return rng.choice(
                ["a", "b", "C", "ab", "abC", "[ab]", "[^a]", ".", "(?=a)", r"\b"]
            )
        left = make_pattern(depth - 1)
        right = make_pattern(depth - 1)
        quantifier = rng.choice(["?", "*", "+", "{2}", "{2,3}", "{4,}"])
        return rng.choice(
            [left + right, left + right, f"(?:{left}|{right})", f"({left}){quantifier}"]
        )

    texts = ["".join(rng.choices("aabbC", k=rng.randrange(9))) for _ in range(200)]
    rejected_count = 0
    for regex in (make_pattern(3) for _ in range(500)):
        query = trigram_query(regex)
        rejected = [text for text in texts if not matches_query(query, text)]
        assert not any(re.search(regex, text) for text in rejected), regex
        rejected_count += len(rejected)
    assert rejected_count > 10_000


@pytest.mark.parametrize("broadcast_limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_spans_match_full_scan(documents, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))))
        for n in range(-700, 700)
    ]
    rows += [*EDGE_CASE_ROWS, (None, "token=abcdefg"), (22, "token=token: abcdefg")]
    rows += [(800, "é" * 32_767 + "token=abcdefg"), (801, "😀 token=abcdefg" * 20_000)]
    assert {span[-1] for _, text in rows for span in reference_scan(text)} == {
        rule.kind for rule in RULES
    }
    assert_matches_reference_scan(
        find_secrets(
            with_conflicting_columns(documents(rows), "block bits Secrets data")
        ),
        rows,
    )


def test_prebuilt_full_index_supports_any_rule(documents):
    rows = [(0, "token=abcdefg"), (1, "a tok en"), (65, "oke ken tok"), (130, None)]
    index = build_index(documents(rows))
    queries = [trigram_query("token"), trigram_query("tok en|xyz")]
    assert_rows(candidate_blocks(index, queries), [(0, [0b01, 0b10]), (1, [0b10, 0])])
    assert_matches_reference_scan(find_secrets(documents(rows), index=index), rows)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(documents):
    cases = {
        f'😀 token = "x{HEX}y"\ufeff{HEX}': '😀 token = "[SECRET]"\ufeff[SECRET]',
        f"{HEX} is db://me:madeup@host": "[SECRET] is db://me:[SECRET]@host",
        "token: short": "token: short",
        None: None,
    }
    docs = with_conflicting_columns(documents(enumerate(cases)), "secrets")
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df, [(*row, "mine", "mine") for row in enumerate(cases.values())]
    )
    assert redact_secrets(documents([])).isEmpty()


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(
    spark, documents, tmp_path
):
    # These credentials are fake.
    cases = {
        '😀 Token = "abcdef"': (1, 0, 0, "assign:2:17"),
        "password=short": (0, 0, 0, ""),
        "token=no secret:abcdef": (1, 0, 0, "assign:9:22"),
        f"api_key={HEX}": (1, 0, 1, "assign:0:40,hex:8:40"),
        "passwd=AKIA" + "X" * 16: (1, 1, 0, "assign:0:27,access:7:27"),
    }
    documents(enumerate(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_secret_spans_query_hashes_base_spans_without_python_udfs(spark):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)

    expected = []
    for doc_id, text in sample_rows("documents", ["doc_id", "text"]):
        counts = (len(reference_scan(text, [rule])) for rule in PLAIN_RULES)
        digest = hashlib.sha256(
            format_spans(reference_scan(text, PLAIN_RULES)).encode()
        ).hexdigest()
        expected.append((doc_id, *counts, digest, format_spans(reference_scan(text))))
    result_df = queries.secret_spans(spark, sample_data_dir("sf0.01"))
    assert_rows(result_df, expected)
    assert not re.search("Python|Arrow", get_final_plan(result_df))
