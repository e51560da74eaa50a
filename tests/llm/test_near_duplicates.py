"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from growth_metrics.llm import crowds, minhash, queries
from growth_metrics.llm.components import connected_components
from growth_metrics.llm.lsh_forest import Forest, search_forest
from growth_metrics.llm.minhash import Similarity
from growth_metrics.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    run_on_documents,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, collect_rows, sample_data_dir


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(rows, threshold_pct):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    roots = reference_connected_components(sets, edges)
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def apply_random_edits(rng, words, n_edits):
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited_words[index] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


def make_near_duplicate_corpus():
    """Build near duplicates above and below the threshold, and texts that share only boilerplate."""
    rng = random.Random(7)
    base_a = random_words(rng, 130)
    base_b = random_words(rng, 70)
    boilerplate = random_words(rng, 80)
    texts = [
        apply_random_edits(rng, base_a, rng.choice([1, 2, 2, 3, 4])) for _ in range(300)
    ]
    texts += [
        apply_random_edits(rng, base_b, rng.choice([0, 1, 2])) for _ in range(120)
    ]
    texts += [
        " ".join(boilerplate + random_words(rng, rng.randint(3, 30)))
        for _ in range(150)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_dense_clusters_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(crowds, "TEXTS_PER_BLOCK", 60)
    monkeypatch.setattr(crowds, "SHINGLES_PER_BUCKET", 5000)
    rows = make_near_duplicate_corpus()
    result = find_near_duplicates(documents(rows), Similarity(percent=85))
    assert_rows(result, brute_force_deduplicate(rows, 85))


def test_handles_edge_case_rows_and_threshold_boundary(documents):
    numbers = [str(n) for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "É",
        "é",
        LONG_TEXT,
        f"{LONG_TEXT} more",
    ]
    texts += [" ".join(numbers), " ".join(numbers[:84]), " ".join(numbers[21:])]
    rows = [*enumerate(texts), (3, "one"), (-(2**63), "a b"), (2**63 - 1, "A\tB")]
    docs = with_conflicting_columns(
        documents([*rows, (None, "one")]), "node kept root fingerprint"
    )
    expected = brute_force_deduplicate(rows, 80)
    assert [row[2] for row in expected[22:25]] == [22, 22, 24]
    assert_rows(find_near_duplicates(docs), [*expected, (None, 1, None, True)])


def test_keeps_one_document_per_group_and_preserves_columns(documents):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "a b"),
        (3, "own"),
        (4, None),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(documents(rows), "kept component_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, "a b"), (3, "own"), (4, None), (None, "a b")]
    assert_rows(deduplicated, [(*row, *["mine"] * 3) for row in expected])


def test_empty_input_produces_no_groups(documents):
    assert find_near_duplicates(documents([])).isEmpty()


def test_candidate_pairs_scale_linearly_and_connect_dense_cluster(frame):
    rng, similarity = random.Random(2), Similarity()
    forest = Forest.reaching(similarity)
    base = random_words(rng, 400)
    sets = minhash.compute_shingle_sets(
        pa.array([apply_random_edits(rng, base, 2) for _ in range(2000)]), 5
    )
    signatures = minhash.compute_signatures(*sets, forest.signature_length)
    rows = [
        (node, 396, signature.tobytes()) for node, signature in enumerate(signatures)
    ]
    signatures_df = frame(rows, node="int64", n_shingles="int64", signature="binary")
    pairs = collect_rows(search_forest(signatures_df, forest, similarity)[0])
    assert len(pairs) < 8 * 2000
    assert len(set(reference_connected_components(range(2000), pairs).values())) == 1


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [" ".join(map(str, range(start, start + 904))) for start in (0, 100)]
    sig_a, sig_b = minhash.compute_signatures(
        *minhash.compute_shingle_sets(pa.array(texts), 5), 10_000
    )
    assert np.mean(sig_a == sig_b) == pytest.approx(0.8, abs=0.015)
    assert (sig_a == sig_b).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.035
    )


def test_finds_connected_components_spanning_partitions(frame, with_settings):
    rng = random.Random(3)
    nodes = rng.sample(range(700), 700)
    edges = [*pairwise(nodes[:200]), *((nodes[200], leaf) for leaf in nodes[201:400])]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(200)]
    rng.shuffle(edges)
    with with_settings({"spark.sql.shuffle.partitions": "3"}):
        result = connected_components(
            frame(edges, node="int64", other="int64"), links_per_task=60
        )
    roots = reference_connected_components(nodes, edges)
    assert_rows(result, [(node, root) for node, root in roots.items() if node != root])


def test_query_matches_reference_sql(spark):
    expected = run_on_documents(
        queries.NEAR_DUPLICATE_GROUPS_SQL, sample_data_dir("sf0.01")
    )
    assert_rows(
        queries.near_duplicate_groups(spark, sample_data_dir("sf0.01")), expected
    )


def test_keeps_one_row_per_group_with_duplicate_ids(documents):
    rng = random.Random(7)
    text_a, text_b, text_c = (" ".join(random_words(rng, 100)) for _ in range(3))
    expected = [(1, text_a), (2, text_b), (4, ""), (None, text_a), (None, text_a)]
    duplicates = [*[(1, text_a)] * 50, (2, text_a), (4, ""), (5, text_b), (5, text_b)]
    tied_rows = [(3, text_c), (3, f"{text_c} again")]
    docs = with_conflicting_columns(
        documents(duplicates + expected + tied_rows), "row content root"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual = collect_rows(deduplicated.select("doc_id", "text"))
    assert_rows([row for row in actual if row not in tied_rows], expected)
    assert sum(row in tied_rows for row in actual) == 1
