"""Test top-k search against brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from growth_metrics.llm import queries
from growth_metrics.llm.search import SCORE_UNIT, build_index, search
from growth_metrics.llm.wand import ScoredShard, TopK
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    run_on_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir


def terms(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").lower()))


def brute_force_search(rows, query_rows, k):
    docs = [(doc_id, terms(text)) for doc_id, text in rows]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    mean_length = sum(counts.total() for _, counts in docs) / len(docs)

    def score_term(term, counts):
        idf = math.log1p((len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        return round(
            idf * 2.2 * counts[term] / (counts[term] + length_norm) * SCORE_UNIT
        )

    for query_id, text in query_rows:
        scored_docs = [
            (-sum(score_term(t, c) for t in terms(text) if t in c), n) for n, c in docs
        ]
        for rank, (neg_score, doc_id) in enumerate(
            sorted(hit for hit in scored_docs if hit[0])[:k], 1
        ):
            yield query_id, rank, doc_id, -neg_score / SCORE_UNIT


@pytest.fixture
def searched(documents, tmp_path):
    def run_search(rows, query_rows, **options):
        docs = with_conflicting_columns(documents(rows), "terms score rank")
        index = build_index(docs, str(tmp_path / "index"), postings_per_shard=1000)
        return search(index, documents(query_rows).toDF("query_id", "text"), **options)

    return run_search


def test_pruning_skips_most_documents_and_preserves_top_k():
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 201)
    scores = (
        rng.integers(1, 50, (200, 5000)) * (1 - np.log(term_probs)).astype(int)[:, None]
    )
    scores *= rng.random(scores.shape) < term_probs[:, None]
    term_ids, doc_indices = np.nonzero(scores)
    doc_ids = rng.permutation(5000)
    shard = ScoredShard(
        doc_ids,
        np.searchsorted(term_ids, np.arange(201)),
        doc_indices,
        scores[term_ids, doc_indices],
    )

    scored_count = match_count = 0
    for size in [1, 2, 3, 8, 30] * 10:
        query_terms = rng.choice(
            200, size, replace=False, p=term_probs / term_probs.sum()
        )
        top_k = TopK(10)
        scored_count += shard.search(query_terms, top_k)
        totals = scores[query_terms].sum(axis=0)
        assert (
            top_k.doc_ids.tolist()
            == doc_ids[np.lexsort((doc_ids, -totals))[:10]].tolist()
        )
        match_count += np.count_nonzero(totals)
    assert scored_count < match_count / 5


def test_merged_shards_and_query_blocks_match_brute_force(searched):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(300)]
    weights = [1 / n for n in range(1, 301)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60)))
        for _ in range(600)
    ]
    rows = [*zip(rng.sample(range(900), 900), texts + texts[:1] * 300, strict=True)]
    query_rows = [*rows[:25], (1000, "w0"), (1001, "W299, unheard")]
    assert_rows(
        searched(rows, query_rows, k=7, terms_per_block=250),
        brute_force_search(rows, query_rows, 7),
    )


def test_handles_edge_case_documents_and_queries(searched):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:5]),
        (10, LONG_TEXT),
        (11, "ÉTÉ—one"),
        (11, "ÉTÉ—one"),
    ]
    rows += [(-(2**63), "été"), (2**63 - 1, "Été")]
    query_rows = [(1, None), (2, ""), (3, "unheard"), (4, "été ONE one"), (5, "word7")]
    result_df = searched(
        [*rows, (None, "one")], [*query_rows, (5, "stop word7"), (None, "one")]
    )
    assert_rows(
        result_df, brute_force_search(rows, [*query_rows[:-1], (5, "stop word7")], 10)
    )


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_index_or_queries_return_no_rows(searched, rows, asked):
    assert searched(rows, asked).isEmpty()


def test_similar_documents_query_matches_reference_sql(spark):
    expected = run_on_documents(
        queries.SIMILAR_DOCUMENTS_SQL, sample_data_dir("sf0.01")
    )
    assert_rows(queries.similar_documents(spark, sample_data_dir("sf0.01")), expected)
