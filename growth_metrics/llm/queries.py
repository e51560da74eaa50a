"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables.

Queries that can be expressed in plain SQL have a DuckDB equivalent in a ``<NAME>_SQL`` constant.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics.llm import (
    chat,
    near_duplicates,
    packing,
    quality,
    search,
    secret_scan,
    segmentation,
    sharding,
    token_files,
    toxicity,
)
from growth_metrics.llm.frames import read_corpus_table
from growth_metrics.llm.minhash import Similarity
from growth_metrics.llm.tokenization import get_tokenizer_path
from growth_metrics.sources.scratch import scratch_path


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 128 shards and read them back with their slot and shard."""
    table = sharding.ShardTable.numbered(128)
    return sharding.write_shards(
        _read_documents(spark, data_dir), table, scratch_path(spark, "shards")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example and loss span for each assistant turn in ``conversations``."""
    return chat.expand_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def token_stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token stream and read back each document's offset, length and checksum."""
    path = scratch_path(spark, "token-stream")
    tokenizer = get_tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_stream(
        _read_documents(spark, data_dir), path, tokenizer, end_id=2
    )
    decoded = token_files.read_token_stream(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using an 85% Jaccard similarity threshold on five-word shingles."""
    return near_duplicates.find_near_duplicates(
        _read_documents(spark, data_dir), Similarity(percent=85)
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM split)
    WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id"""


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best segmentations of each document, verified by round-trip decoding."""
    model_path = get_tokenizer_path("piece_bpe_32k.model")
    return segmentation.best_segmentations(
        _read_documents(spark, data_dir), model_path, n_best=4
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base-rule spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_holdout = toxicity.is_held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_holdout))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each ``doc_id`` divisible by 100."""
    docs = _read_documents(spark, data_dir)
    index = search.build_index(docs, scratch_path(spark, "search-index"))
    queries = docs.filter("doc_id % 100 = 0").select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(index, queries, k=10)


SIMILAR_DOCUMENTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN\pM]+') AS terms,
           len(terms) / avg(len(terms)) OVER () AS relative_length, count(*) OVER () AS n
    FROM documents),
postings AS (
    SELECT *, count(*) AS tf
    FROM (SELECT * EXCLUDE terms, unnest(terms) AS term FROM split) GROUP BY ALL),
scored AS (
    SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS df,
           ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * relative_length)) AS weight
    FROM postings),
totals AS (
    SELECT asked.doc_id AS query_id, scored.doc_id,
           sum(round(weight * {search.SCORE_UNIT})) / {search.SCORE_UNIT} AS score
    FROM postings asked JOIN scored USING (term) WHERE asked.doc_id % 100 = 0 GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM totals QUALIFY rank <= 10"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, calibrated per language."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    results = quality.apply_quality_rules(
        docs, quality.calibrate_thresholds(docs, labels), ["doc_id"]
    )
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    return results.select("doc_id", *signal_cols, "base_failed", "kept", violations)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    tokenizer = get_tokenizer_path("word_bpe_49k.json")
    return packing.pack_documents(
        _read_documents(spark, data_dir), tokenizer, end_id=1
    ).placements()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
