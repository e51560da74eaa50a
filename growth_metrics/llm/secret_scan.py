"""Secret detection and redaction using only Spark SQL functions.

Each rule's regex is converted to a trigram query. A trigram index prefilters the documents, so the
regex only runs on candidates. Rules with no required trigrams run on every document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.llm.frames import (
    NARROW_ROW_BYTES,
    column,
    join_lookup,
    exclude_column_names,
    unique_column_name,
)
from growth_metrics.llm.trigram_index import (
    doc_bitmask,
    doc_block_id,
    build_index,
    candidate_blocks,
)
from growth_metrics.llm.trigram_queries import MATCH_ALL, trigram_query, trigrams_of

_SPANS_TYPE = "array<struct<start:int,rule:int,end:int,kind:string>>"
_UTF_32_BOM = b"\x00\x00\xfe\xff"
# Size of a 64-bit array element plus its null bit, rounded up.
_BYTES_PER_BITMAP = 9


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex and the capture ``group`` that contains the secret.

    The regex must not match the empty string, and the group must end the match; use a lookahead for
    trailing context. Matches are leftmost and non-overlapping. Those with a secret shorter than
    ``min_length`` are then dropped. A span covers only the secret unless ``whole_match`` is set,
    which also includes the matched prefix, such as the key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to sensitive key names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of other common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +([A-Za-z0-9._~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` column of spans, sorted by (``start``, ``rule``, ``end``, ``kind``).

    Offsets are zero-based and in code points, ``end`` is exclusive, and ``rule`` is an index into
    ``rules``. Spans from different rules may overlap. Null or empty text has no spans. All rows are
    returned, and rows with a null id are scanned with every rule. ``index`` is an optional prebuilt
    trigram index of ``docs``.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule, query in queries.items() if query != MATCH_ALL]
    doc_id = F.col("doc_id")
    block_col = unique_column_name(docs, "block")
    bitmaps_col = unique_column_name(docs, "bits")
    df = docs
    if indexed_rules:
        if index is None:
            index = build_index(docs, set().union(*map(trigrams_of, queries.values())))
        candidates = candidate_blocks(index, [queries[rule] for rule in indexed_rules])
        df = docs.withColumn(block_col, doc_block_id(doc_id))
        row_bytes = NARROW_ROW_BYTES + _BYTES_PER_BITMAP * len(indexed_rules)
        df = join_lookup(
            df, candidates.toDF(block_col, bitmaps_col), block_col, "left", row_bytes
        )

    def is_candidate(rule: Rule) -> Column:
        if rule not in indexed_rules:
            return F.lit(True)
        bitmap = F.zeroifnull(F.col(bitmaps_col)[indexed_rules.index(rule)])
        return doc_id.isNull() | (bitmap.bitwiseAND(doc_bitmask(doc_id)) != 0)

    text = F.col("text")
    empty = F.array().cast(_SPANS_TYPE)
    spans = (
        F.when(
            is_candidate(rule) & text.rlike(rule.pattern), _spans(text, rule, i)
        ).otherwise(empty)
        for i, rule in enumerate(rules)
    )
    passthrough_cols = map(column, exclude_column_names(docs.columns, ["secrets"]))
    return df.select(
        *passthrough_cols, F.sort_array(F.concat(empty, *spans)).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``placeholder``.

    The prefix before a secret, such as its key name, is preserved. Null texts stay null.
    """
    rules = [replace(rule, whole_match=False) for rule in rules]
    backup_col = unique_column_name(docs, "secrets")
    renamed = docs.withColumnRenamed("secrets", backup_col)
    text = F.when(
        F.size("secrets") > 0,
        _redact_spans(F.col("text"), F.col("secrets"), placeholder),
    )
    redacted = find_secrets(renamed, rules).withColumn("text", F.coalesce(text, "text"))
    return redacted.drop("secrets").toDF(*docs.columns)


def _spans(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Return a rule's spans, computing offsets as a cumulative sum of gap and match lengths."""
    pattern = F.lit(rule.pattern)
    parts = F.struct(
        F.split(text, rule.pattern).alias("gaps"),
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secrets"),
    )

    def locate_matches(parts: Column) -> Column:
        span_texts = parts.matches if rule.whole_match else parts.secrets

        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                end - F.length(span_texts[i]), F.lit(rule_idx), end, F.lit(rule.kind)
            )
            return F.when(F.length(parts.secrets[i]) >= rule.min_length, span)

        deltas = F.transform(
            parts.matches, lambda m, i: F.length(parts.gaps[i]) + F.length(m)
        )
        return F.transform(
            _prefix_scan(deltas, lambda acc, x: acc + x), build_span
        ).cast(_SPANS_TYPE)

    return F.filter(_let(parts, locate_matches), lambda span: span.isNotNull())


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the text outside the spans, using ``placeholder`` as the separator.

    UTF-32 is fixed-width, so each slice can be taken without scanning the preceding text.
    """
    parts = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0).alias("covered"),
        F.array_append(spans["start"], F.length(text)).alias("stops"),
    )

    def extract_gaps(parts: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            encoded = F.substring(parts.wide, 4 * start + 1, 4 * (stop - start))
            return F.when(
                start <= stop, F.decode(F.concat(F.lit(_UTF_32_BOM), encoded), "UTF-32")
            )

        return F.zip_with(parts.covered, parts.stops, slice_text)

    return F.array_join(_let(parts, extract_gaps), placeholder)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of a non-empty integer array with ``combine``, starting from 0.

    Appending copies the array, so values are processed in chunks of size sqrt(n).
    """

    def scan_chunk(results: Column, chunk: Column) -> Column:
        def append(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        chunk_results = F.aggregate(chunk, F.slice(results, -1, 1), append)
        return F.concat(results, F.slice(chunk_results, 2, F.size(chunk)))

    def scan(values: Column) -> Column:
        chunk_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), chunk_size)
        chunks = F.transform(starts, lambda start: F.slice(values, start, chunk_size))
        return F.slice(
            F.aggregate(chunks, F.array(F.lit(0)), scan_chunk), 2, F.size(values)
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a nested lambda uses it."""
    return F.transform(F.array(value), body)[0]
