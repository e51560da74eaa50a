"""Small test corpora and helpers. All text here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import sample_data_dir

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "It's 2,048.50: DON'T  stop\n\nNow\n \n\tthen\r\nend. ",
    "Ünïcödé ÀB×÷, ΟΔΟΣ İi ǅ e\u0301 =\u0338 漢字。かな 😀\u200d👍 ﬁn",
    "a\u00a0 b \u2003\u3000 c\u0085 d\u2028\ne\u180e f\x1c g\x00h \ufeffi",
    "<|endoftext|> x<|endoftext|>y </s> ▁mark▁ \\n",
]
LONG_TEXT = " ".join(f"word{n % 5003}" for n in range(300_000))
# Covers null and duplicate IDs, duplicate rows, ties, min/max IDs and a text longer than one slice.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((None, "no id"), (None, None), (20, "twice"), (20, "twice"), (21, "twice")),
    *((22, "one id"), (22, "two texts"), (-(2**63), "least"), (2**63 - 1, "most")),
    (30, LONG_TEXT),
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def random_edge_case_texts(count: int) -> list[str]:
    """Generate short random strings from the characters in ``EDGE_CASE_TEXTS``."""
    rng = random.Random(0)
    characters = "".join(EDGE_CASE_TEXTS[1:]) + " \n" * 20
    return ["".join(rng.choices(characters, k=rng.randrange(30))) for _ in range(count)]


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal "mine"."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in [*names.split(), "a.`b c"])
    )


def sample_rows(
    name: str, columns: Sequence[str], scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(
        f"{sample_data_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def run_on_documents(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(query).to_arrow_table()


def rows_to_arrow_table(rows: Iterable[Sequence], **types: str) -> pa.Table:
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types.items()))
