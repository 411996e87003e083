"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from georollup.session import BROADCAST_ROWS
from tests.support import assert_rows, create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

#: Forces every lookup to use a multi-partition shuffle join, even for small inputs.
NO_BROADCAST_SETTINGS = {
    BROADCAST_ROWS.setting: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

#: Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc key value occurrences _hot _salt fields size Score kept copies target position document "
    "fingerprint token_ids decoded line site sites terms place rows row label toxic grade words "
    "count col pos weight level threshold trace rejected_by lang_pred scan a.b c`d"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu wa"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "Two WORDS",
    "12345 !!! ...",
    "a\x00b\x1cc\x85d\xa0e\u2028f\u3000g",
    "É İstanbul ΣΊΣΥΦΟΣ ǅ e\u0301 日本語のテキスト 🏨🏨🏨",
    "<|endoftext|> it's they'll   spaces\r\n\r\nand\ttabs  ",
    "same line\nsame line\n\n\nsame line\r\n same line",
    "go go go go go",
    "CC BY cc by; ALL rights\nreserved. General-Public-License",
    "x" * 100_000,
    generate_text(1, 40_000),
)

#: All edge-case texts, plus a duplicate row, a duplicate ID, null and extreme IDs, and a null row.
EDGE_CASE_DOCUMENTS = (
    *[
        (n, text, "en" if n % 2 else None, f"site{n % 3}")
        for n, text in enumerate(EDGE_CASE_TEXTS, 9000)
    ],
    *[(9100, generate_text(2, 80), "en", "site0")] * 2,
    (9101, generate_text(3, 80), "en", None),
    (9101, generate_text(4, 80), "en", "Zebra"),
    (None, generate_text(5, 80), "en", "\U0001f3e8"),
    (None, generate_text(2, 80), None, "\uffee"),
    (-(2**63), generate_text(6, 80), "en", ""),
    (2**63 - 1, generate_text(6, 80), "en", "site1"),
    (None, None, None, None),
)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def read_parquet_rows(corpus_dir: str | Path, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def assert_matches_sql(result: DataFrame, corpus_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
