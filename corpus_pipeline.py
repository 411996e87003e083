"""Build a tokenized training mix from raw documents in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

Each stage takes the Spark session, the previous stage's output and the source directory.
All but the last return the columns in ``COLUMNS`` and ignore any others. The stages handle null
ids, languages and sources, duplicate rows and texts of any length. Empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from georollup.llm import bpe
from georollup.llm.boilerplate import drop_boilerplate
from georollup.llm.corpus import read_documents, text_or_empty
from georollup.llm.language import fit_languages, identify_languages
from georollup.llm.mixing import replicate_rows, plan_mix
from georollup.llm.simhash import drop_near_duplicates
from georollup.scratch import materialize
from georollup.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop texts that match no language.

    Null texts and texts without letters are also dropped. Unlabelled documents can still be kept.
    """
    return identify_languages(docs, fit_languages(docs)).filter("kept").select(*COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that lose all their words.

    If an entire article is duplicated across many sources, one copy is kept.
    """
    return drop_boilerplate(docs.select(*COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word share. Copies keep the original id."""
    return replicate_rows(plan_mix(docs.select(*COLUMNS))).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether the round trip is lossless. Null text has no tokens."""
    return bpe.encode_and_decode(docs).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
