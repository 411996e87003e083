from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from georollup.llm import bpe
from georollup.llm.__main__ import main
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import create_arrow_table


def test_pipeline_applies_every_stage(spark, tmp_path):
    bodies = [generate_text(seed, 200) for seed in range(12)]
    rows = [
        (i, f"kalo minu\n{body}", "xa", f"site{i:02}") for i, body in enumerate(bodies)
    ]
    # Document 20 is an exact duplicate only after the boilerplate line is removed from document 0.
    rows += [(20, bodies[0].upper(), None, "site00"), (21, "kalo minu", "xa", "site00")]
    rows += [
        (i, text, None, "site00")
        for i, text in enumerate([None, "1 2 3", "чужой язык"], 22)
    ]
    pq.write_table(
        create_arrow_table(rows, StructType.fromDDL(DOCUMENT_SCHEMA)),
        tmp_path / "documents.parquet",
    )

    result = bpe.decode(corpus_pipeline.run(spark, str(tmp_path))).collect()
    assert all(
        row.lossless and row.decoded.decode() == bodies[row.doc_id] for row in result
    )
    copy_counts = Counter(row.doc_id for row in result)
    # Twelve equal-sized sources weighted 5, 2 and 1 have sampling rates of 15/8, 6/8 and 3/8.
    assert all(copy_counts[i] in ((1, 2) if i % 3 == 0 else (0, 1)) for i in range(12))
    assert {0, 2} <= {copy_counts[i] for i in range(12)}


def test_intermediate_stages_preserve_schema_and_valid_documents(spark):
    docs = create_documents_df(spark, [(1, "some words", "en", "site", 10)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "unused")
        assert result.dtypes == docs.dtypes and result.collect() == docs.collect()


def test_cli_runs_job(spark, corpus, tmp_path):
    main(["document_fingerprints", corpus, f"{tmp_path}/prints.parquet"])
    assert len(read_parquet_rows(tmp_path, "prints")) == len(read_parquet_rows(corpus))
