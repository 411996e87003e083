import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from georollup.llm.corpus import read_documents
from tests.support import assert_rows, settings


@pytest.mark.parametrize("group_rows, rewritten", [(100, True), (5, False)])
def test_rewrites_corpus_only_when_not_splittable(
    spark, tmp_path, monkeypatch, group_rows, rewritten
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    # Use random synthetic text so that the file does not compress.
    texts = [random.Random(seed).randbytes(50_000).hex() for seed in range(100)]
    table = pa.table({"doc_id": range(100), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet", row_group_size=group_rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3m"}):
        docs = read_documents(spark, str(tmp_path))
        assert docs.select(spark_partition_id()).distinct().count() >= 3
    assert all((str(tmp_path) not in file) == rewritten for file in docs.inputFiles())
    assert_rows(docs, list(enumerate(texts)))
