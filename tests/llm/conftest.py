import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_DOCUMENTS,
)
from tests.support import create_arrow_table, settings


@pytest.fixture(scope="session")
def corpus(data_dir, tmp_path_factory) -> str:
    """Write the smallest sample corpus and labels plus edge cases and return their directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    base_dir = data_dir / "sf0.001"
    edge_case_labels = [
        (9000, 1, 0),
        (9100, 1, 1),
        (9100, 0, 0),
        (9101, None, None),
        (None, 1, 1),
    ]
    edge_cases = {
        "documents": (EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA),
        "labels": (edge_case_labels, "doc_id bigint, quality int, toxic int"),
    }
    for name, (rows, schema) in edge_cases.items():
        extra_table = create_arrow_table(rows, StructType.fromDDL(schema))
        base_table = pq.read_table(base_dir / f"{name}.parquet").cast(
            extra_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_lookup(request, spark):
    with settings(spark, NO_BROADCAST_SETTINGS if request.param == "shuffled" else {}):
        yield
