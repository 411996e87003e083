import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from georollup.llm.mixing import replicate_rows, plan_mix
from georollup.llm.reports import source_mix
from tests.llm.corpora import create_documents_df, split_words, read_parquet_rows
from tests.support import assert_rows


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * budget_per_weight for name, weight in weights.items()
            }
        for name in over_cap:
            targets[name] = 3.0 * sizes[name]
            del weights[name]


def test_sizes_and_targets_match_reference(spark, corpus, any_lookup):
    rows = [
        (r["doc_id"], r["source"], len(split_words(r["text"])))
        for r in read_parquet_rows(corpus)
    ]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = reference_targets(sizes)
    mix_df = source_mix(spark, corpus)
    assert_rows(
        mix_df.select("doc_id", "size", "source_size", "target"),
        [
            (doc_id, size, sizes[source], targets[source])
            for doc_id, source, size in rows
        ],
    )
    for row in mix_df.filter("size > 0").collect():
        rate = row.target / row.source_size
        assert row.taken / row["size"] in (math.floor(rate), math.ceil(rate))


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 2, "b": 10, "c": 88, "empty": 0, None: 20}
    docs = create_documents_df(
        spark, [(1, "w " * size, None, name) for name, size in sizes.items()]
    )
    plan_df = plan_mix(docs, {"a": 6, "b": 1, "c": 1, "empty": 1, None: 1, "absent": 9})
    assert_rows(
        plan_df.select("source", "target"),
        [("a", 6.0), ("b", 30.0), ("c", 42.0), ("empty", 0.0), (None, 42.0)],
    )
    assert_rows(replicate_rows(plan_mix(docs, {"a": 1})).select("source"), [("a",)] * 3)


def test_mix_approximates_targets_and_is_deterministic_per_seed(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "string(id % 3) AS source")

    def count_copies(df, seed):
        mix_df = replicate_rows(
            plan_mix(df, size=lit(1), budget_share=0.8, seed=seed, attempts=1)
        )
        return Counter((row.source, row.doc_id) for row in mix_df.collect())

    baseline = count_copies(docs, seed=0)
    source_counts = Counter(source for source, _ in baseline.elements())
    assert source_counts == pytest.approx({"0": 6000, "1": 2400, "2": 1200}, abs=120)
    assert (
        baseline
        == count_copies(docs.repartition(5), seed=0)
        != count_copies(docs, seed=1)
    )


def test_small_sources_with_uneven_document_sizes_approximate_targets(spark, data_dir):
    mix_df = source_mix(spark, str(data_dir / "sf0.01"))
    target_ratios = (
        mix_df.groupBy("source").agg(F.sum("taken") / F.max("target")).collect()
    )
    assert all(0.9 < ratio < 1.1 for _, ratio in target_ratios)
    assert_rows(source_mix(spark, str(data_dir / "sf0.01")), mix_df.collect())


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(create_documents_df(spark, []), weights)
