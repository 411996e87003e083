import random
from itertools import combinations

import pytest
import xxhash

from georollup.llm.reports import near_duplicates
from georollup.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    create_documents_df,
    documents_from_texts,
    physical_plan,
    generate_text,
    split_words,
    read_parquet_rows,
)
from tests.support import assert_rows, create_df, settings


def reference_simhash(text, width=3):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows, width=3, distance=2):
    """Return each row's ID, fingerprint and connected component by comparing all pairs."""
    fingerprints = [reference_simhash(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= distance:
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    member_ids = [
        [
            i
            for (i, _), row_label in zip(rows, labels)
            if row_label == label and i is not None
        ]
        for label in labels
    ]
    return [
        (i, fp, min(ids, default=None))
        for (i, _), fp, ids in zip(rows, fingerprints, member_ids)
    ]


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_groups_match_brute_force_reference(spark, corpus, any_lookup):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_parquet_rows(corpus)]
    )
    assert_rows(
        near_duplicates(spark, corpus),
        [(i, f"{fp:016x}", component) for i, fp, component in expected],
    )


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(7, 700).split()
    texts = [" ".join(words[start : start + 600]) for start in range(60)]
    expected = reference_groups(list(enumerate(texts)), width=2, distance=4)
    assert (expected[0][1] ^ expected[-1][1]).bit_count() > 4 and expected[-1][2] == 0
    result = near_duplicate_groups(
        documents_from_texts(spark, texts), shingle_words=2, max_distance=4
    )
    assert_rows(result, [(i, signed(fp), component) for i, fp, component in expected])


@pytest.mark.parametrize(
    "distance, shared_blocks, bucket_rows",
    [(2, 3, 256), (2, 3, 1), (3, 1, 20), (0, 3, 1)],
)
def test_splits_oversized_buckets_without_losing_pairs(
    spark, distance, shared_blocks, bucket_rows
):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    variable_positions = [0, 5, 10, 25, 30, 31, 50, 55, 62, 63]
    fingerprints = {rng.getrandbits(64) for _ in range(50)} | {0, 1, 2**63, 2**64 - 1}
    for positions in [variable_positions, range(64)] * 150:
        fingerprints.add(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(positions, rng.randrange(5)))
        )
    expected_pairs = [
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = create_df(
        spark, [(signed(fp),) for fp in fingerprints], "fingerprint bigint"
    )
    assert_rows(
        find_near_duplicate_pairs(
            fingerprints_df, distance, shared_blocks, bucket_rows
        ).distinct(),
        expected_pairs,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 60) for seed in range(4))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b, "en"),
        (7, text_b, "de"),
        (7, text_c),
    ]
    rows += [(None, text_d), (None, text_d), (9, None), (8, " "), (8, "")]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "trim(text)"
    )
    assert_rows(
        deduplicated_df,
        [(3, text_a.upper()), (7, text_b), (7, text_c), (None, text_d), (8, "")],
    )


def test_deduplication_shuffles_texts_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            drop_near_duplicates(
                documents_from_texts(spark, ["one text", "another text"])
            )
        )
    # The other exchange shuffles the keys of the retained rows.
    assert plan.count("Exchange hashpartitioning") == 2 and "1, Partial" in plan
