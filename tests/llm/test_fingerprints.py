import math
import re
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import col

from georollup.llm.fingerprints import (
    LexiconSubsets,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    documents_from_texts,
    physical_plan,
    generate_text,
)
from tests.support import create_df

TEXTS = [f"the and of {generate_text(seed, 150)}" for seed in range(100)]
#: IDF band selecting terms that occur in 2 to 20 of roughly 100 documents.
BAND = (math.log(5), math.log(60))


def compute_similarities(spark, pairs):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = create_df(spark, rows, "doc_id int, a string, b string")
    return collect_by_doc_id(
        pairs_df.withColumn("near", fingerprint_similarity(col("a"), col("b"))), "near"
    )


def test_primary_signatures_match_iff_in_band_terms_match(spark, any_lookup):
    words = TEXTS[0].split()
    variants = [
        ", ".join(reversed(words)).upper(),
        " ".join(words[3:] * 2),
        f"{TEXTS[0]} tpyo",
    ]
    texts = [*TEXTS, *variants, " ".join(words[:100])]
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for doc_terms in term_sets for term in doc_terms)
    band_terms = {
        term
        for term, freq in doc_freqs.items()
        if BAND[0] <= math.log(len(texts) / freq) <= BAND[1]
    }

    docs = documents_from_texts(spark, texts)
    lexicon = build_lexicon(docs, BAND)
    assert lexicon.filter("in_band").count() == len(band_terms)
    signatures = [
        value[:16]
        for value in collect_by_doc_id(
            fingerprint_documents(docs, lexicon), "fingerprint"
        )
    ]
    assert signatures[100:103] == [signatures[0]] * 3 != signatures[101:]
    for i, j in combinations(range(len(texts)), 2):
        assert (signatures[i] == signatures[j]) == (
            term_sets[i] & band_terms == term_sets[j] & band_terms
        )


def test_similarity_decreases_with_edit_size(spark):
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    edited = [
        " ".join(words[:prefix_len] + other_words[prefix_len:])
        for prefix_len in (153, 143, 100, 0)
    ]
    result = fingerprint_documents(
        documents_from_texts(spark, edited),
        build_lexicon(documents_from_texts(spark, TEXTS)),
    )
    fingerprints = collect_by_doc_id(result, "fingerprint")
    identical, small_edit, large_edit, unrelated = compute_similarities(
        spark, [(fingerprints[0], fp) for fp in fingerprints]
    )
    assert identical == 1 > small_edit > 0.5 > large_edit > 0.1 > unrelated


def test_adding_a_term_changes_primary_and_one_other_signature(spark):
    docs = documents_from_texts(
        spark, ["alpha beta gamma delta", "alpha beta gamma delta epsilon"]
    )
    fingerprints = collect_by_doc_id(
        fingerprint_documents(docs, subsets=LexiconSubsets(12, 2, seed=5)),
        "fingerprint",
    )
    changed = [
        a != b for a, b in zip(*[fp.split("-") for fp in fingerprints], strict=True)
    ]
    assert len(changed) == 25 and changed[0] and sum(changed) == 2


def test_texts_without_terms_match_only_exact_duplicates(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (3, "?!")]
    null, empty, punctuation, duplicate = collect_by_doc_id(
        fingerprint_documents(create_documents_df(spark, rows)), "fingerprint"
    )
    assert compute_similarities(
        spark, [(null, empty), (punctuation, duplicate), (empty, punctuation)]
    ) == [1, 1, 0]


def test_reuses_existing_doc_id_partitioning(spark):
    plan = physical_plan(
        fingerprint_documents(documents_from_texts(spark, TEXTS).repartition("doc_id"))
    )
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow", plan
    )
