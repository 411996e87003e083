import re

from georollup.llm.boilerplate import (
    drop_boilerplate,
    compute_line_frequencies,
    remove_boilerplate,
)
from georollup.llm.reports import texts_without_boilerplate
from georollup.llm.reports_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    physical_plan,
    generate_text,
)
from tests.support import assert_rows


def test_report_matches_exact_count_reference_sql(spark, corpus, any_lookup):
    result = texts_without_boilerplate(spark, corpus)
    assert not re.search("Python|Arrow", physical_plan(result))
    assert_matches_sql(result, corpus, TEXTS_WITHOUT_BOILERPLATE)


def test_removes_only_lines_meeting_min_sites(spark, any_lookup):
    rows = [
        (1, "Menu\nfirst\n\nOur motto\nMenu", "en", "a"),
        (2, " Menu\t\r\nOur motto\nshared by two\n", "en", "a"),
        (2, "Our motto\n\nMENU", "en", "a"),
        (None, "shared by two\n\nMenu", "en", "b"),
        *[(3, "Menu", "en", None)] * 2,
        (4, None, None, "c"),
        (5, "", None, "c"),
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=3)
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_chars", "n_lines", "n_removed_lines"),
        [
            (1, "first\n\nOur motto", 16, 5, 2),
            (2, "Our motto\nshared by two\n", 24, 4, 1),
            (2, "Our motto\n\nMENU", 15, 3, 0),
            (None, "shared by two\n", 14, 3, 1),
            *[(3, "", 0, 1, 1)] * 2,
            (4, None, None, 0, 0),
            (5, "", 0, 1, 0),
        ],
    )


def test_keeps_one_copy_of_syndicated_article(spark, any_lookup):
    article = f"{generate_text(1, 25)}\n{generate_text(2, 25)}"
    notice = generate_text(3, 49)
    rows = [
        (None, article, "en", "a"),
        *[(7, article, "en", "b")] * 2,
        (8, article, "en", "c"),
        *[(doc_id, notice, "en", site) for doc_id, site in enumerate("abc")],
        (9, f"{notice}\nown words", "en", "a"),
        (10, None, None, "a"),
        (11, " ", None, "a"),
    ]
    cleaned_df = drop_boilerplate(create_documents_df(spark, rows), min_sites=3)
    assert not re.search("Python|Arrow", physical_plan(cleaned_df))
    assert_rows(
        cleaned_df,
        [
            (7, article, "en", "b", len(article)),
            (9, "own words", "en", "a", 9),
            (10, None, None, "a", None),
            (11, " ", None, "a", 1),
        ],
    )


def test_site_counts_are_exact_near_threshold_and_approximate_elsewhere(spark):
    site_counts = [1000, *range(2990, 3010), 6000]
    lines = spark.createDataFrame([(n,) for n in site_counts], "n int")
    docs = lines.selectExpr("string(n) AS text", "explode(sequence(1, n)) AS doc_id")
    docs = docs.selectExpr("*", "text || '-' || doc_id AS host")
    stats = {
        row.occurrences: row
        for row in compute_line_frequencies(docs, 3000, site="host").collect()
    }
    assert all(stats[n].exact and stats[n].sites == n for n in site_counts[1:-1])
    assert all(
        not stats[n].exact and abs(stats[n].sites / n - 1) < 0.05 for n in (1000, 6000)
    )
    remaining_texts = (
        remove_boilerplate(docs, 3000, site="host").select("text").distinct()
    )
    assert_rows(remaining_texts, [("",), *[(str(n),) for n in site_counts if n < 3000]])
