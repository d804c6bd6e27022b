from collections import Counter

from pyspark.sql.functions import col, when

from creditloom.llm import jobs
from creditloom.llm.paragraphs import DedupUnits, remove_repeated_paragraphs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_text,
    with_conflicting_columns,
    make_words,
)

SHARED_PARAGRAPH = make_text("shared", 60)


def cut(spark, texts, num_partitions=3, **options):
    deduplicated_df = remove_repeated_paragraphs(
        make_documents(spark, enumerate(texts), num_partitions), **options
    )
    return sorted(deduplicated_df.collect())


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark):
    reformatted = SHARED_PARAGRAPH.upper().replace(" ", ",  ")
    texts = [
        f"intro\n{SHARED_PARAGRAPH}\noutro",
        f"日本😀\n{reformatted}\n\nlast",
        f"{SHARED_PARAGRAPH}\nafter",
        "All rights reserved.",
    ]
    rows = cut(spark, [*texts, "All rights reserved."])
    assert [row.text for row in rows] == [
        texts[0],
        "日本😀\n\nlast",
        "after",
        texts[3],
        texts[3],
    ]
    removed = [
        [texts[row.doc_id][start:end] for start, end in row.removed] for row in rows[:3]
    ]
    assert removed == [[], [reformatted], [SHARED_PARAGRAPH]]


def test_rank_takes_precedence_over_doc_id(spark):
    rows = cut(
        spark, [SHARED_PARAGRAPH] * 3, rank=when(col("doc_id") > 0, -col("doc_id"))
    )
    assert [row.text for row in rows] == ["", "", SHARED_PARAGRAPH]


def test_removes_duplicates_within_document_and_repeated_runs_of_short_lines(spark):
    short_lines = "\n".join(make_text(i, 6) for i in range(10))
    rows = cut(
        spark,
        [
            f"{SHARED_PARAGRAPH}\nbetween\n{SHARED_PARAGRAPH}",
            f"title\n{short_lines}",
            f"before\n{short_lines}\nafter",
        ],
    )
    assert [row.text for row in rows] == [
        f"{SHARED_PARAGRAPH}\nbetween",
        f"title\n{short_lines}",
        "before\nafter",
    ]


def test_detects_duplicate_fifty_word_passages_at_any_offset(spark):
    texts = [
        f"{make_text(('a', i), i % 37)} {make_text(i % 100, 50)} {make_text(('b', i), 20)}"
        for i in range(300)
    ]
    for row in cut(spark, texts):
        removed_words = Counter(texts[row.doc_id].split()) - Counter(row.text.split())
        assert removed_words <= Counter(make_words(row.doc_id % 100, 50))
        assert (
            removed_words.total() >= 40
            if row.doc_id >= 100
            else row.text == texts[row.doc_id]
        )


def test_skewed_line_deduplication_matches_brute_force_regardless_of_partitioning(
    spark,
):
    texts = [
        "\n".join([f"own {i}", "hot line", f"line {i * 7 % 40}", f"line {i % 9}"])
        for i in range(200)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append(
            "\n".join(
                line for line in dict.fromkeys(text.split("\n")) if line not in seen
            )
        )
        seen.update(text.split("\n"))
    for num_partitions in (1, 8):
        assert [
            row.text
            for row in cut(spark, texts, num_partitions, units=DedupUnits(min_chars=1))
        ] == expected


def test_preserves_columns_for_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = remove_repeated_paragraphs(docs)
    expected = [
        (None, "") if row == (None, make_text("twice", 80)) else row
        for row in EDGE_CASE_ROWS
    ]
    assert deduplicated_df.columns == [*docs.columns, "removed"]
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        expected
    )
    assert remove_repeated_paragraphs(docs.limit(0)).collect() == []


def test_job_deduplicates_long_passages_across_documents(spark, tiny):
    rows = jobs.without_repeated_paragraphs(spark, tiny).collect()
    word_lists = [row.text.split() for row in rows]
    doc_frequencies = Counter(
        ngram
        for words in word_lists
        for ngram in {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
    )
    assert max(doc_frequencies.values()) == 1
    assert 0 < sum(row.removed_chars > 0 for row in rows) < len(rows) / 3
