"""Benchmark items are found as written and re-parameterised. They are made up for the tests."""

import re

import pytest

from jobtide.llm import queries
from jobtide.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
    flag_contaminated,
)
from jobtide.sources.tables import literal_table
from tests.llm.corpus import (
    BENCHMARK,
    assert_passed_through,
    make_docs_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the market while {1} takes the bus for {4}. "
    "How far has {5} walked when {6} is back at home?"
)
ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", "3", "miles", "$2", "Alice", "she")
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, "name the longest river of all"),
    (3, "Yes"),
    (4, None),
    (5, ""),
]
RESULT_COLUMNS = ("contaminated", "n_items", "matched_tokens")


@pytest.fixture(scope="module")
def benchmark(spark):
    return literal_table(spark, ITEMS, BENCHMARK)


@pytest.mark.parametrize("filter_bits", [6, 24], ids=["full filter", "sparse filter"])
def test_detects_copies_and_consistent_variants(spark, benchmark, filter_bits):
    texts = [
        ITEM,
        ITEM.upper().replace(" ", "\n ").replace(".", ""),
        QUESTION_TEMPLATE.format(
            "Omar", "Mei", "1,250.5", "metres", "€14", "Omar", "he"
        ),
        QUESTION_TEMPLATE.format("Omar", "Mei", "seven", "km", "£1", "Omar", "he"),
        " ".join(ITEM.split()[:15]),
        "Name the longest river of all!",
        # Inconsistent substitutions: one name maps to two, or two names map to one.
        QUESTION_TEMPLATE.format("Omar", "Mei", "4", "km", "$5", "Priya", "he"),
        QUESTION_TEMPLATE.format("Omar", "Omar", "4", "km", "$5", "Omar", "he"),
        " ".join(ITEM.split()[:10]),
        "Yes",
    ]
    rows = [
        (n, f"{generate_text(30, n)} {text} {generate_text(30, 'end')}")
        for n, text in enumerate(texts)
    ]
    matches_df = find_contamination(
        make_docs_df(spark, rows), benchmark, ContaminationRule(filter_bits=filter_bits)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "reparameterised") == [
        (0, 1, False),
        (1, 1, False),
        (2, 1, True),
        (3, 1, True),
        (4, 1, False),
        (5, 2, False),
    ]
    start, end = matches_df.where("doc_id = 0").select("start", "end").first()
    assert rows[0][1][start:end] == ITEM.removesuffix("?")


def test_different_number_sequences_are_not_contamination(spark):
    items = literal_table(spark, [(1, " ".join(map(str, range(20))))], BENCHMARK)
    rows = [(start, " ".join(map(str, range(start, start + 20)))) for start in (0, 50)]
    assert collect_sorted_rows(
        decontaminate(make_docs_df(spark, rows), items), "doc_id"
    ) == [(50,)]


def test_detects_variants_of_heavily_parameterised_items(spark):
    def format_numbers(start):
        return ", ".join(map(str, range(start, start + 20)))

    race_template = (
        "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?"
    )
    items_and_variants = [
        (
            race_template.format("Alice", 3, 20, "Bob", 5, 30),
            race_template.format("Omar", 4, 25, "Mei", 6, 45),
        ),
        (
            f"What is the mean of {format_numbers(0)}?",
            f"What is the mean of {format_numbers(50)}?",
        ),
        (
            f"{format_numbers(100)}: which are prime?",
            f"{format_numbers(150)}: which are prime?",
        ),
        ("Sort 5, 3, 8, 1 descending", "Sort 2, 9, 4, 7 descending"),
    ]
    items, variants = zip(*items_and_variants)
    clean_texts = [
        race_template.format("Omar", 4, 25, "Omar", 6, 45),
        f"a table of {format_numbers(50)} which goes on",
        "Floors 9, 7, 4, 2 descending",
    ]
    texts = [
        f"{generate_text(30, 'start')} {text} {generate_text(30, 'end')}"
        for text in [*variants, *clean_texts]
    ]
    benchmark = literal_table(spark, list(enumerate(items)), BENCHMARK)
    matches_df = find_contamination(make_docs_df(spark, enumerate(texts)), benchmark)
    actual = collect_sorted_rows(
        matches_df,
        "doc_id",
        "item_id",
        "matched_tokens",
        "item_tokens",
        "reparameterised",
    )
    assert actual == [
        (n, n, n_tokens, n_tokens, True) for n, n_tokens in enumerate([17, 25, 23, 6])
    ]


def test_detects_long_items_with_few_words_or_no_whitespace(spark):
    chinese_template = "小明有{}个苹果，他又买了一些，现在有多少个？"
    items = [
        "世界上最长的河流是哪一条，它流经哪些国家？",
        "次のうち正しいものはどれか。日本で一番高い山は富士山である。",
        "แม่น้ำที่ยาวที่สุดในโลกคืออะไร",
        "Who founded Constantinople?",
        "Donaudampfschifffahrtsgesellschaft",
        chinese_template.format(3),
        "是的",
        "None of these",
    ]
    texts = [
        f"请回答{items[0]}谢谢",
        f"問題{items[1]}",
        f"คำถาม{items[2]}ครับ",
        f"{generate_text(30, 1)} {items[3]} {generate_text(30, 2)}",
        items[4].upper(),
        f"已知{chinese_template.format(12)}",
        # Negative cases: these share only a common phrase with a benchmark item.
        "次のうち正しいものはどれか。水は百度で沸騰する。",
        "Who founded Carthage?",
        "是的, none of these",
    ]
    benchmark = literal_table(spark, list(enumerate(items)), BENCHMARK)
    matches_df = find_contamination(make_docs_df(spark, enumerate(texts)), benchmark)
    actual = collect_sorted_rows(matches_df, "doc_id", "item_id", "reparameterised")
    assert actual == [(n, n, n == 5) for n in range(6)]
    start, end = matches_df.where("doc_id = 0").select("start", "end").first()
    assert texts[0][start:end] == items[0].removesuffix("？")


def test_handles_edge_case_rows(spark, benchmark):
    contaminated_rows = [
        (907, ITEM),
        (None, f"{generate_text(60_000, 1)} {ITEM}"),
        (8, ITEM),
        (8, ITEM),
    ]
    docs = add_conflicting_columns(
        make_docs_df(spark, edge_case_rows() + contaminated_rows), *RESULT_COLUMNS
    )
    flagged_df = flag_contaminated(docs, benchmark)
    assert flagged_df.count() == len(edge_case_rows()) + 4
    actual = collect_sorted_rows(flagged_df.where("contaminated"), "doc_id", "n_items")
    assert actual == [(None, 1), (8, 1), (8, 1), (907, 1)]
    assert_passed_through(flagged_df, *RESULT_COLUMNS)
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count()


def test_sample_corpus_matches_substring_search(spark, sample_dir):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalise_text, read_rows(sample_dir, "benchmark")))
    texts = sorted(
        (row["doc_id"], normalise_text(row))
        for row in read_rows(sample_dir, "documents")
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
