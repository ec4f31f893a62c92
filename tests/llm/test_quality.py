import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfsignal.llm.quality import QualityRule, evaluate_quality
from shelfsignal.llm.queries import quality_results
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, make_text
from tests.support import get_executed_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_counts(doc_id, text) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(words) < 10 or 100 * len(
        repeated
    ) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def collect_rows(df) -> Counter:
    return Counter(map(tuple, df.select(BASE_COLUMNS).collect()))


def test_query_matches_brute_force_counts_and_quality_labels(spark, corpus_dir, corpus):
    result = quality_results(spark, corpus_dir)
    assert collect_rows(result) == Counter(
        expected_base_counts(doc["doc_id"], doc["text"]) for doc in corpus
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    matches = [
        row.kept == labels[row.doc_id]
        for row in result.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches) >= 0.97 * len(matches)


def test_handles_edge_cases_and_overlapping_repeats(spark, odd_docs, no_docs):
    assert collect_rows(evaluate_quality(odd_docs)) == Counter(
        expected_base_counts(*row[:2]) for row in EDGE_CASE_DOCUMENTS
    )
    assert evaluate_quality(no_docs).isEmpty()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "ab\n", "#"], k=length))
        for length in range(120)
    ]
    assert collect_rows(evaluate_quality(make_documents(spark, texts))) == Counter(
        expected_base_counts(*doc) for doc in enumerate(texts)
    )


def test_each_defect_fails_only_the_matching_rule(spark):
    clean_text = make_text(120, 0)
    cases = {
        clean_text: [],
        clean_text.upper(): ["capital_share"],
        clean_text.replace("a", "#"): ["symbols_per_word"],
        re.sub(r"\b(the|of|and)\b", "", clean_text): ["stop_word_share"],
        clean_text.replace("\n", "\nread on\n"): ["duplicate_line_share"],
        "• " + clean_text.replace("\n", "\n• "): ["bullet_line_share"],
        clean_text.replace("\n", "...\n"): ["ellipsis_line_share"],
        re.sub(r"\w{6,}", r"\g<0>\g<0>\g<0>", clean_text): ["mean_word_length"],
    }
    rows = evaluate_quality(make_documents(spark, cases)).orderBy("doc_id").collect()
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (rules, not rules) for rules in cases.values()
    ]


def test_custom_rules_compile_without_shuffles_or_python_udfs(spark):
    result = evaluate_quality(
        make_documents(spark, [make_text(20, 0), make_text(21, 0)]),
        [QualityRule("words", maximum=20)],
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(result))
    assert sorted((row.doc_id, row.kept) for row in result.collect()) == [
        (0, True),
        (1, False),
    ]
    with pytest.raises(ValueError, match="unknown metric"):
        QualityRule("beauty")
