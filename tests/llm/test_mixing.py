import math
import re
from collections import Counter, defaultdict

import pytest

from shelfsignal.llm import mixing
from shelfsignal.llm.mixing import MixSettings, mix_documents, plan_mix, weights_by_name
from shelfsignal.llm.queries import source_mix
from shelfsignal.llm.settings import SOURCE_MIX
from shelfsignal.session import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents
from tests.support import get_executed_plan


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def expected_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, repeatedly capping sources over their limit and redistributing the remainder."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def check_plan(plan, docs) -> None:
    assert Counter((r.doc_id, r.size, r.source) for r in plan) == Counter(
        (d[0], count_words(d[1]), d[3]) for d in docs
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            math.floor(rate) <= r.copies <= math.ceil(rate)
            and r.taken == r.size * r.copies
            for r in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_source_mix_is_within_one_document_of_each_target(spark, corpus_dir, corpus):
    check_plan(
        source_mix(spark, corpus_dir).collect(), [tuple(doc.values()) for doc in corpus]
    )


def test_mixes_edge_case_rows_and_empty_input(odd_docs, no_docs):
    plan = plan_mix(odd_docs, SOURCE_MIX).collect()
    check_plan(plan, EDGE_CASE_DOCUMENTS)
    mixed_df = mix_documents(odd_docs, SOURCE_MIX)
    assert mixed_df.dtypes == odd_docs.dtypes and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(mixed_df)
    )
    output_counts = Counter((row.doc_id, row.source) for row in mixed_df.collect())
    assert output_counts == Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert mix_documents(no_docs, SOURCE_MIX).isEmpty()


def test_range_partitioning_hot_source_does_not_change_sample(spark, monkeypatch):
    docs_df = make_documents(spark, ["w " * (1 + i % 7) for i in range(400)]).union(
        make_documents(spark, ["x"], "rare")
    )
    mix_settings = MixSettings(weights_by_name({"web": 1}), volume=0.25)
    baseline = Counter(plan_mix(docs_df, mix_settings).collect())
    monkeypatch.setattr(mixing, "SMALLEST_RANGE_ROWS", 30)
    assert Counter(plan_mix(docs_df.repartition(5), mix_settings).collect()) == baseline
    assert sum(row.copies for row in baseline) in (100, 101) and not any(
        r.copies for r in baseline if r.source == "rare"
    )


@pytest.mark.parametrize(
    "rate, copies", [(0.4, {0: 600, 1: 400}), (1.25, {1: 750, 2: 250})]
)
def test_duplicate_rows_are_sampled_individually(spark, monkeypatch, rate, copies):
    rows = [(7, "a b c", "web", i // 2) for i in range(1000)]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, source string, crawl long"
    )
    mix_settings = MixSettings(weights_by_name({"web": 1}), volume=rate)
    assert (
        Counter(row.copies for row in plan_mix(docs_df, mix_settings).collect())
        == copies
    )
    output_counts = Counter(map(tuple, mix_documents(docs_df, mix_settings).collect()))
    assert output_counts.total() == 1000 * rate and all(
        abs(output_counts[row] - 2 * rate) < 1 for row in rows
    )
    monkeypatch.setattr(mixing, "SMALLEST_RANGE_ROWS", 30)
    assert (
        Counter(
            map(tuple, mix_documents(docs_df.repartition(5), mix_settings).collect())
        )
        == output_counts
    )


def test_oversampling_is_capped_at_max_epochs(spark):
    mix_settings = MixSettings(weights_by_name({}, default=1), volume=10, max_epochs=3)
    assert [
        row.copies
        for row in plan_mix(make_documents(spark, ["a b", "c"]), mix_settings).collect()
    ] == [3, 3]
