"""Test text metrics against a Python reference, and per-host boilerplate removal on known cases."""

from __future__ import annotations

import random
import re
from collections import Counter

from pitboard.llm.corpus import read_documents
from pitboard.llm.line_frequency import QualityRules, apply_quality_rules
from pitboard.llm.queries import quality_rule_results
from pitboard.llm.text_measures import compute_text_metrics
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    corpus,
    get_executed_plan,
    generate_prose,
    words_of,
)


def expected_text_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#🙂   \n\r", k=rng.randrange(120))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x y z",
        "x x x x",
        "<&|>$%*",
        generate_prose(1, 150_000),
        "a " * 100_000,
    ]
    metrics_df = compute_text_metrics(
        corpus(spark, enumerate(texts)).repartition(2), "doc_id"
    )
    assert sorted(metrics_df.where("n_repeat_words >= 0").collect()) == [
        (doc_id, *expected_text_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_sample_documents_match_reference_without_python_udfs(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    result_df = quality_rule_results(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    rows = result_df.collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: expected_text_metrics(text) for doc_id, text in texts.items()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.depleted)


def test_line_frequency_counts_documents_per_host(spark):
    bodies = [generate_prose(seed, 12) for seed in range(6)]
    rows = [
        (1, f"Page 1 of 9\n{bodies[0]}\n\nend", "a"),
        (2, f"{bodies[1]}\n PAGE 2  of 9\r\n\npage 3 of 9", "a"),
        (None, "Page 4 of 9\nhi", "a"),
        (4, f"Page 1 of 9\n{bodies[2]}\nPage 1 of 9\nPage 1 of 9", None),
        *[(5, f"Page 1 of 9\n{bodies[3]}", None)] * 3,
        (6, None, "a"),
    ]
    rules = QualityRules(max_documents=2, min_words=3)
    result_df = apply_quality_rules(corpus(spark, rows, "source string"), rules=rules)
    actual_df = result_df.select(
        "doc_id", "n_removed_lines", "depleted", "kept", "clean_text"
    )
    assert Counter(map(tuple, actual_df.collect())) == {
        (1, 1, False, True, f"{bodies[0]}\n\nend"): 1,
        (2, 2, False, True, f"{bodies[1]}\n"): 1,
        (None, 1, True, False, "hi"): 1,
        (4, 0, False, True, rows[3][1]): 1,
        (5, 0, False, True, rows[4][1]): 3,
        (6, 0, False, False, ""): 1,
    }


def test_frequency_threshold_scales_with_host_size(spark):
    rows = [
        (
            100 * host_size + n,
            f"{'menu' if n < 4 else ''}\n{generate_prose(n, 12)}",
            f"of {host_size}",
        )
        for host_size in (39, 40)
        for n in range(host_size)
    ]
    result_df = apply_quality_rules(corpus(spark, rows, "site string"), host="site")
    trimmed_rows = result_df.where("removed_chars = 4").collect()
    assert {row.doc_id for row in trimmed_rows} == {3900, 3901, 3902, 3903}


def test_handles_empty_input(spark):
    assert apply_quality_rules(corpus(spark, [], "source string")).collect() == []
