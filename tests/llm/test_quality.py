import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwave.llm import quantile_sketch, queries
from basketwave.llm.quality import (
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    compute_text_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
    data_folder,
    generate_text,
    split,
    table,
)


def reference_counts(text):
    tokens, text = split(text), text or ""
    lines = [line for line in text.split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_signals_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a\n \na\n \na \na\r",
        generate_text(0, 150_000, "abc", (1, 4)),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "😀 ", "#|", "\n", "\t"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    signals_df = compute_text_signals(table(spark, enumerate(texts)))
    assert_native_plan(signals_df)
    actual = collect_by_id(
        signals_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    assert [actual[n][1:] for n in range(len(texts))] == list(
        map(reference_counts, texts)
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 2, 3000), np.zeros(1000))
    values_df = spark.createDataFrame(
        [("all", n % 7, float(value)) for n, value in enumerate(values)],
        "g string, p int, v double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(values_df, ["g", "p"], F.col("v")), ["g"]
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(merged_df, ["g"], quantiles).first()
    assert estimates["count"] == len(values)
    for name, probability in quantiles.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(
            exact, rel=quantile_sketch.RELATIVE_ERROR
        )


def test_quality_thresholds_are_computed_per_group(spark):
    def make_code_text(seed):
        return generate_text(seed, 80).replace(" ", "* ")

    def make_long_word_text(seed):
        return generate_text(seed, 80, lengths=(9, 15))

    rows = [(n, generate_text(n, 80), "en", "web") for n in range(200)]
    rows += [(1000 + n, make_code_text(n), "en", "code") for n in range(55)]
    rows += [(2000 + n, make_long_word_text(n), None, None) for n in range(55)]
    rows += [
        (-1, make_code_text(0), "en", "web"),
        (-2, make_long_word_text(0), "en", "web"),
        (-3, generate_text(0, 80), None, None),
    ]
    rows += [
        (-4, make_code_text(1), "en", "tiny"),
        (-5, generate_text(1, 80).upper(), "xx", "tiny"),
        (3000, make_long_word_text(1), None, "tiny"),
    ]
    actual = collect_by_id(evaluate_quality(table(spark, rows)))
    assert {
        doc_id: row.failed_rules for doc_id, row in actual.items() if not row.kept
    } == {
        -1: ["symbols"],
        -2: ["word_length"],
        -3: ["word_length"],
        -4: ["symbols"],
        -5: ["capitals"],
    }


def test_verdicts_match_exact_iqr_fences_with_inclusive_bounds(spark):
    rng = random.Random(2)
    symbol_counts = {
        "wide": [int(rng.lognormvariate(2, 1.2)) for _ in range(300)],
        "plain": [0] * 60 + [7, 8, 9],
    }
    rows, expected = [], {}
    for source, counts in symbol_counts.items():
        q1, q3 = np.quantile(counts, [0.25, 0.75], method="inverted_cdf")
        upper_fence = q3 + max(3 * (q3 - q1), 8)
        tolerance = 7 * q3 * quantile_sketch.RELATIVE_ERROR
        for count in counts:
            if abs(count - upper_fence) >= tolerance:
                expected[len(rows)] = count <= upper_fence
            rows.append(
                (len(rows), generate_text(len(rows), 64) + "#" * count, "en", source)
            )
    actual = collect_by_id(
        evaluate_quality(
            table(spark, rows),
            [QualityRule("symbols", "n_symbols", "n_words", margin=8 / 64)],
        )
    )
    assert len(expected) > 350 and list(expected.values()).count(False) > 5
    assert {doc_id: actual[doc_id].kept for doc_id in expected} == expected


def test_base_rule_boundaries_and_duplicate_rows(spark):
    half_repeated_text = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    rows = [
        (1, generate_text(0, 49)),
        (2, generate_text(0, 50)),
        (2, generate_text(0, 50)),
        (3, None),
        (4, half_repeated_text),
        (5, half_repeated_text.replace(generate_text(2, 2), "x")),
    ]
    docs_df = table(spark, [*rows, (None, generate_text(3, 60))])
    failed_ids = {
        row.doc_id for row in evaluate_quality(docs_df).collect() if row.base_failed
    }
    assert failed_ids == {1, 3, 5}
    filtered_df = drop_low_quality(docs_df.filter("NOT doc_id <=> 4"))
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {2: 2, None: 1}


def test_verdicts_match_quality_labels(spark):
    labels_df = spark.read.parquet(f"{data_folder()}/labels.parquet")
    verdicts_df = (
        queries.quality_verdicts(spark, data_folder())
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.99


def test_empty_input(spark):
    assert evaluate_quality(table(spark, [])).collect() == []
