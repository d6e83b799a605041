import math
import unicodedata
import zlib

import numpy as np
import pytest

from basketwave.llm import language, queries
from basketwave.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_folder,
    generate_text,
    table,
)

# Synthetic languages, distinguishable by their alphabets.
ALPHABETS = {
    "aa": "aeinrst",
    "bb": "aoukmpl",
    "cc": "eiyzwvq",
    "el": "αεινοστ",
    "ru": "аеинорт",
}


@pytest.mark.parametrize("languages", [4, 7, 40, 200])
def test_decoding_corrects_single_bit_error(languages):
    code_matrix = codewords(languages)
    model = LanguageModel(
        list(range(languages)), code_matrix, np.empty(0), np.ones(code_matrix.shape)
    )
    assert (np.abs(code_matrix.sum(axis=0)) < languages).all()
    for lang_index, codeword in enumerate(code_matrix):
        margins = codeword.astype(float)
        margins[lang_index % len(codeword)] *= -1
        assert model.losses(margins).argmin() == lang_index


def test_decoding_downweights_unreliable_bits():
    code_matrix = np.array([[1, 1], [-1, -1]])
    margins = np.array([1.0, -1.5])
    assert (
        LanguageModel(["a", "b"], code_matrix, np.empty(0), np.ones((2, 2)))
        .losses(margins)
        .argmin()
        == 1
    )
    assert (
        LanguageModel(
            ["a", "b"], code_matrix, np.empty(0), np.array([[1, 0.4], [1, 0.4]])
        )
        .losses(margins)
        .argmin()
        == 0
    )


def test_classifies_unseen_edge_case_and_mixed_texts(spark):
    rows = [
        (n, generate_text(n, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    model = fit_language_model(
        table(
            spark,
            [*rows, *rows[:5], (None, None, "xx"), (1, "12", "yy"), (2, "unlabelled")],
        ),
        200,
    )
    assert model.languages == sorted(ALPHABETS)

    texts = {
        n: generate_text(-n - 1, 12, alphabet).upper()
        for n, alphabet in enumerate(ALPHABETS.values())
    }
    texts |= {
        10: None,
        11: "",
        12: "12 + ² 😀",
        13: "0 " * 400_000 + generate_text(0, 30, ALPHABETS["ru"]),
        None: "東京",
    }
    predictions = collect_by_id(
        identify_languages(
            table(spark, [(n, text, "wrong") for n, text in texts.items()]), model
        )
    )
    assert [(predictions[n].lang_pred, predictions[n].ambiguous) for n in range(5)] == [
        (lang, False) for lang in ALPHABETS
    ]
    assert [(predictions[n].lang_pred, predictions[n].score) for n in (10, 11, 12)] == [
        ("und", 0)
    ] * 3
    assert predictions[13].lang_pred == "ru"
    assert (
        predictions[None].ambiguous
        and predictions[None].score < 0.5 < predictions[0].score <= 1
    )


def reference_features(text):
    code_points = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 32
        for char in f" {text} "
    ]
    features = set()
    for start in range(len(code_points)):
        hash_state = 0
        for code_point in code_points[start : start + 4]:
            hash_state = (
                (hash_state ^ hash_state >> 15 ^ code_point) * 0x9E3779B1 % 2**32
            )
            features.add(hash_state >> 15)
    return sorted(features)


def test_predictions_match_reference_featurizer_and_decoder(spark, monkeypatch):
    rng = np.random.default_rng(0)
    code_matrix = codewords(len(ALPHABETS))
    weights = rng.normal(size=(1 << 17, code_matrix.shape[1])).astype(np.float32)
    model = LanguageModel(
        sorted(ALPHABETS), code_matrix, weights, rng.uniform(0.5, 1, code_matrix.shape)
    )
    texts = [
        *EDGE_CASE_TEXTS[3:],
        *(
            generate_text(n, 1 + n, alphabet)
            for alphabet in ALPHABETS.values()
            for n in range(10)
        ),
    ]
    predictions = collect_by_id(
        identify_languages(table(spark, enumerate(texts)), model)
    )
    monkeypatch.setattr(language, "_STRETCH", 16)
    for n, text in enumerate(texts):
        features = reference_features(text)
        assert language._extract_features(text).tolist() == features
        margins = [
            sum(float(bit_weights[feature]) for feature in features)
            / math.sqrt(len(features))
            for bit_weights in weights.T
        ]
        losses = {
            lang: sum(
                reliability * math.exp(-bit * margin)
                for reliability, bit, margin in zip(reliabilities, codeword, margins)
            )
            / sum(reliabilities)
            for lang, codeword, reliabilities in zip(
                model.languages, code_matrix, model.reliability
            )
        }
        best, runner_up, *_ = sorted(losses, key=losses.get)
        assert (predictions[n].lang_pred, predictions[n].runner_up) == (best, runner_up)
        assert predictions[n].score == pytest.approx(
            1 / losses[best] / sum(1 / loss for loss in losses.values()), rel=1e-4
        )


def test_tied_losses_predict_first_language_and_flag_ambiguous(spark):
    model = LanguageModel(
        ["de", "en"], codewords(2), np.zeros((1 << 17, 1), np.float32), np.ones((2, 1))
    )
    row = identify_languages(table(spark, [(1, "word")]), model).first()
    assert (row.lang_pred, row.score, row.ambiguous) == ("de", 0.5, True)


def test_held_out_accuracy(spark):
    labels = dict(
        queries.read_documents(spark, data_folder()).select("doc_id", "lang").collect()
    )
    predictions = collect_by_id(queries.document_languages(spark, data_folder()))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sorted(
        doc_id for doc_id, row in predictions.items() if row.held_out
    ) == sorted(held_out_ids)
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.98
    )


def test_handles_single_language_and_empty_input(spark):
    empty_df = table(spark, [])
    english_df = table(spark, [(1, "word", "en")] * 2)
    assert identify_languages(empty_df, fit_language_model(english_df)).collect() == []
    assert [
        row.lang_pred
        for row in identify_languages(
            english_df, fit_language_model(english_df)
        ).collect()
    ] == ["en"] * 2
    assert [
        row.lang_pred
        for row in identify_languages(
            english_df, fit_language_model(empty_df)
        ).collect()
    ] == ["und"] * 2
