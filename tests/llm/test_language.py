import zlib

import pytest

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.language import fit_dictionaries, identify_languages

# Two synthetic languages.
SYLLABLES = {
    "kalo": "ka lo mi nu pe ra si to",
    "zhry": "zhr yxq ößz ghw ščj bdy qüx fjh",
}
LABELLED_TEXTS = [
    (lang, prose(seed, 80, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(20)
]


def fit(spark, rows, **options):
    return fit_dictionaries(
        create_df(spark, rows, "lang string, text string"), **options
    )


def test_sample_holdout_has_high_accuracy_and_low_rejection_rate(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_edge_case_texts_get_expected_predictions(cramped_spark):
    long_text = prose(99, 60_000, SYLLABLES["zhry"])
    uppercase_text = prose(98, 30, SYLLABLES["kalo"]).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 = 46!"),
        (4, long_text),
        (None, uppercase_text),
        (None, uppercase_text),
    ]
    predictions_df = identify_languages(
        documents(cramped_spark, rows), fit(cramped_spark, LABELLED_TEXTS)
    )
    assert collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "score > 0", "rejected"
    ) == [
        *[(None, "kalo", True, False)] * 2,
        *[(doc_id, "und", False, True) for doc_id in (1, 2, 3)],
        (4, "zhry", True, False),
    ]
    assert preserves_conflicting_columns(predictions_df)


def test_uses_full_text_and_rejects_unknown_language(spark):
    mixed_text = (
        prose(1, 400, SYLLABLES["kalo"]) + " " + prose(50, 8000, SYLLABLES["zhry"])
    )
    unknown_text = prose(2, 200, "山 川 田 木 水 火 金 土")
    predictions_df = identify_languages(
        documents(spark, [(1, mixed_text), (2, unknown_text)]),
        fit(spark, LABELLED_TEXTS),
    )
    [mixed_row, unknown_row] = collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "rejected"
    )
    assert mixed_row == (1, "zhry", False)
    assert unknown_row[1] in SYLLABLES and unknown_row[2]


def test_short_text_predictions_are_independent_of_label_names_with_many_languages(
    spark,
):
    contents = [f" {prose(seed, 400)} ".encode() for seed in range(40)]
    docs = documents(spark, [(n, prose(100 + n, 3)) for n in range(60)])

    def predict(labels: list[str]) -> list[tuple]:
        predictions = collect_sorted_rows(
            identify_languages(docs, dict(zip(labels, contents))),
            "doc_id",
            "lang_pred",
            "score",
        )
        return [
            (score, labels.index(language) if score else None)
            for _, language, score in predictions
        ]

    labels = [f"l{n:02}" for n in range(40)]
    baseline = predict(labels)
    assert any(score for score, _ in baseline)
    assert baseline == predict(labels[::-1])


def test_handles_ties_single_language_and_no_languages(spark):
    docs = documents(spark, [(1, prose(77, 40, SYLLABLES["kalo"]))])
    content = fit(spark, LABELLED_TEXTS)["kalo"]

    def predict(dictionaries):
        return collect_sorted_rows(
            identify_languages(docs, dictionaries), "lang_pred", "rejected"
        )

    assert predict({"b": content, "a": content}) == [("a", True)]
    assert predict({"kalo": content}) == [("kalo", False)]
    assert predict({}) == [("und", True)]


def test_dictionaries_are_bounded_and_ignore_duplicates_order_and_unlabelled_rows(
    spark,
):
    noise_rows = [
        (None, "no label"),
        ("kalo", None),
        ("digits", "123"),
    ] + LABELLED_TEXTS[:1] * 500
    baseline = fit(spark, LABELLED_TEXTS, excerpts=5)
    assert fit(spark, noise_rows + LABELLED_TEXTS[::-1], excerpts=5) == baseline
    assert len(baseline["kalo"]) < 5 * 400
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit(spark, LABELLED_TEXTS, max_languages=1)
