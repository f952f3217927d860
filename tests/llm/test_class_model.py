import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, prose, read_sample_rows
from tests.support import collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.class_model import ClassModel, fit_class_model, score_texts
from tiffin.llm.exchange import (
    best_class,
    best_classes,
    count_class_bigrams,
    exchange_classes,
)

END = b""


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def expected_unigram_stats(text: str | None, counts: Counter, total: int) -> tuple:
    tokens = tokenize_text(text)
    base_score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score),
    )


def get_word_classes(model: ClassModel, words: list[str]) -> list[int]:
    vocab_classes = dict(model.vocabulary.select("word", "group").collect())
    suffix_classes = model.lexicon.look_up(pa.array(words, pa.string()))[1].tolist()
    return [
        vocab_classes.get(word, fallback)
        for word, fallback in zip(words, suffix_classes)
    ]


def test_sample_counts_are_exact_and_class_model_beats_unigram_on_holdout(
    spark, sample_dir
):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize_text(texts[doc_id])
    )
    scored_rows = queries.class_model_scores(spark, sample_dir).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out_ids, total)
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_stats(
            texts[row.doc_id], counts, total
        )
    assert sum(
        row.score > row.base_score for row in scored_rows if row.held_out
    ) >= 0.9 * len(held_out_ids)


def test_edge_case_scores_match_model_for_broadcast_and_joined_words(cramped_spark):
    train_rows = [(1, None), (2, ""), (3, " The\tTHE\x0bÉté\xa0été ")]
    train_rows += [(10 + n, prose(n % 9, 60)) for n in range(12)]
    rows = [
        *train_rows,
        (None, "never seen"),
        (30, prose(40, 20_000)),
        (30, "the"),
        (30, "the"),
    ]
    model_params = {
        "classes": 5,
        "word_units": 8,
        "ending_units": 6,
        "listed_words": 12,
    }
    model = fit_class_model(documents(cramped_spark, train_rows), **model_params)
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    log_transitions = model.log_steps()

    def get_classes(words: list[bytes]) -> list[int]:
        return get_word_classes(model, [word.decode() for word in words])

    def compute_score(text: str | None) -> float:
        classes = [0, *get_classes(tokenize_text(text)[:-1]), 0]
        return log_transitions[classes[:-1], classes[1:]].sum() + sum(
            math.log10(counts[token] + 1) for token in tokenize_text(text)
        )

    actual = collect_sorted_rows(
        score_texts(documents(cramped_spark, rows), model).drop("perplexity")
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            *expected_unigram_stats(text, counts, total),
            pytest.approx(compute_score(text)),
        )
        for doc_id, text in rows
    ]
    assert actual == sorted(expected, key=lambda row: (row[0] or 0, row[1]))

    words = [word for word in counts if word != END]
    weights = np.bincount(
        get_classes(words), [counts[word] + 1 for word in words], 5
    ) + [counts[END] + 1, 1, 1, 1, 1]
    assert 10**log_transitions @ weights == pytest.approx(np.ones(5))


def test_exchange_recovers_classes_of_cyclic_grammar():
    rng = np.random.default_rng(0)
    true_classes = np.concatenate([[-5], rng.permutation(np.arange(30) % 3)])
    bigrams = rng.poisson(40, (31, 31)) * (
        (true_classes[:, None] + 1) % 3 == true_classes
    )
    assignments = exchange_classes(bigrams.astype(float), classes=4)
    assert len(set(zip(true_classes, assignments))) == len(set(assignments)) == 4


def test_best_class_matches_brute_force():
    rng = np.random.default_rng(4)
    token_ids = rng.zipf(1.3, 3000) % 20
    bigrams = np.zeros((20, 20))
    assignments = np.append(0, rng.integers(1, 5, 19))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)

    def compute_log_likelihood(unit: int, target: int) -> float:
        classes = np.where(np.arange(20) == unit, target, assignments)[token_ids]
        transitions = Counter(zip(np.roll(classes, 1), classes))
        class_counts = Counter(classes)
        return sum(
            count * math.log(count / class_counts[src] / class_counts[dst])
            for (src, dst), count in transitions.items()
        )

    class_bigrams = count_class_bigrams(bigrams, assignments, 5)
    off_diagonal = bigrams * (1 - np.eye(20))
    for unit in range(1, 20):
        outgoing, incoming = (
            np.bincount(assignments, counts, 5)
            for counts in (off_diagonal[unit], off_diagonal[:, unit])
        )
        selected_class = best_class(
            class_bigrams, assignments[unit], outgoing, incoming, bigrams[unit, unit]
        )
        assert compute_log_likelihood(unit, selected_class) == pytest.approx(
            max(compute_log_likelihood(unit, target) for target in range(1, 5))
        )


def test_reassigns_words_with_misleading_suffix_and_recounts_bigrams(cramped_spark):
    rng = random.Random(2)
    word_groups = [
        [stem] * 6 + [f"{stem}{n}ing" for n in range(6)]
        for stem in ("red", "cat", "ran")
    ]
    texts = [
        [rng.choice(words) for words in (word_groups[0], *word_groups)]
        for _ in range(400)
    ]
    docs = documents(cramped_spark, enumerate(map(" ".join, texts)))
    model = fit_class_model(docs, classes=5, word_units=3, ending_units=1, sweeps=3)
    vocabulary = sorted({word for words in word_groups for word in words})
    assignments = dict(zip(vocabulary, model.lexicon.look_up(pa.array(vocabulary))[1]))
    assert len({(word[:3], class_id) for word, class_id in assignments.items()}) == len(
        set(assignments.values())
    )

    transitions = Counter(
        pair for text in texts for pair in pairwise([0, *map(assignments.get, text), 0])
    )
    assert {
        pair: count for pair, count in np.ndenumerate(model.transitions) if count
    } == transitions
    assert (
        model.class_types.tolist()
        == np.bincount(list(assignments.values()), minlength=5).tolist()
    )


def test_reassigns_tail_words_with_misleading_suffix_in_large_vocabulary(spark):
    texts = [f"the n{n}ing ran v{n % 50}ly." for n in range(41_000)] * 3 + [
        "the n0ing ran zzzing"
    ] * 2
    model = fit_class_model(
        documents(spark, enumerate(texts)), classes=5, word_units=2, listed_words=10
    )
    scored_df = score_texts(
        documents(spark, [(1, "the n1ing ran zzzing"), (2, "the zzzing ran n1ing")]),
        model,
    )
    original, swapped = collect_sorted_rows(scored_df, "doc_id", "score")
    assert original[1] > swapped[1] + 1


@pytest.mark.parametrize("listed_words", [0, 1000])
def test_sweeps_match_reference_reassignment_of_words_seen_at_least_twice(
    cramped_spark, listed_words
):
    rng = random.Random(3)
    word_groups = [
        [stem] * 40 + [f"{stem * (1 + n % 20)}{n}" for n in range(60)]
        for stem in ("red", "cat", "ran")
    ]
    texts = [[rng.choice(words) for words in word_groups] for _ in range(200)] + [
        [],
        ["echo"] * 3,
    ]
    docs = documents(cramped_spark, enumerate(map(" ".join, texts)))
    counts = Counter(sum(texts, []))
    model_params = {
        "classes": 5,
        "word_units": 3,
        "ending_units": 2,
        "listed_words": listed_words,
    }
    initial_classes = dict(
        zip(
            counts,
            get_word_classes(
                fit_class_model(docs, sweeps=0, **model_params), list(counts)
            ),
        )
    )
    token_ids = np.array(
        [
            list(counts).index(word) + 1 if word else 0
            for text in texts
            for word in (*text, None)
        ]
    )
    assignments = np.array([0, *initial_classes.values()])
    bigrams = np.zeros((len(counts) + 1,) * 2)
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    can_reassign = [
        False,
        *(
            count >= 2 and word not in ("red", "cat", "ran")
            for word, count in counts.items()
        ),
    ]
    for _ in range(2):
        one_hot = np.eye(5)[assignments]
        class_bigrams = count_class_bigrams(bigrams, assignments, 5)
        best_assignments = best_classes(
            class_bigrams,
            assignments,
            off_diagonal @ one_hot,
            off_diagonal.T @ one_hot,
            bigrams.diagonal(),
        )
        assignments = np.where(can_reassign, best_assignments, assignments)

    model = fit_class_model(docs, sweeps=2, **model_params)
    assert (
        get_word_classes(model, list(counts))
        == assignments[1:].tolist()
        != list(initial_classes.values())
    )
    assert (
        model.transitions.tolist()
        == count_class_bigrams(bigrams, assignments, 5).tolist()
    )
    assert sorted(model.vocabulary.select("word", "count").collect()) == sorted(
        counts.items()
    )


def test_shuffled_word_order_increases_perplexity(spark):
    rng = random.Random(1)
    word_groups = [
        ["the", "a"],
        ["red", "old", "big"],
        ["cat", "dog", "hen"],
        ["ran", "sat"],
    ]
    model = fit_class_model(
        documents(
            spark, [(n, " ".join(map(rng.choice, word_groups))) for n in range(300)]
        ),
        6,
        16,
        2,
    )
    scored_df = score_texts(
        documents(spark, [(1, "a red hen sat"), (2, "hen a sat red")]), model
    )
    ordered, shuffled = collect_sorted_rows(scored_df, "doc_id", "perplexity")
    assert 10 * ordered[1] < shuffled[1]


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    scored_df = score_texts(
        documents(spark, [(1, "two words")]),
        fit_class_model(documents(spark, []), 4, 4, 4),
    )
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score < 0"
    ) == [(3, 0, 0.0, True)]
