"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one end token. Word classes are
learned by exchange clustering in two stages.

1. *Units* are reassigned sequentially. Each very frequent word is its own unit, and the remaining words are bucketed
   into units by suffix, which also gives out-of-vocabulary words a class.
2. Spark counts the neighbouring classes of each remaining word, and tasks reassign these words in parallel
   (Uszkoreit and Brants, 2008). A word that occurs only once keeps its suffix class to avoid overfitting its context.

Emission probabilities use per-word counts, and all counts cover the full training set. Both factors use add-one
smoothing.

The vocabulary remains a DataFrame of counts and classes. The most frequent words are broadcast; the rest are joined.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import sizes_to_offsets, slice_batches_by_size, split_words
from tiffin.llm.exchange import best_classes, count_class_bigrams, exchange_classes
from tiffin.llm.runtime import Materializer, checkpoint, prepare, workspace
from tiffin.llm.tallies import (
    SPARSE_COUNTS_SCHEMA,
    collect_totals,
    map_keyed_totals,
    sparse_counts,
    count_cells,
)

_SLICE_BYTES = 3 << 20
_MAX_LEXICON_WORD_LENGTH = 48
_SUFFIX_LENGTH = 3
_MIN_COUNT_TO_REASSIGN = 2
_VOCABULARY_SCHEMA = "word string, count long, group int"
_LEXICON_STATS_SCHEMA = "groups array<int>, n_known long, log_counts double, rest array<struct<at: int, word: string, guess: int>>"


@dataclass(frozen=True)
class Lexicon:
    """The top words and their counts by descending frequency, plus a mapping from any word to a group (unit or class).

    `word_groups` holds the groups of the listed words. Other words fall back to `ending_groups` by suffix hash, unless
    the vocabulary table overrides it. Group 0 is reserved for the end token.
    """

    words: pa.Array
    counts: np.ndarray
    word_groups: np.ndarray
    ending_groups: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's frequency rank (-1 if not in the lexicon) and group."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        is_unlisted = ranks < 0
        suffixes = pc.utf8_slice_codeunits(
            words.filter(is_unlisted), -_SUFFIX_LENGTH
        ).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            np.int64,
        )
        groups = np.empty(len(ranks), np.int32)
        groups[~is_unlisted] = self.word_groups[ranks[~is_unlisted]]
        groups[is_unlisted] = self.ending_groups[hashes % len(self.ending_groups)][
            suffixes.indices.to_numpy()
        ]
        return ranks, groups


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `vocabulary` holds each training `word` with its `count` and class (`group`). `tokens` and `types` include the end
    token.
    """

    vocabulary: DataFrame
    texts: int
    tokens: int
    types: int
    lexicon: Lexicon
    transitions: np.ndarray
    class_types: np.ndarray

    def log_steps(self) -> np.ndarray:
        """Return log10 P(word | previous word) for each class pair, excluding the per-word factor (count + 1)."""
        smoothed = self.transitions + 1
        emission_totals = self.transitions.sum(axis=0) + self.class_types + 1
        # Class 0 contains only the end token, so it reserves no probability mass for unseen words.
        emission_totals[0] = self.texts + 1
        return np.log10(
            smoothed / smoothed.sum(axis=1, keepdims=True) / emission_totals
        )


def fit_class_model(
    docs: DataFrame,
    classes: int = 48,
    word_units: int = 1024,
    ending_units: int = 1023,
    sweeps: int = 1,
    listed_words: int = 200_000,
) -> ClassModel:
    """Fit a model by counting all words and bigrams in `text` and clustering the words.

    Words that occur at least twice can be reassigned from their suffix class over `sweeps` iterations, each of which
    scans the texts twice. Regardless of corpus size, a task holds either a unit-by-unit matrix or two counts per class
    and word for one batch. `listed_words` sets how many words are broadcast and does not affect results.

    Null texts are treated as empty and contribute only an end token. Duplicate rows are all counted, and frequency
    ties are broken lexicographically. If the input is empty, every token is out of vocabulary.
    """
    if classes < 2 or ending_units < 1:
        raise ValueError(
            "it takes a class for the end, one for words, and a unit for rare words"
        )
    prepare(docs.sparkSession)
    texts = _select_clean_text(docs)
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    words, counts = _collect_top_words(word_counts.rows, word_units)

    units = 1 + np.arange(len(words) + ending_units)
    unit_lexicon = Lexicon(words, counts, units[:-ending_units], units[-ending_units:])
    bigrams = _count_unit_bigrams(texts, unit_lexicon, 1 + len(units))
    assignments = exchange_classes(bigrams, classes)
    lexicon = Lexicon(
        words,
        counts,
        assignments[unit_lexicon.word_groups],
        assignments[unit_lexicon.ending_groups],
    )
    transitions, vocabulary = count_class_bigrams(
        bigrams, assignments, classes
    ), _with_groups(word_counts.rows, lexicon)

    def build_lexicon(vocabulary: DataFrame) -> Lexicon:
        return Lexicon(
            *_collect_top_words(vocabulary, max(listed_words, word_units)),
            assignments[unit_lexicon.ending_groups],
        )

    for sweep in range(sweeps):
        with workspace(docs.sparkSession) as materialize:
            # No words have been reassigned before the first sweep, so it can skip the vocabulary join.
            sweep_input = (
                _look_up_texts(texts, lexicon, vocabulary, materialize, "text")
                if sweep
                else texts
            )
            vocabulary = checkpoint(
                _exchange_words(sweep_input, lexicon, transitions, word_units)
            ).rows
        lexicon = build_lexicon(vocabulary)
        transitions = _count_class_bigrams(texts, lexicon, vocabulary, classes)
    class_types = np.zeros(classes)
    for group, n_types in vocabulary.groupBy("group").count().collect():
        class_types[group] = n_types
    n_end_tokens = int(transitions[:, 0].sum())
    return ClassModel(
        vocabulary=vocabulary,
        texts=n_end_tokens,
        tokens=int(transitions.sum()),
        types=word_counts.count + (n_end_tokens > 0),
        lexicon=lexicon if sweeps else build_lexicon(vocabulary),
        transitions=transitions,
        class_types=class_types,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each input row.

    `score` is the log10 probability of the whole text under the model, and `base_score` is the same under an add-one
    unigram model. Null texts are treated as empty, and long texts are not truncated. IDs may be null or non-unique,
    and duplicate rows are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    prepare(docs.sparkSession)
    log_steps = model.log_steps()
    n_end_tokens = model.texts
    log_total = math.log10(model.tokens + model.types + 1)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_batch(batch, log_steps, n_end_tokens, log_total) for batch in batches
        )

    texts = _select_clean_text(docs, F.col("doc_id").cast("long"))
    text_stats = _look_up_texts(
        texts, model.lexicon, model.vocabulary, checkpoint, "doc_id"
    )
    scored = text_stats.mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _select_clean_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        *extra_cols, F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(batch["text"]))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
        yield pa.record_batch(
            pc.value_counts(_words(batch)[0]).flatten(), names=["word", "count"]
        )


def _collect_top_words(vocabulary: DataFrame, limit: int) -> tuple:
    """Collect the `limit` most frequent words, followed by one array per remaining column.

    A log-scale histogram of the counts prunes the long tail first, so only the candidates need sorting.
    """
    short_words = vocabulary.where(F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    min_count, n_candidates = 1, 0
    for bit_length, n_words in sorted(
        short_words.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True
    ):
        min_count = 1 << bit_length - 1
        n_candidates = n_candidates + n_words
        if n_candidates >= limit:
            break
    top_words = (
        short_words.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )
    numeric_cols = (
        column.to_numpy() for column in top_words.drop_columns("word").columns
    )
    return top_words["word"].combine_chunks().cast(pa.string()), *numeric_cols


def _with_groups(word_counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    lexicon_bc = word_counts.sparkSession.sparkContext.broadcast(lexicon)

    def add_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "group", pa.array(lexicon_bc.value.look_up(batch["word"])[1])
            )
            for batch in batches
        )

    return word_counts.mapInArrow(add_groups, _VOCABULARY_SCHEMA)


def _count_unit_bigrams(texts: DataFrame, lexicon: Lexicon, n_units: int) -> np.ndarray:
    """Return the `n_units` x `n_units` matrix of unit bigram counts."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)
    shape = (n_units, n_units)

    def extract_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            words, lengths = _words(batch)
            units = _with_end_tokens(lexicon_bc.value.look_up(words)[1], lengths, 0)
            yield np.roll(units, 1), units

    return collect_totals(count_cells(texts, extract_bigrams, shape), shape).astype(
        float
    )


def _count_class_bigrams(
    texts: DataFrame, lexicon: Lexicon, vocabulary: DataFrame, n_classes: int
) -> np.ndarray:
    """Return the `n_classes` x `n_classes` matrix of class bigram counts."""

    def extract_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (np.roll(classes, 1), classes)
            for classes, _ in map(_get_token_classes, batches)
        )

    with workspace(texts.sparkSession) as materialize:
        word_classes = _look_up_texts(texts, lexicon, vocabulary, materialize).select(
            "groups", "moved"
        )
        partial_counts = materialize(
            count_cells(word_classes, extract_bigrams, (n_classes, n_classes))
        )
        return collect_totals(partial_counts.rows, (n_classes, n_classes)).astype(float)


def _exchange_words(
    texts: DataFrame, lexicon: Lexicon, transitions: np.ndarray, word_units: int
) -> DataFrame:
    """Return the vocabulary with each eligible word reassigned to its best class, holding all other words fixed."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)
    classes = len(transitions)

    def count_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            yield _count_neighbour_classes(batch, lexicon_bc.value, classes, word_units)

    def reassign_words(words: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
        groups = words["group"].to_numpy().copy()
        counts = totals[:, classes:].sum(axis=1)
        is_eligible = (counts >= _MIN_COUNT_TO_REASSIGN) & ~words["is_unit"].to_numpy(
            zero_copy_only=False
        )
        outgoing, incoming, self_loops = np.split(
            totals[is_eligible].astype(float), [classes, 2 * classes], axis=1
        )
        groups[is_eligible] = best_classes(
            transitions, groups[is_eligible], outgoing, incoming, self_loops.ravel()
        )
        return pa.record_batch(
            {"word": words["word"], "count": counts, "group": groups}
        )

    partial_counts = texts.mapInArrow(
        count_neighbours,
        f"word string, group int, is_unit boolean, {SPARSE_COUNTS_SCHEMA}",
    )
    return map_keyed_totals(
        partial_counts, "word", 2 * classes + 1, reassign_words, _VOCABULARY_SCHEMA
    )


def _count_neighbour_classes(
    batch: pa.RecordBatch, lexicon: Lexicon, classes: int, word_units: int
) -> pa.RecordBatch:
    """Return one row per distinct word with counts of next classes, previous classes and self-loops, in that order."""
    words, lengths = _words(batch)
    encoded = words.dictionary_encode()
    word_ids, (ranks, groups) = encoded.indices.to_numpy(), lexicon.look_up(
        encoded.dictionary
    )
    if "moved" in batch.schema.names:
        positions, new_groups = _get_reassignments(batch, lengths)
        groups[word_ids[positions]] = new_groups
    tokens = _with_end_tokens(word_ids, lengths, -1)
    token_classes = _with_end_tokens(groups[word_ids], lengths, 0)
    idx = np.flatnonzero(tokens >= 0)
    next_bins = np.where(
        tokens[idx + 1] == word_ids, 2 * classes, token_classes[idx + 1]
    )
    idx = idx[tokens[idx - 1] != word_ids]
    counts = sparse_counts(
        np.append(word_ids, tokens[idx]),
        np.append(next_bins, classes + token_classes[idx - 1]),
        2 * classes + 1,
    )
    is_unit = (ranks >= 0) & (ranks < word_units)
    return pa.record_batch(
        {"word": encoded.dictionary, "group": groups, "is_unit": is_unit, **counts}
    )


def _look_up_texts(
    texts: DataFrame,
    lexicon: Lexicon,
    vocabulary: DataFrame,
    materialize: Materializer,
    *keep_cols: str,
) -> DataFrame:
    """Look up each text's words and return `keep_cols` plus `n_known`, `log_counts`, `groups` and `moved`.

    `groups` holds the classes from the lexicon, and `moved` lists the positions where the vocabulary overrides them.
    """
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            yield pa.record_batch(
                {name: batch[name] for name in keep_cols}
                | _compute_lexicon_stats(batch, lexicon_bc.value)
            )

    schema = ", ".join(
        [
            *(f"{name} {dict(texts.dtypes)[name]}" for name in keep_cols),
            _LEXICON_STATS_SCHEMA,
        ]
    )
    lexicon_stats = materialize(
        texts.mapInArrow(look_up, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    ).rows
    matched_words = lexicon_stats.select("row", F.inline("rest")).join(
        vocabulary, "word"
    )
    unlisted_stats = matched_words.groupBy("row").agg(
        F.count("*").alias("n_rest"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rest"),
        F.collect_list(
            F.when(F.col("group") != F.col("guess"), F.struct("at", "group"))
        ).alias("moved"),
    )
    n_known = F.col("n_known") + F.coalesce("n_rest", F.lit(0))
    log_counts = F.col("log_counts") + F.coalesce("log_rest", F.lit(0.0))
    stat_cols = n_known.alias("n_known"), log_counts.alias("log_counts")
    return lexicon_stats.join(unlisted_stats, "row", "left").select(
        *keep_cols, *stat_cols, "groups", "moved"
    )


def _compute_lexicon_stats(batch: pa.RecordBatch, lexicon: Lexicon) -> dict:
    """Compute per-text lexicon statistics. Unlisted words are returned in `rest`, with the suffix class as `guess`."""
    words, lengths = _words(batch)
    ranks, groups = lexicon.look_up(words)
    offsets = sizes_to_offsets(lengths)
    is_unlisted = ranks < 0
    unlisted_offsets = sizes_to_offsets(is_unlisted)[offsets]
    positions = (
        np.flatnonzero(is_unlisted) - np.repeat(offsets[:-1], np.diff(unlisted_offsets))
    ).astype(np.int32)
    unlisted = pa.StructArray.from_arrays(
        [positions, words.filter(is_unlisted), groups[is_unlisted]],
        ["at", "word", "guess"],
    )
    log_counts = _with_end_tokens(
        np.log10(np.append(lexicon.counts, 0) + 1)[ranks], lengths, 0
    )
    return {
        "groups": pa.ListArray.from_arrays(offsets.astype(np.int32), groups),
        "n_known": lengths - np.diff(unlisted_offsets),
        "log_counts": np.add.reduceat(log_counts, sizes_to_offsets(lengths + 1)[:-1]),
        "rest": pa.ListArray.from_arrays(unlisted_offsets.astype(np.int32), unlisted),
    }


def _get_reassignments(
    batch: pa.RecordBatch, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the `moved` words in the flattened batch, and their new classes."""
    reassignments = batch["moved"].flatten()
    sizes = batch["moved"].value_lengths().fill_null(0).to_numpy()
    return (
        np.repeat(sizes_to_offsets(lengths)[:-1], sizes)
        + reassignments.field("at").to_numpy(),
        reassignments.field("group").to_numpy(),
    )


def _get_token_classes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's class and each text's token count for a batch of `_look_up_texts` output."""
    groups = batch["groups"].flatten().to_numpy().copy()
    lengths = batch["groups"].value_lengths().to_numpy()
    positions, new_groups = _get_reassignments(batch, lengths)
    groups[positions] = new_groups
    return _with_end_tokens(groups, lengths, 0), lengths.astype(np.int64) + 1


def _with_end_tokens(
    values: np.ndarray, lengths: np.ndarray, end_value: float
) -> np.ndarray:
    """Insert `end_value` after each text's per-word values. Rolling the result by one gives each token's predecessor."""
    return np.insert(values, np.cumsum(lengths), end_value)


def _score_batch(
    batch: pa.RecordBatch, log_steps: np.ndarray, n_end_tokens: int, log_total: float
) -> pa.RecordBatch:
    classes, n_tokens = _get_token_classes(batch)
    log_counts = batch["log_counts"].to_numpy() + math.log10(n_end_tokens + 1)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_known": batch["n_known"].to_numpy() + (n_end_tokens > 0),
            "base_score": log_counts - n_tokens * log_total,
            "score": log_counts
            + np.add.reduceat(
                log_steps[np.roll(classes, 1), classes], sizes_to_offsets(n_tokens)[:-1]
            ),
        }
    )
