"""Compression-based language identification.

Each language is modelled by a zstandard dictionary of raw sample text. A text compresses best with the dictionary that
already contains its words and syllables, so the language with the smallest compressed size is the prediction.

Sizes are measured in whole bytes, which is too coarse for short or repetitive texts. If the first pass is ambiguous, a
second pass compresses the text's distinct words with each dictionary and each of its parts, and sums the sizes.
"""

import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.rows import nest_row, unnest_row
from tiffin.llm.runtime import prepare

UNDETERMINED = "und"
_EXCERPT_CHARACTERS = 384
# Compress in chunks; otherwise back-references within a long text would outweigh dictionary matches.
_CHUNK_BYTES = 1024
# Nearly incompressible chunks are stored raw, giving the same size for every dictionary. Zero padding prevents this.
_PADDING = bytes(64)
_QUICK_LEVEL = 3
_CLEAR_MARGIN = 0.08
_CLEAR_BYTES = 24
_THOROUGH_LEVEL = 6
_DICTIONARY_PARTS = 16
_CACHED_LANGUAGES = 32
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()
_PREDICTION_TYPE = pa.struct([("language", pa.string()), ("margin", pa.float64())])


def fit_dictionaries(
    labelled_docs: DataFrame, excerpts: int = 400, max_languages: int = 500
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each `lang` from at most `excerpts` distinct short excerpts of its texts.

    The excerpts with the smallest hashes are selected, so duplicates count once and partitioning has no effect. Rows
    with a null `lang` or no letters are ignored, and empty input returns no dictionaries. Raises ValueError if there
    are more than `max_languages` languages.
    """
    n_positions = F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), n_positions) + 1, _EXCERPT_CHARACTERS
    )
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_excerpts = valid_docs.select("lang", excerpt.alias("excerpt")).withColumn(
        "draw", F.xxhash64("excerpt") / 2.0**64 + 0.5
    )
    excerpt_counts = dict(
        hashed_excerpts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(excerpt_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not excerpt_counts:
        return {}
    # Pre-filter so that only excerpts likely to have the smallest hashes are shuffled.
    n_candidates = 2 * excerpts + 50
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in excerpt_counts.items()
            for value in (lang, n_candidates / count)
        )
    )
    candidates = hashed_excerpts.where(
        F.col("draw") <= fractions[F.col("lang")]
    ).distinct()
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")),
    )
    dictionaries = dict.fromkeys(sorted(excerpt_counts), b" " * 8)
    for row in sorted(
        ranked.where(F.col("rank") <= excerpts).collect(), key=lambda row: row["rank"]
    ):
        dictionaries[row["lang"]] += _normalize_text(row["excerpt"])
    return dictionaries


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Predict each row's language from `text` alone, adding `lang_pred`, `score` and `rejected`.

    `score` is the best dictionary's relative size reduction over the runner-up, or over plain compression if there is
    only one dictionary. Texts scoring below `min_margin` are rejected, but `lang_pred` still holds the best guess. Ties
    are broken by language name. Null texts and texts without letters are rejected as `und` with score 0, as are all
    texts if `dictionaries` is empty. Long texts are not truncated, duplicate rows get the same prediction, other columns
    pass through, and empty input returns no rows.
    """
    broadcast_dictionaries = prepare(docs.sparkSession).sparkContext.broadcast(
        dict(dictionaries)
    )

    @F.arrow_udf("struct<language: string, margin: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value)
        for texts in batches:
            yield pa.array(
                classifier.classify(text.as_py() for text in texts), _PREDICTION_TYPE
            )

    valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF a second time.
    predictions = nest_row(
        docs, predict_language.asNondeterministic()(valid_text).alias("verdict")
    )
    language = F.col("verdict.language")
    margin = F.col("verdict.margin")
    is_rejected = (margin < min_margin) | (language == UNDETERMINED)
    return unnest_row(
        predictions, lang_pred=language, score=margin, rejected=is_rejected
    )


def _normalize_text(text: str) -> bytes:
    """Return lowercase, space-delimited words. Case, digits and punctuation carry little language signal."""
    return f" {text.lower()} ".encode().translate(
        _WHITESPACE_TO_SPACE, _PUNCTUATION_AND_DIGITS
    )


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    size_hints = {"source_size": _CHUNK_BYTES, "dict_size": len(content)}
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level, **size_hints, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(
    text: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> int:
    chunks = [
        text[start : start + _CHUNK_BYTES] + _PADDING
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    return sum(
        len(compressor.compress(chunk))
        for compressor in compressors
        for chunk in chunks
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = sorted(dictionaries)
        # With a single language, use compression without a dictionary as the baseline.
        self._contents = [dictionaries[language] for language in self._languages] + [
            b""
        ] * (len(dictionaries) == 1)
        self._quick = [
            [_build_compressor(content, _QUICK_LEVEL)] for content in self._contents
        ]
        self._thorough = lru_cache(_CACHED_LANGUAGES)(self._whole_and_parts)

    def _whole_and_parts(self, lang_idx: int) -> list[zstandard.ZstdCompressor]:
        content = self._contents[lang_idx]
        boundaries = [
            part * len(content) // _DICTIONARY_PARTS
            for part in range(_DICTIONARY_PARTS + 1)
        ]
        parts = (content[start:end] for start, end in zip(boundaries, boundaries[1:]))
        return [_build_compressor(part, _THOROUGH_LEVEL) for part in (content, *parts)]

    def classify(self, texts: Iterable[bytes | None]) -> list[tuple[str, float]]:
        top_two, ambiguous_texts = [], {}
        for text_idx, text in enumerate(texts):
            top_two.append([])
            if text is None or not self._languages:
                continue
            normalized = _normalize_text(text.decode(errors="ignore"))
            ranking = sorted(
                (_compressed_size(normalized, compressors), lang_idx)
                for lang_idx, compressors in enumerate(self._quick)
            )
            (best_size, _), (second_size, _) = ranking[:2]
            if second_size - best_size < max(_CLEAR_MARGIN * second_size, _CLEAR_BYTES):
                ambiguous_texts[text_idx] = b" ".join(
                    [b"", *dict.fromkeys(normalized.split()), b""]
                )
            else:
                top_two[text_idx] = ranking[:2]
        # Loop over languages first, so compressors that do not fit in the cache are built once per batch, not per text.
        for lang_idx in range(len(self._contents)):
            for text_idx, words in ambiguous_texts.items():
                top_two[text_idx] = sorted(
                    [
                        *top_two[text_idx],
                        (_compressed_size(words, self._thorough(lang_idx)), lang_idx),
                    ]
                )[:2]
        return [self._verdict(pair) for pair in top_two]

    def _verdict(self, top_two: Sequence[tuple[int, int]]) -> tuple[str, float]:
        if not top_two:
            return UNDETERMINED, 0.0
        (best_size, best_idx), (second_size, _) = top_two
        if best_idx == len(self._languages):
            return self._languages[0], 0.0
        return self._languages[best_idx], 1 - best_size / second_size
