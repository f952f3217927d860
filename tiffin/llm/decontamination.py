"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in Spark functions.

Winnowing selects the minimum of every `w` consecutive word `k`-gram hashes as a fingerprint. Two texts that share
`w + k - 1` consecutive words therefore share a fingerprint within that span. Documents are joined to benchmark items on
fingerprint to find candidates, and each candidate is verified by comparing words in both directions, so hash
collisions cannot cause false positives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.rows import ROW_KEY, nest_row, let, row_key, unnest_row
from tiffin.llm.runtime import checkpoint, fits_broadcast, with_join_hint, prepare

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Texts are winnowed in overlapping blocks of words to bound the size of each fingerprint row.
_BLOCK_WORDS = 512
_POSITION_MASK = (1 << 12) - 1
_FINGERPRINT_ROW_BYTES = 128
_CONTEXT_SIDES = ("before", "onward")


def compute_contamination_metrics(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, inverse_threshold: int = 20
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each document row.

    `benchmark` has columns `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased. A window is `window` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within an occurrence of a window. `spans` holds the maximal (`start`, `end`) ranges of
    hits, and `item_ids` the sorted IDs of the matched items. A document is contaminated if hits make up at least
    1 / `inverse_threshold` of its words.

    Null and empty texts have no words and match nothing. Duplicate document rows are preserved, and document IDs may be
    null or non-unique. Item IDs are deduplicated; an item with a null ID produces hits but is omitted from `item_ids`.
    An empty benchmark produces no hits, and empty `docs` returns an empty DataFrame. Long texts are not truncated.
    Other columns are ignored.
    """
    metrics = _with_contamination_metrics(docs, benchmark, window, inverse_threshold)
    exploded = metrics.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.select(
        "doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, inverse_threshold: int = 20
) -> DataFrame:
    """Drop the rows that `compute_contamination_metrics` flags as contaminated, preserving all columns."""
    contaminated = checkpoint(
        _with_contamination_metrics(docs, benchmark, window, inverse_threshold)
        .where("contaminated")
        .select(ROW_KEY)
    )
    return unnest_row(
        nest_row(docs, *row_key()).join(
            with_join_hint(contaminated, row_bytes=48), ROW_KEY, "left_anti"
        )
    )


def _with_contamination_metrics(
    docs: DataFrame, benchmark: DataFrame, window: int, inverse_threshold: int
) -> DataFrame:
    if not 1 <= window <= _POSITION_MASK - _BLOCK_WORDS:
        raise ValueError(
            f"the window must hold from 1 to {_POSITION_MASK - _BLOCK_WORDS} words"
        )
    spark = prepare(docs.sparkSession)
    item_index = checkpoint(
        _item_fingerprints(benchmark, window),
        guarantees=F.collect_set("guarantee"),
        size=F.sum(
            _FINGERPRINT_ROW_BYTES
            + 32 * window
            + F.octet_length(F.concat_ws("", "before", "onward"))
        ),
    )
    items = item_index.rows.drop("guarantee").withColumnsRenamed(
        {name: f"item_{name}" for name in ("fingerprint", *_CONTEXT_SIDES)}
    )

    blocks = _split_into_blocks(
        docs.select("doc_id", *row_key(), _words("text").alias("words")), window
    )
    # Each block also emits a sentinel fingerprint that never matches, so documents without hits stay in the result.
    sentinel = F.array(F.xxhash64(*ROW_KEY).bitwiseOR(_POSITION_MASK))
    is_sentinel = F.col("at") == _POSITION_MASK
    doc_fingerprints = _explode_fingerprints(
        blocks,
        F.concat(sentinel, *map(_winnow, sorted(item_index.metrics["guarantees"]))),
    )
    join_condition = (F.col("fingerprint") == F.col("item_fingerprint")) & ~is_sentinel
    is_first_sentinel = is_sentinel & (F.col("first_word") == 0)
    should_keep = is_first_sentinel | F.col("needed").isNotNull()
    if fits_broadcast(spark, item_index.metrics["size"] or 0):
        candidates = (
            doc_fingerprints.join(F.broadcast(items), join_condition, "left")
            .where(should_keep)
            .withColumns(_context_columns(window))
        )
    else:
        candidates = (
            doc_fingerprints.withColumns(_context_columns(window))
            .drop("words")
            .join(items, join_condition, "left")
            .where(should_keep)
        )

    position = F.col("first_word") + F.col("at")
    n_backward, n_forward = (
        _common_prefix_length(F.col(side), F.col(f"item_{side}"))
        for side in _CONTEXT_SIDES
    )
    extended = candidates.withColumn(
        "span",
        F.struct(
            (position - n_backward).alias("start"), (position + n_forward).alias("end")
        ),
    )
    is_match = F.col("span.end") - F.col("span.start") >= F.col("needed")
    aggregated = extended.groupBy("doc_id", *ROW_KEY, "n_words").agg(
        F.count_if(is_first_sentinel).alias("copies"),
        _merge_spans(
            F.sort_array(F.collect_set(F.when(is_match, F.col("span"))))
        ).alias("spans"),
        F.sort_array(F.collect_set(F.when(is_match, F.col("item_id")))).alias(
            "item_ids"
        ),
    )
    total_span_length = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    n_hit = F.col("n_hit")
    return aggregated.withColumn("n_hit", total_span_length).withColumn(
        "contaminated", (n_hit > 0) & (n_hit * inverse_threshold >= F.col("n_words"))
    )


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Compute the fingerprints of the benchmark items.

    Items shorter than `window` need denser fingerprints. Their guarantee thresholds are rounded down to powers of two
    to limit the number of distinct densities.
    """
    guarantees = [
        window,
        *(1 << power for power in reversed(range((window - 1).bit_length()))),
    ]
    blocks = _split_into_blocks(
        benchmark.select("item_id", _words("text").alias("words")), window
    )
    blocks = blocks.withColumn("needed", F.least("n_words", F.lit(window)))

    def select_by_guarantee(build_expr: Callable[[int], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("needed") >= guarantee, build_expr(guarantee))
                for guarantee in guarantees
            )
        )

    fingerprints = _explode_fingerprints(
        blocks.withColumn("guarantee", select_by_guarantee(F.lit)),
        select_by_guarantee(_winnow),
    )
    fingerprints = fingerprints.where("fingerprint IS NOT NULL").withColumns(
        _context_columns(window)
    )
    return fingerprints.select(
        "fingerprint", "item_id", "needed", "guarantee", *_CONTEXT_SIDES
    ).distinct()


def _words(column: str) -> Column:
    lowercased = F.translate(
        F.coalesce(F.col(column), F.lit("")), _UPPER_CASE, _UPPER_CASE.lower()
    )
    return F.array_remove(F.split(lowercased, _SEPARATORS), "")


def _split_into_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Split `words` into overlapping blocks so each window fits in one. A text with no words yields one empty block."""
    n_words = F.size("words")
    block_starts = F.sequence(
        F.lit(0), F.greatest(n_words - window, F.lit(0)), F.lit(_BLOCK_WORDS)
    )
    block = F.slice("words", F.col("first_word") + 1, _BLOCK_WORDS + window - 1)
    exploded = texts.withColumn("first_word", F.explode_outer(block_starts))
    return exploded.withColumns({"n_words": n_words.cast("long"), "words": block})


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` values by recursive doubling. The two halves of an odd width overlap."""
    if width == 1:
        return values
    shift = width // 2

    def combine_halves(partials: Column) -> Column:
        size = F.size(partials) - shift
        return F.zip_with(
            F.slice(partials, 1, size), F.slice(partials, 1 + shift, size), combine
        )

    return let(_sliding_reduce(values, width - shift, combine), combine_halves)


def _winnow(guarantee: int) -> Column:
    """Select n-gram fingerprints from `words` so any `guarantee` consecutive words contain a whole selected n-gram.

    Each hash has its position packed into the low bits, so a single min finds a window's leftmost minimum hash.
    """
    ngram_size = guarantee // 2 + 1
    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    ngram_hashes = _sliding_reduce(
        word_hashes, ngram_size, lambda x, y: F.xxhash64(x, y)
    )
    packed_hashes = F.transform(
        ngram_hashes, lambda value, i: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
    )
    selected = F.array_distinct(
        _sliding_reduce(
            packed_hashes, guarantee - ngram_size + 1, lambda x, y: F.least(x, y)
        )
    )
    return F.when(F.size("words") >= guarantee, selected).otherwise(F.array())


def _explode_fingerprints(blocks: DataFrame, packed_hashes: Column) -> DataFrame:
    """Explode `packed_hashes` and unpack each into its position in the block (`at`) and its `fingerprint`."""
    exploded = blocks.withColumn("marks", packed_hashes).withColumn(
        "mark", F.explode_outer("marks")
    )
    position, fingerprint = (
        F.col("mark").bitwiseAND(mask) for mask in (_POSITION_MASK, ~_POSITION_MASK)
    )
    return exploded.withColumns(
        {"at": position.cast("int"), "fingerprint": fingerprint}
    ).drop("marks", "mark")


def _context_columns(window: int) -> dict[str, Column]:
    """Build columns for the words before a fingerprint (nearest first) and from it onward, covering any window over it."""
    position = F.col("at")
    n_before = F.least(position, F.lit(window - 1))
    return {
        "before": F.reverse(F.slice("words", position - n_before + 1, n_before)),
        "onward": F.slice("words", position + 1, window),
    }


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, sorted by start. A new span begins where a start exceeds all earlier ends."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            spans["start"].alias("starts"), F.sort_array(spans["end"]).alias("ends")
        ),
        merge,
    )
