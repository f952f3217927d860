"""Pack pieces of tokenized text into as few training sequences as possible.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length histogram, which has
at most `capacity` entries. Spark then numbers the pieces by length and computes each placement from the row number.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.packing_plan import plan_sequences
from tiffin.llm.rows import nest_row, unnest_row
from tiffin.llm.runtime import prepare, workspace
from tiffin.operators.numbering import number_rows
from tiffin.session import create_local_df

_PLACEMENT_SCHEMA = "length long, first long, end long, each long, first_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by `length`, adding a 0-based `sequence_id` and an `offset` within it, without gaps or overlaps.

    Duplicate rows are treated as separate pieces, and pieces of equal length are placed in row-hash order. Raises
    ValueError if a length is null or not between 1 and `capacity`. Other columns pass through regardless of their
    names, and empty input returns no rows.
    """
    spark = prepare(pieces.sparkSession)
    nested = nest_row(
        pieces, F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    )
    with workspace(spark) as materialize:
        materialized = materialize(
            nested.withColumns(
                {"draw": F.hash("row"), "tie": F.monotonically_increasing_id()}
            )
        ).rows
        histogram = dict(
            materialized.groupBy(
                F.greatest(F.least("length", F.lit(capacity + 1)), F.lit(0))
            )
            .count()
            .collect()
        )
        placements = create_local_df(
            spark, list(_iter_placements(histogram, capacity)), _PLACEMENT_SCHEMA
        )
        numbered = number_rows(
            materialized, ["length", "draw", "tie"], "number", start=0
        )
    # The plan is safe to broadcast because its size is bounded by the capacity.
    packed = numbered.join(F.broadcast(placements), "length").where(
        "number >= first AND number < end"
    )
    return unnest_row(
        packed,
        sequence_id=F.expr("first_sequence + (number - first) div each"),
        offset=F.expr("first_offset + (number - first) % each * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `ids` and the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _iter_placements(histogram: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield the row number range, starting sequence and starting offset for each length in each pattern."""
    lengths = sorted(histogram)
    next_number = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    sequence_id = 0
    for pattern in plan_sequences(histogram, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.lengths.items(), reverse=True):
            start = next_number[length]
            next_number[length] += per_sequence * pattern.sequences
            row_range = {
                "length": length,
                "first": start,
                "end": next_number[length],
                "each": per_sequence,
            }
            yield row_range | {"first_sequence": sequence_id, "first_offset": offset}
            offset += per_sequence * length
        sequence_id += pattern.sequences
