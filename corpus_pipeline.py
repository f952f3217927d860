"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the source table
directory. Every stage except the last preserves the input schema. Stage outputs are written as Parquet to the shared
checkpoint directory, so losing an executor recomputes at most part of one stage. All stages accept empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import queries
from tiffin.llm.decontamination import drop_contaminated
from tiffin.llm.language import fit_dictionaries, identify_languages
from tiffin.llm.repeats import remove_repeats
from tiffin.llm.rows import nest_row, unnest_row
from tiffin.llm.runtime import checkpoint, workspace
from tiffin.llm.simhash import drop_near_duplicates
from tiffin.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confident match to a labelled language, and those whose text is null or has no letters."""
    predictions_df = identify_languages(nest_row(docs, "text"), fit_dictionaries(docs))
    return unnest_row(predictions_df.where(~F.col("rejected")))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to the row with the lowest ID in each SimHash group, also dropping exact duplicates of that row."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and recompute `n_chars`. Documents left empty are dropped."""
    return remove_repeats(docs, queries.REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    return drop_contaminated(
        docs,
        queries.read_table(spark, sf_dir, "benchmark"),
        queries.BENCHMARK_WINDOW_WORDS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, treating null text as empty, and pack its pieces into training sequences."""
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir)).rows
        return checkpoint(final_stage(spark, docs, sf_dir)).rows


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and lay it out in training sequences."
    )
    parser.add_argument(
        "sources", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the layout, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.sources).write.parquet(arguments.output)
