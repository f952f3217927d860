"""Queries that run each corpus operator with production settings on a full table in `source_dir` and summarize it."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.class_model import fit_class_model, score_texts
from tiffin.llm.decontamination import compute_contamination_metrics
from tiffin.llm.extraction import extract_main_text
from tiffin.llm.language import fit_dictionaries, identify_languages
from tiffin.llm.neighbours import nearest_neighbours
from tiffin.llm.packing import pack_pieces
from tiffin.llm.repeats import bytes_outside, mark_repeats
from tiffin.llm.rows import utf8_bytes
from tiffin.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from tiffin.llm.simhash import near_duplicate_groups
from tiffin.llm.tokens import tokenize_and_split
from tiffin.llm.warc import read_archives, write_archives
from tiffin.operators.scratch import scratch_folder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_BYTES = 200
BENCHMARK_WINDOW_WORDS = 13
SHARDS = 40
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
_RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Return a predicate selecting one of `n_folds` folds by `doc_id` hash. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)


def simhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, source_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted with a quarter of the documents held out."""
    docs = read_table(spark, source_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_dictionaries(docs.where(~_is_held_out(4)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score", "rejected"
    )


def projection_forest_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), count=20
    )


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark items, with a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_contamination_metrics(
        docs, benchmark, BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def class_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document under class bigram and unigram models fitted with a seventh of the documents held out."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_class_model(docs.where(~_is_held_out(7)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def rendezvous_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    records = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + _RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), equal_weights(SHARDS + 1))
    return assign_shards(records, "doc_id", equal_weights(SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of bytes in spans duplicated in the corpus, with a digest of the remaining bytes."""
    docs_with_spans = mark_repeats(
        read_table(spark, source_dir, "documents").select("doc_id", "text"),
        REPEAT_BYTES,
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return docs_with_spans.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside(utf8_bytes("text"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared checkpoint folder, then read back and verify the records."""
    archives = write_archives(
        read_table(spark, source_dir, "pages"), scratch_folder(spark, "archives").path
    )
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_archives(archives).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum in place of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing_layout(read_table(spark, source_dir, "documents"), tokenizer_dir)


def html_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, source_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
