import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, preserves_conflicting_columns, prose
from tests.support import create_arrow_table, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.runtime import checkpoint

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS),
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    queries.simhash_dedup,
    queries.language_id,
    queries.projection_forest_search,
    queries.benchmark_decontamination,
    queries.class_model_scores,
    queries.rendezvous_shards,
    queries.suffix_array_dedup,
    queries.warc_round_trip,
    queries.best_fit_packing,
    queries.html_extraction,
    corpus_pipeline.run,
]


def write_tables(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    base_text = prose(1, 1500)
    repeated_passage = prose(2, 70)
    benchmark_text = prose(3, 25)
    texts = {
        1: None,
        2: "",
        3: "404",
        4: base_text,
        5: base_text + " the end",
        6: f"{prose(6, 90)}!{repeated_passage}",
    }
    texts |= {
        7: f"{repeated_passage}?{prose(7, 90)}",
        8: f"{prose(8, 90)} {benchmark_text}",
        9: prose(9, 30_000),
        None: prose(10, 90),
    }
    extra_columns = {"lang": "kalo", "score": "own", "spans": "own"} | {
        name: f"own {name}" for name in CONFLICTING_COLUMNS
    }
    rows = [
        {"doc_id": doc_id, "text": texts[doc_id]} | extra_columns
        for doc_id in [*texts, 9]
    ]
    data_dir = write_tables(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )

    docs = queries.read_table(spark, data_dir, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = checkpoint(stage(spark, docs, data_dir)).rows
        assert output_df.dtypes == docs.dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(output_df, "doc_id")]
        )
        docs = output_df
    assert ids_by_stage == [
        [None, 4, 5, 6, 7, 8, 9, 9],
        *[[None, 4, 6, 7, 8, 9]] * 2,
        [None, 4, 6, 7, 9],
    ]
    expected = [
        (doc_id, texts[doc_id].replace(repeated_passage, ""))
        for doc_id in ids_by_stage[-1]
    ]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]
    assert preserves_conflicting_columns(docs) and set(
        collect_sorted_rows(docs, "score", "spans")
    ) == {("own", "own")}
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(queries.packing_layout(docs))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
