import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.decontamination import drop_contaminated, compute_contamination_metrics


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return (ID, word count, matched positions, matched item IDs, contamination flag) for each document."""
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    results = []
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        windows = (
            (start, size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        )
        matches = [
            (start, size)
            for start, size in windows
            if words[start : start + size] in ngram_index
        ]
        hit_positions = sorted(
            {
                position
                for start, size in matches
                for position in range(start, start + size)
            }
        )
        item_ids = sorted(
            {
                item
                for start, size in matches
                for item in ngram_index[words[start : start + size]]
            }
            - {None}
        )
        results.append(
            (
                doc_id,
                len(words),
                tuple(hit_positions),
                tuple(item_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def benchmark(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "item_id long, text string"))


def numbered(prefix: str, count: int, start: int = 0) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, start + count))


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir, capsys):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for (
        doc_id,
        n_words,
        hit_positions,
        item_ids,
        contaminated,
    ) in brute_force_contamination(docs, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, len(hit_positions), len(item_ids), digest, contaminated)
        )
    result_df = queries.benchmark_decontamination(spark, sample_dir)
    assert collect_sorted_rows(result_df) == sorted(expected) and any(
        row[-1] for row in expected
    )
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_varied_item_lengths_and_edge_cases_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)
    items = [(size, numbered(f"i{size}x", size)) for size in (*range(1, 16), 40, 1200)]
    items += [
        (50, None),
        (51, "?!"),
        (None, "nameless item"),
        (52, "ha " * 20),
        (53, "École ΟΔΟΣ"),
    ]
    items += [items[14], (9, "same id")]
    items += [
        (60 + n, " ".join(rng.choices("ab", k=rng.randint(9, 18)))) for n in range(12)
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, "HA, " * 13),
        (3, "ha " * 12),
        (None, "a NAMELESS-item"),
    ]
    docs += [(4, "école οδος ÉCOLE_ΟΔΟΣ")]
    docs += [(5, "same id")] * 2 + [
        (6, numbered("i40x", 12, 3)),
        (7, numbered("i1200x", 700, 400)),
    ]
    for offset in range(495, 516):
        docs.append(
            (
                100 + offset,
                f"{numbered('w', offset)} {numbered('i40x', 13, offset % 20)} {numbered('w', offset % 3)}",
            )
        )
    for size in range(1, 16):
        docs.append(
            (
                10 + size,
                f"{numbered(f'i{size}x', size - 1)} gap {numbered(f'i{size}x', size)}",
            )
        )
    docs += [(1000 + n, " ".join(rng.choices("ab", k=200))) for n in range(15)]
    metrics = compute_contamination_metrics(
        documents(spark, docs), benchmark(spark, items)
    ).collect()
    assert all(
        row.n_hit == sum(end - start for start, end in row.spans) for row in metrics
    )
    assert Counter(
        (
            doc_id,
            n_words,
            tuple(offset for span in spans for offset in range(*span)),
            tuple(item_ids),
            contaminated,
        )
        for doc_id, n_words, _, spans, item_ids, contaminated in metrics
    ) == Counter(brute_force_contamination(docs, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = numbered("q", 13)
    rows = [
        (1, f"{item} {numbered('w', 247)}"),
        (1, f"{item} {numbered('w', 248)}"),
        (None, item),
        *[(2, None)] * 2,
    ]
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, [(1, item)]))
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        rows[1],
        (2, None),
        (2, None),
    ] and preserves_conflicting_columns(clean_df)
    assert drop_contaminated(
        documents(spark, rows), benchmark(spark, [])
    ).count() == len(rows)
