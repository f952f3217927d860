import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import queries, simhash
from tiffin.llm.components import find_connected_components
from tiffin.llm.runtime import checkpoint, prepare


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    components, unvisited = [], set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(set(component))
    return components


def expected_groups(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for component in brute_force_components({value for _, value in fingerprints}, 4):
        doc_ids = (
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        )
        min_doc_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return Counter(
        (doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints
    )


BASE_TEXT = prose(1, 900)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Two WORDS"),
    (5, "two\x0bwords"),
    (6, "Ärger\xa0im Büro heute früh"),
    (7, "ärger\xa0im Büro heute früh"),
    (9, BASE_TEXT),
    (9, BASE_TEXT),
    (8, BASE_TEXT + " and more"),
    (None, BASE_TEXT),
    (None, prose(2, 50)),
    (10, prose(3, 50)),
    (10, prose(4, 50)),
    (11, prose(5, 50_000)),
]


def test_sample_dedup_matches_brute_force(spark, sample_dir):
    actual = Counter(
        (row[0], int(row[1], 16), row[2])
        for row in queries.simhash_dedup(spark, sample_dir).collect()
    )
    assert actual == expected_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != component for doc_id, _, component in actual)


def test_edge_cases_match_brute_force(spark):
    actual = simhash.near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == expected_groups(EDGE_CASE_ROWS)


def test_drop_near_duplicates_keeps_one_complete_row_per_group(spark):
    deduplicated_df = checkpoint(
        simhash.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    ).rows
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        4,
        6,
        7,
        8,
        10,
        10,
        11,
    ]
    assert preserves_conflicting_columns(deduplicated_df)


@pytest.mark.parametrize("distance, tile_rows", [(4, 2), (2, 40)])
def test_tiling_skewed_blocks_preserves_connected_components(
    cramped_spark, distance, tile_rows
):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [12] * 8 + [2] * 250 + [2 * tile_rows]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        }
    fingerprints = set(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())
    distinct = checkpoint(
        create_df(
            prepare(cramped_spark),
            [(value,) for value in fingerprints],
            "fingerprint long",
        )
    )
    components = {value: {value} for value in fingerprints}
    for high, low in simhash.link_fingerprints(
        distinct, distance, tile_rows, checkpoint
    ).collect():
        components |= dict.fromkeys(
            merged := components[high] | components[low], merged
        )
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, brute_force_components(fingerprints, distance))
    )


def test_outlier_tiles_cover_outlier_pairs_once_and_skip_pairs_within_largest_component(
    spark,
):
    roots = {value: 0 if value < 200 else value // 2 for value in range(215)}
    rows = [(0xFF, 1, *member) for member in roots.items()] + [
        (0xFF, 2, value, 0) for value in range(300, 400)
    ]
    members_df = create_df(
        spark, rows, "mask long, block long, fingerprint long, root long"
    )
    strips = defaultdict(list)
    for row in simhash._build_outlier_tiles(members_df, 10, checkpoint).collect():
        strips[row.block, row.strip, row.partner].append(row.fingerprint)
    pairs = [
        pair
        for (block, strip, partner), values in strips.items()
        for pair in product(values, strips[block, partner, strip])
    ]
    assert sorted(pairs) == [pair for pair in product(roots, roots) if max(pair) >= 200]


def test_chain_and_star_graphs_resolve_to_minimum_node(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    roots = dict(
        find_connected_components(
            create_df(spark, edges, "high long, low long"), checkpoint
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
