"""Test SimHash clustering, masks, tiling and connected components against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash

from fitloom.llm import jobs
from fitloom.llm.components import component_roots
from fitloom.llm.joins import assign_tiles
from fitloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint_components,
)
from fitloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    read,
    connected_components,
    table,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]
    return connected_components(fingerprints, edges)


def test_masks_cover_every_three_bit_difference():
    masks = covering_masks(3)
    assert len(masks) == 15 and min((mask % 2**64).bit_count() for mask in masks) >= 32
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_job_matches_brute_force(spark, corpus):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read(corpus, "documents")
    }
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(jobs.simhash_dedup(spark, corpus).collect()) == expected


def test_components_match_brute_force_with_skewed_buckets(spark):
    rng, fingerprints = random.Random(1), []
    for cluster_size, n_variable_bits in [(300, 18), *[(6, 63)] * 30]:
        centre = rng.getrandbits(64) - 2**63
        bit_flips = [
            rng.sample(range(n_variable_bits), rng.randint(0, 5))
            for _ in range(cluster_size)
        ]
        fingerprints += [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    rng.shuffle(fingerprints)
    result_df = fingerprint_components(
        create_local_dataframe(
            spark, enumerate(fingerprints), "id bigint, fingerprint bigint"
        ),
        part_rows=3,
    )
    assert dict(
        result_df.select("id", "component_id").collect()
    ) == reference_components(dict(enumerate(fingerprints)))


def test_tiles_have_bounded_size_and_cover_all_required_pairs(spark):
    members = [(int(node >= 300), node, node % 3 == 0) for node in range(310)]
    tiles = defaultdict(set)
    members_df = create_local_dataframe(
        spark, members, "bucket int, node bigint, is_visitor boolean"
    )
    for row in assign_tiles(members_df, ["bucket"], 25).collect():
        tiles[row.bucket, row.low_part, row.high_part].add(row.node)
    covered_pairs = {
        pair for nodes in tiles.values() for pair in combinations(sorted(nodes), 2)
    }
    assert max(map(len, tiles.values())) < 80
    assert covered_pairs >= {
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and not (a[2] and b[2])
    }


def test_finds_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *[(999, leaf) for leaf in range(500, 900)],
    ]
    edges += [(70, 70), (80, 81), (81, 80)]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    actual = component_roots(
        create_local_dataframe(spark, edges, "node bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text("aa", 4000, 1)
    duplicate_text = generate_text("bb", 80, 2)
    null_id_text = generate_text("cc", 80, 3)
    assert (
        reference_fingerprint(long_text) ^ reference_fingerprint(long_text + " more")
    ).bit_count() <= 3
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (8, duplicate_text),
        (8, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(11, None), (10, " "), (8, "another text under a taken id")]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[i] for i in (1, 3, 5, 8, 9)
    )
