"""Tests for the Jaccard join and its building blocks against brute-force all-pairs references."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlift.llm import join_tiles
from ledgerlift.llm.components import connected_components
from ledgerlift.llm.jaccard_join import JaccardJoin
from ledgerlift.llm.prefix_tree import PrefixTree
from ledgerlift.operators import joins
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words_of,
)


def connected_component_ids(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_jaccard_join(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = words_of((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            (doc_id, {tuple(words[i : i + shingle_size]) for i in starts})
        )
    neighbor_lists = [
        [
            other_id
            for j, (other_id, other_shingles) in enumerate(shingle_sets)
            if i != j
            and None not in (doc_id, other_id)
            and (overlap := len(shingles & other_shingles))
            if 100 * overlap
            >= threshold_percent * (len(shingles) + len(other_shingles) - overlap)
        ]
        for i, (doc_id, shingles) in enumerate(shingle_sets)
    ]
    ids = [doc_id for doc_id, _ in shingle_sets]
    component_ids = connected_component_ids(
        ids, [(a, b) for a, neighbors in zip(ids, neighbor_lists) for b in neighbors]
    )
    return [
        (i, len(shingles), component_ids[i], len(neighbors))
        for (i, shingles), neighbors in zip(shingle_sets, neighbor_lists)
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


@pytest.fixture(scope="module")
def tricky_rows():
    """Borderline near-duplicates, a chain of edits, a shared passage and exact threshold ties."""
    rng = random.Random(1)
    base_words, chain_words, passage = (
        words_of(generate_text(seed, 150)) for seed in (10, 11, 12)
    )
    texts = [apply_random_edits(base_words, rng.randint(0, 4), rng) for _ in range(70)]
    for _ in range(25):
        texts.append(chain_words := apply_random_edits(chain_words, 2, rng))
    texts += [
        passage + words_of(generate_text(100 + i, rng.randint(0, 40)))
        for i in range(40)
    ]
    texts += [[f"tie{i}" for i in range(length)] for length in (23, 20)]
    texts += [[f"miss{i}" for i in range(length)] for length in (23, 19)]
    texts += [["Short", "ONE"], ["short", "one"], ["one", "short"], ["É"], ["é"]]
    ids = rng.sample(range(1000, 10**12), len(texts))
    return EDGE_CASE_ROWS + [
        (doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 2**9 - 1), st.integers(0, 2)), max_size=40),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(17, 20), Fraction(1)]),
)
def test_prefix_tree_search_matches_brute_force(set_specs, threshold):
    sets = [(bits, bits.bit_count() + num_unshared) for bits, num_unshared in set_specs]
    tree = PrefixTree(threshold)
    for key, (bits, size) in enumerate(sets):
        expected = [
            other_key
            for other_key, (other_bits, other_size) in enumerate(sets[:key])
            if (overlap := (bits & other_bits).bit_count())
            if Fraction(overlap, size + other_size - overlap) >= threshold
        ]
        assert sorted(tree.similar_to(bits, size)) == expected
        tree.insert(key, bits, size)


def test_connected_components_on_long_chains_and_stars(spark):
    chain_nodes = random.Random(1).sample(range(1000, 2000), 60)
    edges = [*zip(chain_nodes, chain_nodes[1:]), *((i, i + 1) for i in range(30))]
    edges += [(500, leaf) for leaf in range(400, 440)] + [(700, 700), (1, 2)]
    expected_ids = connected_component_ids(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").coalesce(2)
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected_ids.items() if node != root
    }


def test_components_match_brute_force_with_multi_block_cells(spark, tricky_rows):
    join = JaccardJoin(width=4, threshold=0.85, block_sets=8)
    components_df = join.components(
        with_clashing_columns(make_documents_df(spark, tricky_rows))
    )
    expected = Counter(row[:3] for row in brute_force_jaccard_join(tricky_rows, 4, 85))
    assert Counter(map(tuple, components_df.collect())) == expected


def test_link_counts_match_brute_force_with_broadcast_disabled(
    spark, tricky_rows, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    components_df = JaccardJoin(block_sets=16).components(
        make_documents_df(spark, tricky_rows), count_links=True
    )
    assert Counter(map(tuple, components_df.collect())) == Counter(
        brute_force_jaccard_join(tricky_rows, 5, 80)
    )


def test_large_near_duplicate_cluster_skips_block_pair_comparison(spark, monkeypatch):
    monkeypatch.delattr(join_tiles, "_in_block_pairs")
    rng = random.Random(1)
    base_words = words_of(generate_text(1, 200))
    docs_df = make_documents_df(
        spark,
        [(i, " ".join(apply_random_edits(base_words, 1, rng))) for i in range(1200)],
    )
    assert (
        JaccardJoin(block_sets=64)
        .components(docs_df)
        .filter("component_id = 0")
        .count()
        == 1200
    )


def test_deduplicate_keeps_one_row_per_component_with_all_columns(odd_documents):
    deduplicated_df = JaccardJoin().deduplicate(odd_documents)
    expected = {
        doc_id
        for doc_id, _, component_id, _ in brute_force_jaccard_join(
            EDGE_CASE_ROWS, 5, 80
        )
        if doc_id == component_id
    }
    assert deduplicated_df.columns == odd_documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input(no_documents):
    assert JaccardJoin().components(no_documents).isEmpty()


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
