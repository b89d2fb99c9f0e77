"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from stayframe.frames import create_small_df
from stayframe.llm import minhash, near_duplicates
from stayframe.llm.components import label_components
from stayframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    make_df_from_rows,
    make_df_from_texts,
    with_conflicting_columns,
    words_of,
)


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    labels = np.arange(len(texts))
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            labels[np.isin(labels, labels[[a, b]])] = min(labels[a], labels[b])
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels.tolist())
    ]


def make_edge_case_corpus() -> list[str | None]:
    rng = random.Random(3)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    near_threshold = [
        replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(250)
    ]
    second_order_variants = [
        replace_random_words(rng, text, 1) for text in near_threshold[:60]
    ]
    with_shared_passage = [
        f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(120)
    ]
    edit_chain = list(
        itertools.accumulate(
            [1] * 40,
            lambda acc, n: replace_random_words(rng, acc, n),
            initial=base[::-1],
        )
    )
    numbers = [str(number) for number in range(22)]
    at_threshold = [" ".join(numbers), " ".join(numbers[:19]), " ".join(numbers[4:])]
    texts = (
        near_threshold
        + second_order_variants
        + with_shared_passage
        + edit_chain
        + at_threshold
    )
    texts += [
        None,
        "",
        " \n",
        "Hi",
        "hi",
        "hi there",
        "HI\tthere ",
        "É",
        "é",
        "x " * 6,
        "x " * 9,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 50)
    texts = make_edge_case_corpus()
    docs = make_df_from_texts(spark, texts)
    groups_df = near_duplicate_groups(
        docs, shingle_words=width, threshold=percent / 100
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(
        texts, width, percent
    )


def test_prunes_templated_pages_without_missing_near_duplicates(spark, monkeypatch):
    rng = random.Random(5)
    template = generate_text(rng, 200)
    pages = [
        f"{template} {generate_text(rng, rng.randint(24, 28))}" for _ in range(400)
    ]
    texts = pages + [replace_random_words(rng, page, 1) for page in pages[:20]]
    original_fn = near_duplicates.choose_askers
    query_ids = set()

    def record_query_ids(*args):
        members_df = original_fn(*args)
        query_ids.update(
            doc_id
            for (doc_id,) in collect_sorted_rows(members_df.filter("asking"), "source")
        )
        return members_df

    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 50)
    monkeypatch.setattr(near_duplicates, "choose_askers", record_query_ids)
    groups_df = near_duplicate_groups(
        make_df_from_texts(spark, texts), shingle_words=3, threshold=0.85
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(texts, 3, 85)
    assert groups_df.filter("NOT kept").count() == 20
    assert query_ids and query_ids <= {*range(20), *range(400, 420)}


def test_members_exactly_at_threshold_are_not_pruned(spark, monkeypatch):
    """Two sets of 37 shingles, with three unique to each, have a Jaccard similarity of 34/40."""
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 1)
    rows = [
        (
            0,
            doc_id,
            37,
            True,
            np.arange(10 * doc_id, 10 * doc_id + num_unique, dtype=np.uint64).tobytes(),
        )
        for doc_id, num_unique in [
            (0, 0),
            (1, 3),
            (2, 3),
            (3, 4),
            (4, 4),
            (4, 4),
            (5, 4),
        ]
    ]
    schema = "neighbourhood long, source long, n_shingles long, outside boolean, difference binary"
    members_df = near_duplicates.choose_askers(
        create_small_df(spark, rows, schema), Fraction(85, 100)
    )
    assert members_df.count() == len(rows)
    assert collect_sorted_rows(members_df.filter("asking"), "source") == [
        (0,),
        (1,),
        (2,),
    ]


def test_dense_subtrees_use_longer_region_prefixes():
    sparse_paths = [[1, number, 0] for number in range(4)]
    dense_paths = [[2, branch, number] for branch in (1, 2) for number in range(20)]
    pairs = set(
        zip(
            *minhash.find_prefix_neighbours(
                np.array([*sparse_paths, *dense_paths, [2, 3, 0]])
            )
        )
    )
    assert set(itertools.combinations(range(4), 2)) <= pairs
    assert (3, 4) not in pairs
    assert {(left, right) for left, right in pairs if left < 24 <= right < 44} == {
        (23, 24)
    }
    assert {(22, 23), (43, 44)} <= pairs
    assert len(pairs) <= 45 * minhash.REGION_SIZE


def test_links_dense_clusters_just_above_threshold(spark):
    rng = random.Random(6)
    texts = []
    for num_copies in [9, 10, 12, 20] * 3:
        page = generate_text(rng, 2000)
        for version in (page, replace_random_words(rng, page, 52)):
            texts += [f"{version} end{i}" for i in range(num_copies)]
    expected = brute_force_near_duplicates(texts, 3, 85)
    assert sum(is_kept for *_, is_kept in expected) == 12
    groups_df = near_duplicate_groups(
        make_df_from_texts(spark, texts), shingle_words=3, threshold=0.85
    )
    assert collect_sorted_rows(groups_df) == expected


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_links_groups_across_dense_subtree_and_batch_boundaries(batch_rows):
    matching_sketch = bytes(minhash.NUM_HASHES // 4)
    other_sketch = b"\xff" * (minhash.NUM_HASHES // 4)
    dense_subtree = [([1, 2, number], other_sketch) for number in range(50)]
    tree = (
        [([1, 1, 0], matching_sketch)] * 20
        + dense_subtree
        + [([1, 3, 0], matching_sketch)] * 20
    )
    rows = [
        {
            "path": b"\0" + np.array(path, np.uint16).tobytes(),
            "doc_id": doc_id,
            "sketch": sketch,
        }
        for doc_id, (path, sketch) in enumerate(tree)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(batch_rows)
    edges = pa.Table.from_batches(minhash.scan_trees(batches, 0.7))
    labels = label_components(
        len(tree), edges["source"].to_numpy(), edges["target"].to_numpy()
    )
    assert labels.tolist() == [0] * 20 + [20] * 50 + [0] * 20


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    text = generate_text(rng, 50)
    long_text = generate_text(rng, 100_000)
    shared_prefix_text = long_text[: len(long_text) // 2] + generate_text(rng, 50_000)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    rows += [
        (7, long_text),
        (8, replace_random_words(rng, long_text, 500)),
        (9, shared_prefix_text),
        (-1, "a"),
        (2**62, "A"),
    ]
    docs = with_conflicting_columns(
        make_df_from_rows(spark, rows), "kept", "count", "listed_id", "digest"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ] == [None, -1, 1, 3, 4, 5, 6, 7, 9]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df_from_texts(spark, [])).isEmpty()
