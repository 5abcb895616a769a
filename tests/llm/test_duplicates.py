"""Near-duplicates, repeated passages and repeated strings against brute force over small texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from earlysignal.llm import near_duplicates, substring_dedup, suffix_dedup
from earlysignal.llm.components import connected_components
from earlysignal.llm.suffix_sort import sorted_groups
from tests.llm.small_docs import LOWER, SPACES, documents, empty, prose, texts


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def shingle_set(text: str | None) -> frozenset:
    w = SPACES.findall((text or "").translate(LOWER))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def groups(rows: dict[int, str | None]) -> dict[int, int]:
    sets, label = {d: shingle_set(t) for d, t in rows.items()}, {d: d for d in rows}
    links = [(a, b) for a in rows for b in rows if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_brute_force(spark):
    rows = texts()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents(spark)).collect()}
    label = groups(rows)
    assert got == {d: (len(shingle_set(t)), label[d], label[d] == d) for d, t in rows.items()}


def test_parity_maps_never_overstate_a_difference():
    """Sets that share k of n values differ in 2 * (n - k): maps may differ in fewer bits, not in more."""
    values = np.random.default_rng(3).integers(0, 2**63, 3000, dtype=np.uint64)
    for size, shared in ((1, 0), (40, 40), (100, 85), (2000, 1000)):
        pair = np.concatenate([values[:size], values[size - shared : 2 * size - shared]])
        maps = near_duplicates._parity_maps(pair, np.repeat([0, 1], size), 2)
        bits = sum(int(x).bit_count() for x in (maps[0] ^ maps[1]).view(np.uint64))
        assert bits <= 2 * (size - shared)
        assert size > 100 or bits >= 1.8 * (size - shared)


def test_links_reach_across_a_chain_of_edits(spark):
    """Each text is close to the next one only, and the group still hangs together."""
    words, rows = prose(9, 400), {}
    for i in range(12):
        rows[100 - i] = " ".join(words)
        for k in range(4):
            words[i * 30 + k * 7] = f"edit{i}-{k}"
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    assert got == groups(rows)


def test_keeping_one_of_each_keeps_rows_whole(spark):
    docs = documents(spark)
    kept = near_duplicates.keep_one_of_each(docs)
    label = groups(texts())
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {d for d in label if label[d] == d}


def test_components_of_random_links(spark):
    draw = random.Random(4)
    links = [(draw.randrange(80), draw.randrange(80)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    label = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == label


def passages_that_recur_within_a_document() -> dict[int, str]:
    """Pairs of documents: the second one repeats a passage that the first one holds in part."""
    rows = {}
    for i in range(6):
        shared, tail, other = prose(100 + i, 200), prose(200 + i, 100), prose(300 + i, 100)
        rows |= {100 + 2 * i: " ".join(shared + tail), 101 + 2 * i: " ".join((shared + other) * 2)}
    return rows


def test_repeated_passages_equal_brute_force(spark):
    rows = texts() | passages_that_recur_within_a_document()
    words = {d: SPACES.findall(t or "") for d, t in rows.items()}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][i : i + 50]), d)
    want = {}
    for d, w in words.items():
        gone = {i + k for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < d for k in range(50)}
        want[d] = (len(w), len(gone), digest(" ".join(x for i, x in enumerate(w) if i not in gone).encode()))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.remove_repeated_passages(documents(spark, rows)).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_repeated_strings_equal_brute_force(spark):
    data = {d: (t or "").encode() for d, t in texts().items()}
    seen = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    want = {}
    for d, b in data.items():
        gone = np.zeros(len(b) + 2, np.int8)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i + 1 : i + 401] = 1
        kept = np.frombuffer(b, np.uint8)[gone[1:-1] == 0].tobytes()
        want[d] = (len(b), int(gone.sum()), int((np.diff(gone) == 1).sum()), digest(kept))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.remove_repeated_strings(documents(spark)).collect()}
    assert got == want and any(v[1] for v in want.values())


@pytest.mark.parametrize("seed", range(20))
def test_deep_shallow_order_equals_plain_sorting(seed):
    draw = random.Random(seed)
    piece = bytes(draw.choice(b"ab") for _ in range(60))
    text = b"".join(piece[draw.randrange(30) :][: draw.randrange(1, 40)] for _ in range(20)) + bytes(40)
    depth = draw.choice((16, 24, 37))
    order, group = sorted_groups(np.frombuffer(text, np.uint8), np.arange(len(text) - depth + 1), depth, draw.choice((8, 16)))
    found = [text[i : i + depth] for i in order]
    assert found == sorted(found) and sorted(order) == list(range(len(text) - depth + 1))
    assert all((found[i] == found[i - 1]) == (group[i] == group[i - 1]) for i in range(1, len(found)))


def test_empty_tables_give_empty_results(spark):
    none = empty(spark)
    for job in (near_duplicates.near_duplicates, near_duplicates.keep_one_of_each, substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings):
        assert job(none).collect() == []
