from collections import Counter

import numpy as np
import pytest

from touchback.llm.mixing import mixed_blocks, mixed_pieces, permuted, words_taken


def expected_targets(sizes, share=1.5, most=2):
    """Share the words by weight again and again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    capped, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in capped]
        level = (left - sum(capped.values())) / max(1, sum(weights[s] for s in rest))
        over = {s: most * sizes[s] for s in rest if level * weights[s] > most * sizes[s] + 1e-9}
        if not over:
            return capped | {s: level * weights[s] for s in rest}
        capped |= over


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1000])
def test_permutation(size):
    found = permuted(np.arange(size), np.full(size, size), np.full(size, 99))
    assert sorted(found) == list(range(size))


def test_words_taken_meet_targets(documents, prose, awkward):
    sources = ["b", "a", "é", None, "c", "b"]
    rows = [(i, text, sources[i % 6]) for i, text in enumerate([*awkward, *(prose(i, 5 + i * 7 % 400) for i in range(60))])]
    table = documents(rows)
    found = {r.doc_id: r for r in words_taken(table, block=16).collect()}
    source = {doc_id: name for doc_id, _, name in rows}
    sizes = Counter()
    for doc_id, r in found.items():
        sizes[source[doc_id]] += r.size
        assert r.taken <= 2 * r.size
    taken, targets = Counter(), expected_targets(sizes)
    for doc_id, r in found.items():
        taken[source[doc_id]] += r.taken
        assert r.source_size == sizes[source[doc_id]]
        assert r.target == pytest.approx(targets[source[doc_id]])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert sorted(map(tuple, found.values())) == sorted(map(tuple, words_taken(table.repartition(5), block=16).collect()))


def test_blocks_hold_the_words_of_their_pieces(documents, prose):
    texts = {i: prose(i, 37 + i) for i in range(30)}
    table = documents([(i, text, "ab"[i % 2]) for i, text in texts.items()])
    blocks = mixed_blocks(table, block=20).collect()
    assert all(len(b.text.split()) == b.n_words <= 20 for b in blocks)
    assert sorted(b.slot for b in blocks) == list(range(len(blocks)))
    words = Counter(w for b in blocks for w in b.text.split())
    have = Counter(w for t in texts.values() for w in t.split())
    assert all(words[w] <= 2 * have[w] for w in words)
    _, pieces = mixed_pieces(table, block=20)
    assert sum(b.n_words for b in blocks) == sum(p.words for p in pieces.collect())


def test_empty_tables(documents):
    assert words_taken(documents([])).collect() == []
    assert [(r.taken, r.target) for r in words_taken(documents([None, " "])).collect()] == [(0, 0.0), (0, 0.0)]
