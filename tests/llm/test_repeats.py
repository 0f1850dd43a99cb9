import hashlib
from collections import Counter

import pytest

from touchback.llm.repeats import LENGTH, repeat_groups, repeated_spans


def brute(texts):
    """Bytes in strings that start at two places, by looking at every string."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[k:k + LENGTH] for r in raw for k in range(len(r) - LENGTH + 1))
    found = []
    for r in raw:
        gone = set()
        for k in range(len(r) - LENGTH + 1):
            if seen[r[k:k + LENGTH]] > 1:
                gone.update(range(k, k + LENGTH))
        found.append((len(r), sorted(gone), hashlib.sha256(bytes(b for k, b in enumerate(r) if k not in gone)).hexdigest()))
    return found


@pytest.fixture
def repeating(prose):
    long, other = prose(1, 120), prose(2, 120)
    edge = long.encode()[:LENGTH].decode(errors="ignore")
    return [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 300, edge, long, "a" + long + "b", other[:400] + long[50:390] + other[400:],
            prose(3) + long[100:330], prose(4) + other[20:300] + long[10:260] + prose(5), long[:150] + "!" + long[150:],
            *(prose(10 + i, 10) + other[100:350] + prose(30 + i, 10) for i in range(12)), "\x00" * 250, prose(6, 300), prose(6, 300)]


@pytest.mark.parametrize("most", [100_000, 2])
def test_removed_bytes_match_direct_search(documents, repeating, most):
    found = {r.doc_id: (r.n_bytes, [k for s in r.spans for k in range(s.start, s.end)], r.kept_sha256)
             for r in repeated_spans(documents(repeating), most).collect()}
    assert found == dict(enumerate(brute(repeating)))


@pytest.mark.parametrize("most", [100_000, 2])
def test_groups_hold_every_place_of_their_string(documents, repeating, most):
    raw = [(t or "").encode() for t in repeating]
    groups, covered = {}, [set() for _ in raw]
    for r in repeat_groups(documents(repeating), most).collect():
        groups.setdefault(r.string, []).append((r.doc_id, r.start, r.end))
        covered[r.doc_id].update(range(r.start, r.end))
    for places in groups.values():
        doc, start, end = places[0]
        string = raw[doc][start:end]
        every = [(d, k, k + len(string)) for d, text in enumerate(raw) for k in range(len(text) - len(string) + 1) if text.startswith(string, k)]
        assert len(string) >= LENGTH and len(every) > 1 and sorted(places) == every
    assert [sorted(c) for c in covered] == [gone for _, gone, _ in brute(repeating)]


def test_groups_are_as_long_as_all_their_places_allow(documents, prose):
    common = prose(1, letters="abcdeimnorst")[:210]
    texts = [f"{n}{common[:size]}{n}{prose(10 + n)}" for n, size in enumerate([210, 210, 204])]
    groups = {}
    for r in repeat_groups(documents(texts)).collect():
        groups.setdefault(r.string, set()).add((r.doc_id, r.start, r.end))
    assert sorted(map(sorted, groups.values())) == [[(0, 1, 205), (1, 1, 205), (2, 1, 205)], [(0, 1, 211), (1, 1, 211)]]


def test_rows_that_repeat_an_id(documents, prose):
    text = prose(1, 100)
    found = repeated_spans(documents([(1, text, "a"), (1, text, "a"), (None, text, "a"), (2, prose(2, 100), "a")])).collect()
    assert sorted((r.doc_id or 0, sum(s.end - s.start for s in r.spans) == r.n_bytes) for r in found) == [(0, True), (1, True), (1, True), (2, False)]


def test_empty_table(documents):
    assert repeated_spans(documents([])).collect() == repeat_groups(documents([])).collect() == []
