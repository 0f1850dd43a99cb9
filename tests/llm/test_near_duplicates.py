import random
import re

import pytest

from touchback.llm import near_duplicates as module
from touchback.llm.components import components
from touchback.llm.near_duplicates import near_duplicates


def brute(rows, size, percent):
    """Shingle counts and components by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize(("size", "percent", "crowd"), [(3, 85, 10_000), (5, 80, 10_000), (5, 80, 0)])
def test_components_match_all_pairs(documents, prose, awkward, monkeypatch, size, percent, crowd):
    monkeypatch.setattr(module, "CROWD", crowd)
    chance = random.Random(5)
    rows = list(awkward)
    for group in range(6):
        words = prose(group + 10, 120).split()
        for _ in range(12):  # chains: each copy changes the one before it
            words = list(words)
            for _ in range(chance.randint(0, 4)):
                words[chance.randrange(len(words))] = f"w{chance.random()}"
            rows.append(" ".join(words))
    chance.shuffle(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(rows), size, percent).collect()}
    assert found == brute(enumerate(rows), size, percent)


def test_a_common_template_makes_no_pairs(documents, prose, monkeypatch):
    template, written = prose(1, 60), {}

    def counting(frame, label):
        written[label] = stored(frame, label)
        return written[label]

    stored = module.stored
    monkeypatch.setattr(module, "stored", counting)
    monkeypatch.setattr(module, "CROWD", 10)
    rows = [f"{template} {prose(i + 2, 60)}" for i in range(1500)]
    rows += [f"{rows[i]} changed" for i in range(0, 1500, 100)]  # real copies among them
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found if not r.kept} == {1500 + i: 100 * i for i in range(15)}
    assert written["apart"].where("crowded").count() > 0
    assert written["rest"].count() + written["rare-shingles"].count() < 3 * len(rows)


def test_rows_without_id_and_repeated_rows(documents, prose):
    found = near_duplicates(documents([(None, prose(1), "a"), (4, prose(1), "a"), (4, prose(1), "a"), (9, prose(1), "a")])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [(-1, -1, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(1, 40)] + [(90, 80), (90, 80), (100, 80)]
    found = components(spark.createDataFrame(links, "high long, low long"))
    assert sorted(map(tuple, found.collect())) == [*((i, 1) for i in range(1, 41)), (80, 80), (90, 80), (100, 80)]
