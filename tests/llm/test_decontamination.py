import re

import pytest

from touchback.llm import decontamination
from touchback.llm.decontamination import contamination, decontaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items, window):
    found = []
    for text in texts:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= {str(item_id)} - {"None"}
        found.append((len(own), hit, sorted(ids)))
    return found


@pytest.fixture
def items(prose):
    return [(1, prose(100, 40)), (2, prose(101, 25)), (3, "few words"), (10, prose(100, 40)), (None, prose(102, 15)), (5, None), (6, "?!"), (3, "few words")]


def make(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("part", [8_000_000, 300])
def test_hits_match_direct_search(spark, documents, prose, awkward, items, part, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_CHARS", part)
    first, second = items[0][1].split(), items[1][1].split()
    texts = [*awkward, " ".join(first[3:20]).upper(), " ".join(first[:9]), " ".join([*first[5:15], *second[2:13]]), "a FEW -- words; few words",
             prose(5) + ". " + items[4][1] + " " + prose(6), " ".join(first[:12] + first[:12])]
    found = {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"]) for r in contamination(documents(texts), make(spark, items)).collect()}
    assert found == dict(enumerate(brute(texts, items, 10)))


def test_passages_are_cut_out(spark, documents, prose, items):
    whole, passage = prose(7, 100), items[0][1]
    table = documents([whole, f"{whole}. {passage}! {whole}", passage, None, ""])
    found = {r.doc_id: r for r in decontaminated(table, make(spark, items)).collect()}
    assert found[0].text == whole and found[1].text == f"{whole}. ! {whole}"
    assert found[1].n_chars == len(found[1].text) and found[1].row == "extra"
    assert set(found) == {0, 1, 3, 4} and found[3].text is None


def test_without_items_or_documents(spark, documents, items):
    assert [r.spans for r in contamination(documents(["some text"]), make(spark, [])).collect()] == [[]]
    assert contamination(documents([]), make(spark, items)).collect() == []
