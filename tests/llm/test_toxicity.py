import random
from itertools import product

import numpy as np
import pytest

from touchback.llm.toxicity import fit, toxicity, without_toxic

RUDE = ["vilewort", "grubfoot", "mudbrain", "slimehead"]  # invented insults


@pytest.fixture
def corpus(spark, documents, prose, awkward):
    chance = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        words, toxic = prose(i, chance.randint(20, 80)).split(), i % 5 == 0
        for _ in range(4 * toxic):
            words.insert(chance.randrange(len(words)), chance.choice(RUDE))
        rows.append(" ".join(words))
        labels.append((i, int(toxic)))
    odd_labels = [(None, 1), (3, None), (900, 1), (5, 1), (300, 0)]
    return documents([*rows, *awkward]), spark.createDataFrame(labels + odd_labels, "doc_id long, toxic int")


def test_held_out_rows_are_judged_right(corpus):
    table, labels = corpus
    model = fit(table, labels.where("doc_id is null or doc_id % 4 != 1"))
    found = {r.doc_id: r for r in toxicity(table, model).collect()}
    assert len(found) == table.count() and all(0 <= r.score <= 1 for r in found.values())
    held_out = [i for i in range(300) if i % 4 == 1]
    assert all(found[i].predicted == (i % 5 == 0) for i in held_out)
    assert all(e.toxic for e in found[5].evidence[:3]) and not found[300].evidence
    kept = without_toxic(table, model)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.predicted}


def test_clean_text_around_does_not_hide_a_toxic_passage(corpus, documents, prose):
    model = fit(*corpus)
    rude = " ".join(f"{word} {prose(i, 5)}" for i, word in enumerate(RUDE * 2))
    texts = [rude, prose(1, 5000) + " " + rude, rude + " " + prose(2, 5000), prose(3, 550) + " " + rude + " " + prose(4, 20_000), prose(5, 20_000)]
    found = {r.doc_id: r for r in toxicity(documents(texts), model).collect()}
    assert [found[i].predicted for i in range(5)] == [1, 1, 1, 1, 0]
    assert all(e.toxic for e in found[3].evidence[:3])


def test_neighbours_are_exact(corpus):
    model = fit(*corpus)
    index, n_terms = model.index, len(model.vocabulary.terms)
    vectors = np.zeros((len(model.ids), n_terms))
    vectors[index.rows, np.repeat(np.arange(n_terms), np.diff(index.postings[index.firsts]))] = index.weights
    for row in range(0, len(model.ids), 7):
        terms = vectors[row].nonzero()[0]
        weights = vectors[row, terms]
        scores = vectors[:, terms] @ weights
        want = sorted(range(len(scores)), key=lambda i: (-scores[i], i))[:10]
        assert model.nearest(terms, weights)[1] == pytest.approx(scores[want])


def test_every_one_of_many_insults_counts(spark, documents, prose):
    rude = ["".join(letters) for letters in product("fghjklpq", repeat=4)][::3]  # invented insults
    toxic = [" ".join(word for i, word in enumerate(rude) if (i + k) % 20 == 0) for k in range(20)] * 12
    table = documents([*toxic, *(prose(i, 20) for i in range(480))])
    model = fit(table, spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(toxic) + 480)], "doc_id long, toxic int"))
    assert toxicity(documents(rude), model).where("size(evidence) = 0").count() == 0


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity(documents(["a", None]), fit(documents(["a", None]), none)).collect()] == [0, 0]
    assert toxicity(documents([]), fit(documents([]), none)).collect() == []
