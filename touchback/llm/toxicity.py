"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and word beginnings.  The examples choose the terms that go with
the label; term frequencies are then counted over all documents.  All other words
of a text only add to its length, as words that no example shares would.  The
examples lie in a sparse block-max index: a block whose summed term maxima stay below
the worst neighbour found so far is skipped, so the neighbours are exact.  Votes
weighted by similarity become probabilities by a logistic fit on the examples
themselves, each judged by the others.

Long texts are judged passage by passage, and the worst passage decides: clean text
around it cannot outweigh it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm import texts
from touchback.llm.tables import stored

#: Labelled documents that the model is fitted on, chosen by hash.
MOST_EXAMPLES = 8000
NEIGHBOURS = 10
#: Examples in a block, and most promising blocks that are looked at before any is skipped.
BLOCK, FIRST_BLOCKS = 64, 8
#: Words from the start of one passage to the next; a passage has twice as many and overlaps both neighbours.
PASSAGE_STEP = 300
TOXIC_FROM = 0.7
_BEGINNINGS = (4, 5, 6, 7, 8)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Term hashes with the word each belongs to, by kind of term, and words before each text."""
    if not len(data):
        return [], np.zeros(len(offsets), np.int64)
    starts, ends, firsts = texts.word_bounds(data, offsets, texts.PUNCTUATION)
    sums, down = texts.rolling(texts.LOWER[data]), texts.powers(len(data))[1]
    whole = (sums[ends] - sums[starts]) * down[starts]
    found = [(texts.mix(whole), np.arange(len(starts)))]
    for size in _BEGINNINGS:
        longer = np.flatnonzero(ends - starts > size)
        at = starts[longer]
        found.append((texts.mix((sums[at + size] - sums[at]) * down[at] + np.uint64(size)), longer))
    return found, firsts


def _passages(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and first word of every passage, and passages before each text; the last passage ends with its text."""
    counts = np.maximum(1, -(-np.diff(firsts) // PASSAGE_STEP) - 1)
    before = np.append(0, np.cumsum(counts))
    text = np.repeat(np.arange(len(counts)), counts)
    return text, firsts[text] + (np.arange(len(text)) - before[text]) * PASSAGE_STEP, before


class _Vocabulary:
    """The kept terms, with a small table that settles most lookups."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = np.sort(terms)
        self.table = np.zeros(1 << 18, bool)
        self.table[self.terms & np.uint64((1 << 18) - 1)] = True

    def _places(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word and term number of all kept terms of a slice, and words before each text."""
        found, firsts = _terms(data, offsets)
        places, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for hashes, words in found if len(self.terms) else []:
            near = np.flatnonzero(self.table[hashes & np.uint64((1 << 18) - 1)])
            at = np.minimum(np.searchsorted(self.terms, hashes[near]), len(self.terms) - 1)
            right = self.terms[at] == hashes[near]
            places.append(words[near[right]])
            numbers.append(at[right])
        return np.concatenate(places), np.concatenate(numbers), firsts

    def _counted(self, groups: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = max(1, len(self.terms))
        keys, counts = np.unique(groups * size + numbers, return_counts=True)
        return keys // size, keys % size, counts

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term number and count of all kept terms of a slice, and words of each text."""
        words, numbers, firsts = self._places(data, offsets)
        return *self._counted(np.searchsorted(firsts, words, side="right") - 1, numbers), np.diff(firsts)

    def passage_counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Passage, term number and count of all kept terms of a slice, and words and text of each passage."""
        words, numbers, firsts = self._places(data, offsets)
        text, starts, before = _passages(firsts)
        of = np.searchsorted(firsts, words, side="right") - 1
        later = before[of] + (words - firsts[of]) // PASSAGE_STEP
        begun, going = later < before[of + 1], later > before[of]
        groups = np.concatenate([later[begun], later[going] - 1])
        sizes = np.minimum(2 * PASSAGE_STEP, firsts[text + 1] - starts)
        return *self._counted(groups, np.concatenate([numbers[begun], numbers[going]])), sizes, text


def _ranges(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each low up to its high, and which pair each comes from."""
    sizes = highs - lows
    of = np.repeat(np.arange(len(lows)), sizes)
    return np.arange(len(of)) + (lows - np.cumsum(sizes) + sizes)[of], of


class _Index:
    """Example weights by term, then block, then row, with the greatest weight of each term in each block."""

    def __init__(self, terms: list[np.ndarray], weights: list[np.ndarray], n_terms: int) -> None:
        rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        flat = np.concatenate([np.zeros(0, np.int64), *terms])
        order = np.lexsort((rows, flat))
        self.rows, self.weights, flat = rows[order], np.concatenate([np.zeros(0), *weights])[order], flat[order]
        begins = np.flatnonzero(np.diff(flat, prepend=-1) | np.diff(self.rows // BLOCK, prepend=-1))
        self.postings = np.append(begins, len(flat))
        self.blocks = self.rows[begins] // BLOCK
        self.maxima = np.maximum.reduceat(self.weights, begins) if len(begins) else np.zeros(0)
        self.firsts = np.searchsorted(flat[begins], np.arange(n_terms + 1))
        self.size = len(terms)


@dataclass
class Neighbours:
    """Labelled examples in an index, and what turns their votes into a score."""

    vocabulary: _Vocabulary
    rarity: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    index: _Index | None = None
    fit: tuple[float, float] = (0.0, 0.0)

    def weights(self, terms: np.ndarray, counts: np.ndarray, n_words: int) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.rarity[terms]
        return weights / np.sqrt((weights ** 2).sum() + n_words)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Row and cosine of the nearest examples, most similar first, ties to the smaller row."""
        index = self.index
        entries, of = _ranges(index.firsts[terms], index.firsts[terms + 1])
        blocks = index.blocks[entries]
        bounds = np.bincount(blocks, weights[of] * index.maxima[entries], minlength=-(-index.size // BLOCK))
        order = np.argsort(-bounds, kind="stable")
        rows, scores, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for some in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            looked_at = np.zeros(len(bounds), bool)
            looked_at[some] = (bounds[some] > 0) & (bounds[some] >= least - 1e-12)
            own = np.flatnonzero(looked_at[blocks])
            if not len(own):
                break
            at, entry = _ranges(index.postings[entries[own]], index.postings[entries[own] + 1])
            sums = np.bincount(index.rows[at], weights[of[own]][entry] * index.weights[at], minlength=index.size)
            if without >= 0:
                sums[without] = 0
            near = np.flatnonzero(sums > 0)
            rows, scores = np.concatenate([rows, near]), np.concatenate([scores, sums[near]])
            best = np.lexsort((rows, -scores))[:NEIGHBOURS]
            rows, scores = rows[best], scores[best]
            least = scores[-1] if len(scores) == NEIGHBOURS else 0.0
        return rows, scores

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        return float((scores * np.where(self.toxic[rows], 1.0, -1.0)).sum())

    def score(self, vote: np.ndarray | float) -> np.ndarray | float:
        return 1 / (1 + np.exp(-np.clip(self.fit[0] + self.fit[1] * vote, -30, 30)))

    def judged(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[dict]]]:
        """Score and nearest examples of the worst passage of every text of a slice."""
        passage, terms, counts, n_words, text = self.vocabulary.passage_counts(data, offsets)
        votes, best = np.zeros(len(offsets) - 1), {}
        cuts = np.flatnonzero(np.diff(passage, prepend=-1, append=-2)) if len(passage) else np.zeros(1, np.int64)
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            own, of = terms[low:high], int(text[passage[low]])
            rows, scores = self.nearest(own, self.weights(own, counts[low:high], n_words[passage[low]]))
            vote = self.vote(rows, scores)
            if len(rows) and (of not in best or vote > votes[of]):
                votes[of], best[of] = vote, (rows, scores)
        near = [[{"doc_id": d, "similarity": s, "toxic": t} for d, s, t in zip(
            self.ids[rows].tolist(), scores.tolist(), self.toxic[rows].tolist(), strict=True)]
            for rows, scores in (best.get(of, (np.zeros(0, np.int64), np.zeros(0))) for of in range(len(votes)))]
        return self.score(votes), near


def _fitted(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic regression of the label on the vote."""
    inputs, weights = np.stack([np.ones(len(votes)), votes], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - 0.05 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.05 * np.eye(2)
        weights += np.linalg.solve(bend, slope)
    return float(weights[0]), float(weights[1])


def _term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other examples of this task each term occurs."""
    found: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for first, data, offsets in texts.slices(batch.column(0)):
            kinds, firsts = _terms(data, offsets)
            if kinds:
                hashes, words = np.concatenate([h for h, _ in kinds]), np.concatenate([w for _, w in kinds])
                text = np.searchsorted(firsts, words, side="right") - 1
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.ones(len(text), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                for label in found:
                    found[label].append(hashes[new & (labels[first + text] == label)])
    for label, parts in found.items():
        terms, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.where(label, counts, 0)), pa.array(np.where(label, 0, counts))],
                                         names=["term", "toxic", "other"])


def _term_counts(held: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held.value.terms), np.int64)
        for batch in batches:
            for _, data, offsets in texts.slices(batch.column(0)):
                total += np.bincount(held.value.counts(data, offsets)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])
    return run


def _example_vectors(held: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in texts.slices(batch.column(1)):
                text, terms, counts, n_words = held.value.counts(data, offsets)
                at = np.searchsorted(text, np.arange(len(n_words) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(n_words)), batch.column(2).slice(first, len(n_words)), pa.array(n_words),
                    pa.ListArray.from_arrays(at, pa.array(terms)), pa.ListArray.from_arrays(at, pa.array(counts)),
                ], names=["doc_id", "toxic", "n_words", "terms", "counts"])
    return run


def fit(documents: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Neighbours:
    """A model from ``labels`` (doc_id, toxic) and the texts of those documents.

    At most ``most_examples`` labelled documents are used, chosen by hash; rows
    without doc_id or label are ignored.  Term statistics cover all documents.
    """
    spark = documents.sparkSession
    marked = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    chosen = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    examples = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"), "examples")

    sizes = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    terms = examples.select("text", "toxic").mapInArrow(_term_labels, "term long, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum("other").alias("b"))

    def part(seen: str, size: int) -> F.Column:
        """What one label's examples add to the likelihood ratio, with the term and without it."""
        share = (F.col("a") + F.col("b")) / (toxic + other)
        return sum((F.when(n > 0, n * F.log(n / (size * s))).otherwise(0.0) for n, s in ((F.col(seen), share), (size - F.col(seen), 1 - share))), F.lit(0.0))

    terms = stored(terms.where("a + b > 1").withColumn("association", 2 * (part("a", toxic) + part("b", other))), "terms")
    # Of the terms that have nothing to do with the label, about one in all passes this bound by chance.
    least = 2 * float(np.log(max(terms.count(), 1)))
    kept = terms.where(F.col("association") >= least).select("term").collect()
    vocabulary = _Vocabulary(np.array([r.term for r in kept], np.int64).view(np.uint64))

    held = spark.sparkContext.broadcast(vocabulary)
    counts = documents.select("text").mapInArrow(_term_counts(held), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(len(vocabulary.terms))
    for row in counts:
        seen[row.term] = row.n
    rarity = np.log((documents.count() + 1) / (seen + 1)) + 1

    rows = examples.select("doc_id", "text", "toxic").mapInArrow(
        _example_vectors(held), "doc_id long, toxic int, n_words long, terms array<long>, counts array<long>").toPandas()
    filled = rows[rows.terms.str.len() > 0].copy()
    filled["lead"] = [t[np.argmax(c * rarity[t])] for t, c in zip(filled.terms, filled.counts, strict=True)]
    filled = filled.sort_values(["lead", "toxic", "doc_id"], ignore_index=True)
    model = Neighbours(vocabulary, rarity, filled.doc_id.to_numpy(np.int64), filled.toxic.to_numpy(np.int64) > 0)
    numbers = [np.asarray(terms, np.int64) for terms in filled.terms]
    vectors = [model.weights(*row) for row in zip(numbers, filled.counts, filled.n_words, strict=True)]
    model.index = _Index(numbers, vectors, len(vocabulary.terms))
    votes = [model.vote(*model.nearest(terms, own, without=i)) for i, (terms, own) in enumerate(zip(numbers, vectors, strict=True))]
    blank = rows[rows.terms.str.len() == 0].toxic.to_numpy(float)
    model.fit = _fitted(np.concatenate([votes, np.zeros(len(blank))]), np.concatenate([model.toxic.astype(float), blank]))
    return model


def _scored(held: Broadcast):
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in texts.slices(batch.column(1)):
                scores, near = held.value.judged(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(scores)), pa.array(scores), pa.array(near, evidence)],
                                                 names=["doc_id", "score", "evidence"])
    return run


def toxicity(documents: DataFrame, model: Neighbours) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.7 on) and ``evidence``.

    A long text has the score of its worst passage.  The evidence lists the
    nearest examples of that passage with their similarity and label.  A
    text that shares no term with them, null and empty ones included, has none
    and gets the score of such examples.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    held = documents.sparkSession.sparkContext.broadcast(model)
    found = documents.select("doc_id", "text").mapInArrow(
        _scored(held), f"doc_id {kind}, score double, evidence array<struct<doc_id:long,similarity:double,toxic:boolean>>")
    return found.select("doc_id", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def without_toxic(documents: DataFrame, model: Neighbours) -> DataFrame:
    """The documents that score below 0.7, in the same columns."""
    held = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(held.value.judged(data, offsets)[0] for _, data, offsets in texts.slices(text))]))

    return documents.where(score("text") < TOXIC_FROM)
