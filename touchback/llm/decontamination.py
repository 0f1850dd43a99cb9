"""Benchmark passages in documents, found with a suffix automaton of all benchmark items.

The automaton accepts every run of words of every item.  Document words stream
through it while the length of the longest match that ends at each word is
tracked; a match as long as a window is a hit.  Only stretches of words whose
short word runs all occur in the benchmark are streamed, which leaves out nearly
all text without losing a match.
"""

from __future__ import annotations

import math
import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm import texts

#: Most benchmark characters in one automaton; a larger benchmark takes several passes.
PART_CHARS = 8_000_000
_GRAM = 3


class SuffixAutomaton:
    """Suffix automaton of several word sequences, with the windows that end in each state.

    Nearly every state is followed by one word only and ends the windows of few
    items, so states live in flat arrays; only further following words need a
    dictionary, and equal sets of windows are kept once.
    """

    def __init__(self) -> None:
        self.word, self.to = array("Q"), array("i")
        self.more: dict[int, dict[int, int]] = {}
        self.link, self.length, self.ends = array("i"), array("i"), array("i")
        self.windows: list[frozenset[tuple[int, str | None]]] = [frozenset()]
        self._known = {self.windows[0]: 0}
        self._state(0, -1)

    def _state(self, length: int, link: int) -> int:
        for column, value in ((self.word, 0), (self.to, -1), (self.link, link), (self.length, length), (self.ends, 0)):
            column.append(value)
        return len(self.to) - 1

    def _next(self, state: int, word: int) -> int:
        """The state after ``word``, or -1."""
        if self.to[state] >= 0 and self.word[state] == word:
            return self.to[state]
        return self.more[state].get(word, -1) if state in self.more else -1

    def _follow(self, state: int, word: int, to: int) -> None:
        if self.to[state] < 0 or self.word[state] == word:
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _split(self, before: int, word: int) -> int:
        """The state of ``before`` + ``word``, cloned off if longer matches share it."""
        old = self._next(before, word)
        if self.length[old] == self.length[before] + 1:
            return old
        clone = self._state(self.length[before] + 1, self.link[old])
        self.word[clone], self.to[clone] = self.word[old], self.to[old]
        if old in self.more:
            self.more[clone] = dict(self.more[old])
        self.link[old] = clone
        while before >= 0 and self._next(before, word) == old:
            self._follow(before, word, clone)
            before = self.link[before]
        return clone

    def add(self, words: Iterable[int]) -> None:
        last = 0
        for word in words:
            if self._next(last, word) >= 0:
                last = self._split(last, word)
                continue
            new, before = self._state(self.length[last] + 1, 0), last
            while before >= 0 and self._next(before, word) < 0:
                self._follow(before, word, new)
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._split(before, word)
            last = new

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest match that ends there."""
        state = length = 0
        for word in words:
            after = self._next(state, word)
            while state and after < 0:
                state = self.link[state]
                length = self.length[state]
                after = self._next(state, word)
            if after >= 0:
                state, length = after, length + 1
            yield state, length

    def mark(self, words: list[int], window: int, item: str | None) -> None:
        """Note which states end a window of this item."""
        size = min(window, len(words))
        for state, length in self.matches(words):
            if length >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                found = self.windows[self.ends[state]] | {(size, item)}
                self.ends[state] = self._known.setdefault(found, len(self.windows))
                if self.ends[state] == len(self.windows):
                    self.windows.append(found)

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Windows found in ``words``: start, end and the items that hold them."""
        for end, (state, length) in enumerate(self.matches(words), 1):
            while state > 0:
                for size, item in self.windows[self.ends[state]]:
                    if size <= length:
                        yield end - size, end, {item} - {None}
                state = self.link[state]


class _Screen:
    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        ids, column = [i for i, _ in items], pa.array([t for _, t in items], pa.string())
        self.automaton = SuffixAutomaton()
        found = []
        for first, data, offsets in texts.slices(column):
            words, at = texts.word_hashes(data, offsets, texts.PUNCTUATION)
            found += [(ids[first + i], words[at[i]:at[i + 1]]) for i in range(len(offsets) - 1) if at[i] < at[i + 1]]
        shortest = min([window, *(len(w) for _, w in found)])
        self.gram = min(_GRAM, shortest)
        self.run = shortest - self.gram + 1
        for _, words in found:
            self.automaton.add(words.tolist())
        for item, words in found:
            self.automaton.mark(words.tolist(), window, item)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *(texts.shingles(w, self.gram) for _, w in found)]))
        self.low = np.uint64((1 << min(26, max(20, 6 + len(self.grams).bit_length()))) - 1)
        self.table = np.zeros(int(self.low) + 1, bool)
        self.table[self.grams & self.low] = True

    def stretches(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of words in one text that may hold a window."""
        if len(words) < self.gram or not len(self.grams):
            return
        grams = texts.shingles(words, self.gram)
        known = self.table[grams & self.low]
        for k in range(1, self.gram):
            edge = at[1:-1] - k
            known[edge[(edge >= 0) & (edge < len(known))]] = False
        places = np.flatnonzero(known)
        places = places[np.isin(grams[places], self.grams)]
        if not len(places):
            return
        apart = (np.diff(places) > 1) | (np.diff(np.searchsorted(at, places, side="right")) > 0)
        cuts = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(places)]])
        for k in np.flatnonzero(np.diff(cuts) >= self.run):
            yield int(places[cuts[k]]), int(places[cuts[k + 1] - 1]) + self.gram

    def screen(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, list], dict[int, set[str]]]:
        """Word counts, hit word ranges and items of each text of a slice."""
        words, at = texts.word_hashes(data, offsets, texts.PUNCTUATION)
        spans, items = defaultdict(list), defaultdict(set)
        for start, end in self.stretches(words, at):
            text = int(np.searchsorted(at, start, side="right")) - 1
            for a, b, owners in self.automaton.hits(words[start:end].tolist()):
                spans[text].append((start + a - int(at[text]), start + b - int(at[text])))
                items[text] |= owners
        return np.diff(at), spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    starts, ends, _ = texts.word_bounds(data, np.array([0, len(data)]), texts.PUNCTUATION)
    kept, last = [], 0
    for a, b in spans:
        kept.append(raw[last:starts[a]])
        last = ends[b - 1]
    return b"".join([*kept, raw[last:]]).decode()


#: The automaton this worker process last built, by the key of its broadcast items.
_BUILT: dict[str, _Screen] = {}


def _screened(items: Broadcast, key: str, window: int, last: bool, clean: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _BUILT:
            _BUILT.clear()
            _BUILT[key] = _Screen(items.value, window)
        for batch in batches:
            before = batch.column(2), batch.column(3)
            for first, data, offsets in texts.slices(batch.column(1)):
                counts, spans, found = _BUILT[key].screen(data, offsets)
                text = batch.column(1).slice(first, len(counts))
                spans = [_merged([(s["start"], s["end"]) for s in old.as_py()] + spans.get(i, [])) for i, old in enumerate(before[0].slice(first, len(counts)))]
                owners = [sorted({*old.as_py(), *found.get(i, ())}) for i, old in enumerate(before[1].slice(first, len(counts)))]
                if last and clean and any(spans):
                    text = pa.array([_without(t.as_py(), s) if s else t.as_py() for t, s in zip(text, spans, strict=True)], pa.string())
                elif last and not clean:
                    text = pa.nulls(len(counts), pa.string())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(counts)), text,
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(owners, pa.list_(pa.string())), pa.array(counts),
                ], names=["row", "text", "spans", "items", "n_words"])
    return run


def _passages(documents: DataFrame, benchmark: DataFrame, window: int, clean: bool) -> DataFrame:
    spark = documents.sparkSession
    others = [c for c in documents.columns if c != "text"] if clean else ["doc_id"]
    frame = documents.select(
        F.struct(*others).alias("row"), "text", F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    parts = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PART_CHARS))
    schema = frame.withColumn("n_words", F.lit(0).cast("long")).schema
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else items
        held = spark.sparkContext.broadcast([(r.item, r.text) for r in own.distinct().collect()])
        frame = frame.select("row", "text", "spans", "items").mapInArrow(_screened(held, uuid.uuid4().hex, window, part == parts - 1, clean), schema)
    return frame


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document lie in passages of benchmark items.

    A word is a run of letters, digits and non-ASCII characters, A-Z lower-cased.
    A passage is ``window`` consecutive words of an item, or a whole shorter
    item.  Returns one row per row of ``documents``: ``doc_id``, ``n_words``,
    ``spans`` (hit word ranges, end exclusive, merged) and ``items`` (ids of items
    with passages there, as sorted strings).  Null and blank texts have no words;
    items without words match nothing; an item without id marks words but is
    not listed.
    """
    return _passages(documents, benchmark, window, clean=False).select("row.doc_id", "n_words", "spans", "items")


def decontaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages, in the same columns.

    Passages are cut out of the texts, and ``n_chars`` follows where it is a
    column.  A document of which more than the share ``most`` of all words was
    hit is dropped whole.  Documents without hits stay as they are, null texts too.
    """
    found = _passages(documents, benchmark, window, clean=True)
    hit = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    kept = found.where(hit <= F.col("n_words") * most)
    columns = {c: F.col(f"row.`{c}`") for c in documents.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        kind = documents.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.size("spans") > 0, F.length("text").cast(kind)).otherwise(columns["n_chars"])
    return kept.select(*(columns[c].alias(c) for c in documents.columns))
