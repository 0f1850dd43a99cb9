"""Repeated byte strings across a corpus, found with suffix arrays of anchored suffixes.

Sorting every suffix of a corpus is out of reach, but a repeated string of
``LENGTH`` bytes always shows itself at an anchor: the ``GRAM`` bytes with the least
hash in it, which equal strings have at the same place.  Only anchors that occur
more than once matter.  Their suffixes are sorted, and a stack scan over the
common prefix lengths yields the tree of intervals, one for each string that
several suffixes begin with.  Each interval is tested for how far its members also
agree to the left, so that every repeat is found at its full extent and with all
its occurrences, not only with its neighbour in the array.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm import texts
from touchback.llm.tables import stored

LENGTH, GRAM = 200, 64
LEFT = LENGTH - GRAM
#: Most suffixes of one anchor that are sorted in one task; more are compared window by window across tasks.
MOST_SUFFIXES = 100_000
_PIECE = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_CONTEXT = "gram long, key long, pos int, before binary, after binary"
#: A string around an anchor: its hash, and how far it reaches to the left and right of the anchor.
_AROUND = "string long, key long, pos int, left int, right int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _anchor_places(sums: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Where the anchor of every string of full length is, from the prefix sums of some bytes."""
    grams = texts.mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(sums) - GRAM])
    least = _least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), LEFT + 1)
    return (least & _PLACE).astype(np.int64)


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, position in it, gram hash and surroundings hash of every anchor of a slice."""
    marked = np.zeros(len(data), bool)
    inside = np.zeros(len(data) + 1, np.int32)
    whole = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - LENGTH + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    sums, down = texts.rolling(data), texts.powers(len(data))[1]
    for low in range(0, len(data) - LENGTH + 1, _PIECE):
        high = min(len(data), low + _PIECE + LENGTH - 1)
        places = _anchor_places(sums[low:high + 1], down[low:])
        marked[places[inside[low:low + len(places)]] + low] = True
    at = np.flatnonzero(marked)
    text = np.searchsorted(offsets, at, side="right") - 1
    start, end = np.maximum(offsets[text], at - LEFT), np.minimum(offsets[text + 1], at + LENGTH)
    around = texts.mix((sums[end] - sums[start]) * down[start] + (at - start).astype(np.uint64) * np.uint64(1_000_003) + (end - at).astype(np.uint64))
    return text, at - offsets[text], texts.mix((sums[at + GRAM] - sums[at]) * down[at]), around


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for first, data, offsets in texts.slices(batch.column(1)):
            text, pos, gram, around = _anchors(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first + text]), pa.array(pos.astype(np.int32)), pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))],
                names=["key", "pos", "gram", "around"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after each listed anchor."""
    for batch in batches:
        for row in range(batch.num_rows):
            raw, key = batch.column(2)[row].as_py().encode(), batch.column(1)[row].as_py()
            anchors = batch.column(3)[row].as_py()
            at = [a["pos"] for a in anchors]
            yield pa.RecordBatch.from_arrays([
                pa.array([a["gram"] for a in anchors], pa.int64()), pa.array([key] * len(at), pa.int64()), pa.array(at, pa.int32()),
                pa.array([raw[max(0, p - LEFT):p][::-1] for p in at], pa.binary()), pa.array([raw[p:p + LENGTH] for p in at], pa.binary()),
            ], names=["gram", "key", "pos", "before", "after"])


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings as rows of equal width, bytes raised by one so that the filling zero sorts first; their lengths."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
    sizes, steps = np.diff(offsets), np.arange(width)
    rows = data[np.minimum(offsets[:-1, None] + steps, len(data) - 1)] + np.uint8(1)
    rows[steps >= sizes[:, None]] = 0
    return rows, sizes


def _shared(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Lengths of the common beginnings of rows of ``a`` and ``b``."""
    differ = a != b
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1]), most)


def _intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """All intervals of the tree over neighbours' common lengths: length, first row, row after the last."""
    stack: list[tuple[int, int]] = []
    for row, length in enumerate([*common.tolist(), 0]):
        start = row
        while stack and stack[-1][0] > length:
            depth, start = stack.pop()
            yield depth, start, row + 1
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def _repeats(gram: np.ndarray, before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every string that several suffixes begin with.

    Yields its length, the suffixes in the order of what stands before their anchors, and
    how many bytes neighbours in that order have in common there.
    """
    order = np.lexsort((np.ascontiguousarray(after[0]).view(f"S{LENGTH}").ravel(), gram))
    suffixes, sizes, same = after[0][order], after[1][order], gram[order]
    common = _shared(suffixes[1:], suffixes[:-1], np.minimum(sizes[1:], sizes[:-1]))
    common[same[1:] != same[:-1]] = 0
    for length, low, high in _intervals(common):
        rows = order[low:high]
        if high - low > 2:
            rows = rows[np.argsort(np.ascontiguousarray(before[0][rows]).view(f"S{LEFT}").ravel(), kind="stable")]
        yield length, rows, _shared(before[0][rows[1:]], before[0][rows[:-1]], np.minimum(before[1][rows[1:]], before[1][rows[:-1]]))


def _extents(gram: np.ndarray, before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far each suffix's repeats reach to the left and right of its anchor; 0 and 0 without any."""
    left, right = np.zeros(len(gram), np.int64), np.zeros(len(gram), np.int64)
    for length, rows, reach in _repeats(gram, before, after):
        best = np.maximum(np.append(reach, 0), np.append(0, reach))
        found = best + length >= LENGTH
        left[rows[found]] = np.maximum(left[rows[found]], best[found])
        right[rows[found]] = np.maximum(right[rows[found]], length)
    return left, right


def _groups(gram: np.ndarray, before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, int, int]]:
    """Suffixes that share a string which neither side can extend for all of them, and its reach to the left and right."""
    for length, rows, reach in _repeats(gram, before, after):
        for depth, low, high in _intervals(np.where(reach + length >= LENGTH, reach + 1, 0)):
            ahead = after[0][rows[low:high], length] if length < LENGTH else np.zeros(1)
            if not ahead[0] or (ahead != ahead[0]).any():
                yield rows[low:high], depth - 1, length


def _span_rows(rows: dict[str, pa.Array]) -> pa.RecordBatch:
    left, right = _extents(rows["gram"].to_numpy(), _matrix(rows["before"], LEFT), _matrix(rows["after"], LENGTH))
    found, pos = np.flatnonzero(right), rows["pos"].to_numpy().astype(np.int64)
    return pa.RecordBatch.from_arrays([rows["key"].take(pa.array(found)), pa.array((pos - left)[found]), pa.array((pos + right)[found])],
                                      names=["key", "start", "end"])


def _string_hash(values: np.ndarray, size: int) -> np.ndarray:
    return texts.mix(values + np.uint64(size)).view(np.int64)


def _group_rows(rows: dict[str, pa.Array]) -> pa.RecordBatch:
    """The members of all groups, and each suffix with all its surroundings, which stands for its copies.

    A group counts at its string's own anchor only: there, all places of the string are at hand.
    """
    before, after = _matrix(rows["before"], LEFT), _matrix(rows["after"], LENGTH)
    alone = ((np.array([row]), int(before[1][row]), int(after[1][row])) for row in range(len(before[1])))
    member, string, lefts, rights = [], [], [], []
    for found, left, right in itertools.chain(alone, _groups(rows["gram"].to_numpy(), before, after)):
        data = np.concatenate([before[0][found[0], :left][::-1], after[0][found[0], :right]]) - np.uint8(1)
        sums = texts.rolling(data)
        if left in _anchor_places(sums, texts.powers(len(data))[1]):
            member.append(found)
            string.append(np.repeat(_string_hash(sums[-1:], len(data)), len(found)))
            lefts.append(np.full(len(found), left, np.int32))
            rights.append(np.full(len(found), right, np.int32))
    at = pa.array(np.concatenate([np.zeros(0, np.int64), *member]))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *string])), rows["key"].take(at), rows["pos"].take(at),
         pa.array(np.concatenate([np.zeros(0, np.int32), *lefts])), pa.array(np.concatenate([np.zeros(0, np.int32), *rights]))],
        names=["string", "key", "pos", "left", "right"])


def _by_gram(report: Callable[[dict[str, pa.Array]], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``report`` to rows that come sorted by gram; a gram may spread over several batches."""
    def whole(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        return report({name: rows[name].combine_chunks() if rows[name].num_chunks != 1 else rows[name].chunk(0) for name in rows.column_names})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            grams = batch.column(0).to_numpy()
            last = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if last or held and held[-1].column(0)[-1].as_py() != batch.column(0)[0].as_py():
                yield whole([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield whole(held)
    return run


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of full length that has the given anchor for its own."""
    for batch in batches:
        for row in range(batch.num_rows):
            key, pos, before, after = (batch.column(i)[row].as_py() for i in range(1, 5))
            data = np.frombuffer(before[::-1] + after, np.uint8)
            sums, down = texts.rolling(data), texts.powers(len(data))[1]
            starts = np.flatnonzero(_anchor_places(sums, down) == len(before))
            left = (len(before) - starts).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_string_hash((sums[starts + LENGTH] - sums[starts]) * down[starts], LENGTH)), pa.array(np.full(len(starts), key)),
                 pa.array(np.full(len(starts), pos, np.int32)), pa.array(left), pa.array(LENGTH - left)],
                names=["string", "key", "pos", "left", "right"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and hash what they leave."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, removed, digests = [], [], []
        for text, spans in zip(batch.column(2), batch.column(3), strict=True):
            raw, own, kept, last = (text.as_py() or "").encode(), [], [], 0
            for start, end in sorted((max(s["start"], 0), s["end"]) for s in spans.as_py() or []):
                if own and start <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], min(end, len(raw)))
                else:
                    own.append({"start": start, "end": min(end, len(raw))})
            for span in own:
                kept.append(raw[last:span["start"]])
                last = span["end"]
            sizes.append(len(raw))
            removed.append(own)
            digests.append(hashlib.sha256(b"".join([*kept, raw[last:]])).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(digests, pa.string())],
                                         names=["doc_id", "n_bytes", "spans", "kept_sha256"])


def _surroundings(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts with a key each, their anchors that occur more than once, and the different surroundings of every anchor.

    Equal surroundings settle an anchor at once; the first of them stands for all in the comparison with the others.
    """
    whole = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("key"), "text")
    anchors = whole.select("key", "text").mapInArrow(_anchor_rows, "key long, pos int, gram long, around long")
    repeated = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    anchors = stored(anchors.join(repeated, "gram"), "anchors")
    kinds = anchors.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "pos")).alias("first"))
    return whole, anchors, stored(kinds, "surroundings")


def _with_contexts(whole: DataFrame, kinds: DataFrame) -> DataFrame:
    by_text = kinds.groupBy("first.key").agg(F.collect_list(F.struct("first.pos", "gram")).alias("anchors"))
    return whole.join(by_text, "key").select("doc_id", "key", "text", "anchors").mapInArrow(_contexts, _CONTEXT)


def _sorted_by_gram(contexts: DataFrame) -> DataFrame:
    return contexts.repartition("gram").sortWithinPartitions("gram")


def repeat_groups(documents: DataFrame, most_suffixes: int = MOST_SUFFIXES) -> DataFrame:
    """Strings of at least ``LENGTH`` bytes that start at several places, each with all of its places.

    Returns ``string`` (a hash that equal strings share), ``doc_id``, ``start`` and ``end``
    (bytes, end exclusive).  No string could be longer at all its places, but for those
    that reach ``LEFT`` bytes before or ``LENGTH`` bytes after their anchor: a longer
    repeat comes as several that overlap.  A place is in one group for each string that
    repeats there.  Anchors with more than ``most_suffixes`` different surroundings give
    strings of exactly ``LENGTH`` bytes.  Equal rows are places of their own; null and
    short texts have none.
    """
    whole, anchors, kinds = _surroundings(documents)
    sizes = kinds.groupBy("gram").agg(F.count("*").alias("suffixes"))
    listed = kinds.join(sizes, "gram").where("n > 1 or suffixes > 1")
    few, many = (_with_contexts(whole, listed.where(part)) for part in (F.col("suffixes") <= most_suffixes, F.col("suffixes") > most_suffixes))
    members = _sorted_by_gram(few).mapInArrow(_by_gram(_group_rows), _AROUND).unionByName(many.mapInArrow(_windows, _AROUND))
    members = members.join(kinds.select("first.key", "first.pos", "gram", "around"), ["key", "pos"]).drop("key", "pos")
    places = members.join(anchors, ["gram", "around"]).select(
        "string", "key", (F.col("pos") - F.col("left")).alias("start"), (F.col("pos") + F.col("right")).alias("end")).distinct()
    places = stored(places.join(whole.select("key", "doc_id"), "key").drop("key"), "places")
    return places.join(places.groupBy("string").count().where("count > 1"), "string", "left_semi").select("string", "doc_id", "start", "end")


def repeated_spans(documents: DataFrame, most_suffixes: int = MOST_SUFFIXES) -> DataFrame:
    """Bytes of each text that lie in a string of ``LENGTH`` bytes which also starts elsewhere.

    ``documents`` needs ``doc_id`` and ``text``.  Returns one row per row: ``doc_id``,
    ``n_bytes``, ``spans`` (byte ranges, end exclusive, as long as possible) and
    ``kept_sha256`` of the other bytes.  A string may repeat in its own text and may
    overlap itself; strings never cross texts.  Null and short texts have no
    repeats.  Rows with equal doc_id and text are copies like any others.
    """
    whole, anchors, kinds = _surroundings(documents)
    copies = anchors.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"])
    copies = copies.select("key", (F.col("pos") - LEFT).cast("long").alias("start"), (F.col("pos") + LENGTH).cast("long").alias("end"))
    several = kinds.groupBy("gram").agg(F.count("*").alias("suffixes")).where("suffixes > 1")
    listed = kinds.join(several, "gram")

    found = _sorted_by_gram(_with_contexts(whole, listed.where(F.col("suffixes") <= most_suffixes)))
    spans = copies.unionByName(found.mapInArrow(_by_gram(_span_rows), "key long, start long, end long"))
    if several.where(F.col("suffixes") > most_suffixes).limit(1).count():
        windows = _with_contexts(whole, listed.where(F.col("suffixes") > most_suffixes)).mapInArrow(_windows, _AROUND)
        again = windows.groupBy("string").count().where("count > 1").select("string")
        start = (F.col("pos") - F.col("left")).cast("long")
        spans = spans.unionByName(windows.join(again, "string").select("key", start.alias("start"), (start + LENGTH).alias("end")))
    by_text = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return whole.join(by_text, "key", "left").select("doc_id", "key", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept_sha256 string")
