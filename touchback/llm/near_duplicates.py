"""Near-duplicate documents by b-bit MinHash over word shingles.

Every document is reduced to the minima of 192 permutations of its shingle
hashes.  Only two low bits of each minimum are kept, packed into six longs;
runs of six whole minima are hashed into 32 band keys.  Documents that share
a band key are candidates, their similarity is estimated from the packed bits
(corrected for chance agreement), and what may reach the threshold is settled
on the full shingle sets.

Large groups never form all their pairs.  Equal shingle sets are one class from
the start, and each band key only links its members to its smallest one.  Members
of a cluster of roughly similar documents that these links leave apart are then
compared in blocks, which return no more links than join them.  Candidates in
different clusters are mostly few and are compared one by one.  A band key that
many clusters share comes from text that all of them contain, such as a page
template; its documents are brought together by shingles instead, rarest first, and
only if enough of their shingles occur in other clusters at all; the clusters that
meet count as one from then on.  So no link that would join two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchback.llm import texts
from touchback.llm.components import components
from touchback.llm.tables import stored

BANDS, ROWS = 32, 6
PERMUTATIONS = BANDS * ROWS
LOW_BITS = 2
#: Standard errors by which an estimate may fall short before a pair is given up.
SLACK = 5
#: Estimated similarity that puts a document into the cluster of a band key's smallest one.
LOOSE = 0.55
#: Most documents and shingles, about, of a cluster that are compared with as many others in one task.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
#: Documents in one band key up to which they are compared directly: half as many comparisons of packed
#: signatures cost each of them about as much as sending its shingles through two exchanges.
CROWD = 10_000
_RANDOM = np.random.default_rng(20240607)
_MULTIPLIERS = (_RANDOM.integers(0, 1 << 31, (PERMUTATIONS, 1), np.uint32) << np.uint32(1)) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, (PERMUTATIONS, 1), np.uint32)
_SIGNATURE = [f"bits{i}" for i in range(LOW_BITS * PERMUTATIONS // 64)]
_PROFILE = f"doc_id long, n_shingles long, set_a long, set_b long, {', '.join(f'{c} long' for c in _SIGNATURE)}, bands array<long>"


def _minima(hashes: np.ndarray) -> np.ndarray:
    low = hashes.astype(np.uint32)
    least = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(low), 4096):
        np.minimum(least, ((low[None, k:k + 4096] ^ _MASKS) * _MULTIPLIERS).min(axis=1), out=least)
    return least


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in texts.slices(batch.column(1)):
                words, at = texts.word_hashes(data, offsets, texts.BLANKS)
                count = len(offsets) - 1
                sizes, sums = np.zeros(count, np.int64), np.zeros((count, 2), np.uint64)
                minima = np.zeros((count, PERMUTATIONS), np.uint32)
                for i in range(count):
                    found = np.unique(texts.shingles(words[at[i]:at[i + 1]], size))
                    if len(found):
                        sizes[i], minima[i] = len(found), _minima(found)
                        sums[i] = found.sum(), texts.mix(found).sum()
                planes = [np.packbits((minima >> np.uint32(b)).astype(np.uint8) & 1, axis=1).view(np.int64) for b in range(LOW_BITS)]
                bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], count, axis=0)
                for k in range(ROWS):
                    bands = texts.mix(bands * np.uint64(31) + minima[:, k::ROWS].astype(np.uint64))
                columns = [sizes, *sums.T.copy().view(np.int64), *np.concatenate(planes, axis=1).T.copy()]
                ends = np.arange(0, count * BANDS + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, count), *map(pa.array, columns), pa.ListArray.from_arrays(ends, bands.view(np.int64).ravel())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", *_SIGNATURE, "bands"])
    return run


def _shingle_set(text: str | None, size: int) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    words, _ = texts.word_hashes(data, np.array([0, len(data)]), texts.BLANKS)
    return np.unique(texts.shingles(words, size))


def _joining(sets: list[np.ndarray], groups: list[int], percent: int) -> list[tuple[int, int]]:
    """Links between ``groups`` of sets, no more than it takes to join them."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], column[part] - low] = 1
        shared += held @ held.T
    sizes = np.array([len(s) for s in sets])
    linked = np.triu(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared), 1)
    root, links = {g: g for g in groups}, []
    for a, b in zip(*np.nonzero(linked & (np.array(groups)[:, None] != np.array(groups)[None, :])), strict=True):
        ends = []
        for group in (groups[a], groups[b]):
            while root[group] != group:
                root[group] = group = root[root[group]]
            ends.append(group)
        if ends[0] != ends[1]:
            root[ends[0]] = ends[1]
            links.append((int(a), int(b)))
    return links


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found = _shingle_set(batch["text"][row].as_py(), size).view(np.int64)
                one = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays([one["doc_id"], one["cluster"], pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found))],
                                                 names=["doc_id", "cluster", "shingles"])
    return run


def _meetings(crowd: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between clusters whose documents may share ``percent`` % of their shingles: ``high``, ``low``.

    Of a document's shingles that many must occur in other clusters.  If one more than
    can be missing is looked up, rarest first on both sides, two similar documents
    always meet in one of them; text that everybody has is never reached.
    """
    held = stored(crowd.mapInArrow(_sets(size), "doc_id long, cluster long, shingles array<long>"), "shingles")
    rows = held.select("doc_id", "cluster", F.ceil(F.size("shingles") * percent / 100).alias("needed"), F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("cluster") < F.max("cluster")).alias("mixed")).where("mixed")
    own = Window.partitionBy("doc_id")
    looked_up = (rows.join(spread, "shingle").withColumn("others", F.count("*").over(own)).where("others >= needed")
                 .withColumn("turn", F.row_number().over(own.orderBy("n", "shingle"))).where("turn <= others - needed + 1"))
    keys = stored(looked_up.select("shingle", "cluster").distinct(), "rare-shingles")
    least = keys.groupBy("shingle").agg(F.min("cluster").alias("low"))
    return keys.join(least, "shingle").where("cluster > low").select(F.col("cluster").alias("high"), "low").distinct()


def _block_links(size: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_pylist()
        links = _joining([_shingle_set(t.as_py(), size) for t in block["text"]], block["component"].to_pylist(), percent)
        ends = [sorted((ids[a], ids[b])) for a, b in links]
        return pa.table({"high": pa.array([e[1] for e in ends], pa.int64()), "low": pa.array([e[0] for e in ends], pa.int64())})
    return run


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, sets = [], {}
            for row, (a, b) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                pair = []
                for text in (a.as_py(), b.as_py()):
                    if text not in sets:
                        if len(sets) > 16:
                            sets.clear()
                        sets[text] = _shingle_set(text, size)
                    pair.append(sets[text])
                shared = len(np.intersect1d(*pair, assume_unique=True))
                if 100 * shared >= percent * (len(pair[0]) + len(pair[1]) - shared):
                    keep.append(row)
            yield batch.select([0, 1]).take(pa.array(keep, pa.int64()))
    return run


def _similarity() -> Column:
    """Estimated similarity of ``a`` and ``b``, corrected for low bits that agree by chance."""
    chance, planes = 0.5 ** LOW_BITS, len(_SIGNATURE) // LOW_BITS
    differ = sum(
        (F.bit_count(_any([F.col(f"a.{_SIGNATURE[p * planes + k]}").bitwiseXOR(F.col(f"b.{_SIGNATURE[p * planes + k]}"))
                           for p in range(LOW_BITS)])) for k in range(planes)), F.lit(0))
    return (1 - differ / PERMUTATIONS - chance) / (1 - chance)


def _promising(percent: int) -> Column:
    """Whether sizes and packed signatures of ``a`` and ``b`` leave the threshold in reach."""
    share, chance = percent / 100, 0.5 ** LOW_BITS
    agree = chance + (1 - chance) * share
    error = (agree * (1 - agree) / PERMUTATIONS) ** 0.5 / (1 - chance)
    sizes = F.least("a.n_shingles", "b.n_shingles") * 100 >= F.greatest("a.n_shingles", "b.n_shingles") * percent
    return sizes & (_similarity() >= share - SLACK * error)


def _any(columns: list[Column]) -> Column:
    found = columns[0]
    for column in columns[1:]:
        found = found.bitwiseOR(column)
    return found


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    word is a run of non-blank characters with A-Z lower-cased.  A text with
    fewer than ``words`` words is one shingle; a null or blank text has none
    and is linked with nothing.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (distinct), ``component_id`` (the smallest doc_id that can be
    reached over links) and ``kept`` (it is that document).  Rows that repeat a
    doc_id count as one document; a row without doc_id takes no part: its
    component is null and it is kept.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(source.mapInArrow(_profiles(words), _PROFILE), "profiles")
    sets = ["n_shingles", "set_a", "set_b"]
    classes = (profiles.where("n_shingles > 0 and doc_id is not null")
               .groupBy(*sets).agg(F.min_by(F.struct("doc_id", *_SIGNATURE, "bands"), "doc_id").alias("first")))
    firsts = stored(classes.select(*sets, "first.*"), "classes")
    nodes = firsts.select("doc_id", "n_shingles", *_SIGNATURE)
    members = firsts.select("doc_id", F.explode("bands").alias("band"))

    # Every member of a band key with its smallest one: near enough for a link, or at least for a cluster.
    leaders = members.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    stars = (members.join(leaders, "band").where("doc_id > low").select(F.col("doc_id").alias("high"), "low").distinct()
             .join(nodes.alias("a"), F.col("high") == F.col("a.doc_id")).join(nodes.alias("b"), F.col("low") == F.col("b.doc_id"))
             .where(_similarity() >= min(LOOSE, percent / 100 - 0.25)).select("high", "low", _promising(percent).alias("promising")))
    stars = stored(stars, "stars")
    clusters = components(stars).withColumnRenamed("component", "cluster")

    # Candidates that share a band key but no cluster.
    apart = members.join(clusters, members.doc_id == clusters.node, "left").select("band", "doc_id", F.coalesce("cluster", "doc_id").alias("cluster"))
    mixed = (apart.groupBy("band").agg((F.min("cluster") < F.max("cluster")).alias("mixed"), (F.count("*") > CROWD).alias("crowded"))
             .where("mixed").select("band", "crowded"))
    apart = stored(apart.join(mixed, "band").join(nodes, "doc_id"), "apart")
    few = apart.where("not crowded")
    a, b = few.alias("a"), few.alias("b")
    rest = stored(a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.cluster") != F.col("b.cluster"))
                         & (F.col("a.doc_id") > F.col("b.doc_id")) & _promising(percent))
                  .select(F.col("a.doc_id").alias("high"), F.col("b.doc_id").alias("low")).distinct(), "rest")

    def confirmed(pairs: DataFrame, known: DataFrame) -> DataFrame:
        full = (pairs.join(known.select(F.col("doc_id").alias("low"), F.col("text").alias("low_text")), "low")
                .join(known.select(F.col("doc_id").alias("high"), F.col("text").alias("high_text")), "high"))
        return full.select("high", "low", "high_text", "low_text").mapInArrow(_confirmed(words, percent), "high long, low long")

    # All texts are exchanged once, in the same way at every size, and the few that matter are kept.
    crowd = apart.where("crowded").select("doc_id", "cluster").distinct()
    crowded = not crowd.isEmpty()
    ids = clusters.select(F.col("node").alias("doc_id")).unionByName(rest.select(F.explode(F.array("high", "low")).alias("doc_id")))
    ids = ids.unionByName(crowd.select("doc_id")) if crowded else ids
    known = stored(source.join(ids.distinct().hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    if crowded:
        met = _meetings(crowd.join(known, "doc_id").select("doc_id", "cluster", "text"), words, percent)
        merged = components(met).select(F.col("node").alias("cluster"), "component")
        alone = crowd.join(clusters, crowd.doc_id == clusters.node, "left_anti").select(F.col("doc_id").alias("node"), "cluster")
        clusters = stored(clusters.unionByName(alone).join(merged, "cluster", "left").select("node", F.coalesce("component", "cluster").alias("cluster")), "clusters")
    links = stored(confirmed(stars.where("promising"), known), "links")
    joined = components(links)

    # Clusters that the links leave in several components, cut into blocks; a pair of blocks inside one component is done.
    placed = clusters.join(joined, "node", "left").select("cluster", F.col("node").alias("doc_id"), F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("cluster").agg((F.min("component") < F.max("component")).alias("split")).where("split").select("cluster")
    order = Window.partitionBy("cluster").orderBy("component", "doc_id")
    share = F.greatest(F.lit(1 / BLOCK), F.col("n_shingles") / BLOCK_SHINGLES)
    placed = (placed.join(split, "cluster").join(nodes.select("doc_id", "n_shingles"), "doc_id")
              .select("cluster", "doc_id", "component", F.floor(F.sum(share).over(order)).alias("block")))
    placed = stored(placed, "blocks")
    blocks = placed.groupBy("cluster", "block").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    other = blocks.select("cluster", F.col("block").alias("other"), F.col("least").alias("other_least"), F.col("most").alias("other_most"))
    pairs = (blocks.join(other, "cluster").where("block <= other and least(least, other_least) < greatest(most, other_most)")
             .select("cluster", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"), F.struct("block", "other").alias("pair")))
    late = (placed.join(pairs, ["cluster", "block"]).join(known, "doc_id").select("cluster", "pair", "doc_id", "component", "text")
            .groupBy("cluster", "pair").applyInArrow(_block_links(words, percent), "high long, low long"))

    late_links = late.unionByName(confirmed(rest, known))
    joined = components(links.unionByName(late_links))

    found = (firsts.select(*sets, F.col("doc_id").alias("node"))
             .join(joined, "node", "left").select(*sets, F.coalesce("component", "node").alias("component_id")))
    return (profiles.select("doc_id", *sets).join(found, sets, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
