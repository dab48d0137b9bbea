"""Near duplicates: a Jaccard self-join of documents on word n-grams.

The global order of n-grams is that of their hashes. It is cut into fragments,
and a document's set falls into one segment per fragment.

Candidates. Two sets that reach the threshold differ in few n-grams. With more
fragments than that, some segments must be equal in both, so only documents
that share a whole segment are compared. How many fragments a set needs
depends on its size, so sizes are divided into classes; a set close below the
next class is cut that class's way as well.

Counting. For each candidate pair, every fragment's overlap is counted by
itself, and the partial counts are summed per pair.

Large groups. Equal sets are represented by one document. Within a shared
segment each document is paired with one centre only, and with one centre over
all its segments at first. Other pairs are compared later, and only if they
could still join two components: each
n-gram that no other candidate has widens the gap between two sets, which
rules out nearly all of them without a comparison.

Numbers of links. Linked documents lie in one component, so all pairs of distinct
sets within each are compared. A large component is cut into blocks, and every two
blocks meet in a task of their own. Only sums per document come out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import as_long, mix, text_blocks, word_hashes
from cardwatch.llm.components import components
from cardwatch.llm.tables import corpus, stored

CLASS_RATIO = 1.5  # between the largest sizes of neighbouring classes
SPARE = 2  # the fewest fragments beyond the n-grams in which a pair may differ
QUOTA = 1 << 20
PARTS = 8  # fragments in which overlaps are counted
BLOCK_GRAMS = 1 << 16  # of the sets that meet another block of their component together


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    words, bounds = word_hashes(data, offsets)
    odd = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    size = max(len(words) - n + 1, 0)
    grams = np.zeros(size, np.uint64)
    for i in range(n):
        grams += words[i:i + size] * odd[i]
    grams = mix(grams)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= n:
            found = np.sort(grams[a:b - n + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])] if len(found) > 1 else found)
        elif b > a:
            sets.append(mix((words[a:b] * odd[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def size_classes(size: int, percent: int) -> list[int]:
    """The largest sizes of the classes in which a set meets its partners.

    A pair meets in the class of its larger set, and that set has at most
    ``size * 100 / percent`` n-grams.
    """
    tops, top = [], 1
    while True:
        if top >= size:
            tops.append(top)
        if top * percent >= size * 100:
            return tops
        top = max(top + 1, int(top * CLASS_RATIO))


def fragment_counts(top: int, percent: int) -> tuple[int, int]:
    """How many fragments a class up to ``top`` n-grams has, and how many of them any linked pair shares.

    Linked sets differ in at most ``2 * top * (100 - percent) / (100 + percent)`` n-grams.
    """
    most = 2 * top * (100 - percent) // (100 + percent)
    spare = SPARE + most // 8
    return most + spare, spare


def segment_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set, each with its quota; any two sets that reach the threshold share one.

    A quota names the class (times ``QUOTA``) and how many of the set's keys there
    any linked partner shares.

    In its class, a linked pair has some equal segments. They have keys unless
    they are empty in both sets. A set with as many empty segments as that is also
    keyed by the n-grams of its prefix: two such sets share one of those.
    """
    keys, quotas = [], []
    for top in size_classes(len(grams), percent):
        fragments, spare = fragment_counts(top, percent)
        # Fragments are equal ranges of the hash order.
        part = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        own = np.uint64(top * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        keys.append(mix(np.add.reduceat(mix(grams), starts) + part[starts] + own))
        empty = fragments - len(starts)
        if empty >= spare:
            prefix = len(grams) - -(-len(grams) * percent // 100) + 1
            keys[-1] = np.concatenate([keys[-1], mix(grams[:prefix] ^ own)])
        quotas.append(np.full(len(keys[-1]), top * QUOTA + min(max(spare - empty, 1), QUOTA - 1)))
    return np.concatenate(keys), np.concatenate(quotas)


def _identities(sets: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two fingerprints of each set."""
    return (np.array([s.sum() for s in sets], np.uint64),
            np.array([mix(s ^ np.uint64(n)).sum() for s in sets], np.uint64))


def _profiles(n: int):
    """Set size and fingerprints of each document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            sets = ngram_sets(data, offsets, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(as_long, _identities(sets, n))],
                ["doc_id", "n_shingles", "set_a", "set_b"])
    return run


def _keys(n: int, percent: int):
    """The keys of each distinct set of a task, with one of its documents."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for part, data, offsets in text_blocks(batches):
            sets = ngram_sets(data, offsets, n)
            ids, sizes, keys, quotas = [], [], [], []
            for doc_id, grams, *identity in zip(part.column("doc_id").to_pylist(), sets, *_identities(sets, n), strict=True):
                if len(grams) and (identity := tuple(map(int, identity))) not in met:
                    met.add(identity)
                    ids.append(doc_id)
                    sizes.append(len(grams))
                    for found, new in zip((keys, quotas), segment_keys(grams, percent), strict=True):
                        found.append(new)
            if keys:
                counts = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(ids, np.int64), counts)), pa.array(np.repeat(np.array(sizes), counts)),
                     as_long(np.concatenate(keys)), pa.array(np.concatenate(quotas))], ["doc_id", "size", "key", "quota"])
    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key is there more than once."""
    last = None  # the previous batch's last row, and whether it was passed on
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if last is not None:
            rows = pa.concat_tables([last[0], rows])
        keys = rows.column("key").to_numpy()
        same = keys[1:] == keys[:-1]
        repeated = np.append(False, same) | np.append(same, False)
        # The last row's fate may depend on the next batch; the first may be out already.
        passed = repeated[-1]
        if last is not None and last[1]:
            repeated[0] = False
        yield from rows.filter(pa.array(repeated)).to_batches()
        last = rows.slice(rows.num_rows - 1), passed


def parity_bits(grams: np.ndarray, top: int) -> np.ndarray:
    """For each of at least ``top`` ranges of the hash order, whether a set has an odd number of n-grams there.

    Two sets differ in at least as many n-grams as in these bits.
    """
    width = -(-top // 64) * 64
    places = ((grams >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=width) & 1).astype(bool)).view(np.int64)


def _parities(n: int, percent: int):
    """Each document's parity bits in every class where it meets partners."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            rows = [(doc_id, top, parity_bits(grams, top))
                    for doc_id, grams in zip(part.column("doc_id").to_pylist(), ngram_sets(data, offsets, n), strict=True)
                    for top in size_classes(len(grams), percent)]
            ids, tops, bits = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(tops, pa.int64()),
                                              pa.array(bits, pa.list_(pa.int64()))], ["doc_id", "top", "bits"])
    return run


def _segments(n: int):
    """Each document's n-grams, one row for each of the global order's parts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            sets = ngram_sets(data, offsets, n)
            cuts = np.arange(PARTS, dtype=np.uint64) << np.uint64(61)
            ends = [np.append(np.searchsorted(s, cuts), len(s)) for s in sets]
            before = np.cumsum([0, *map(len, sets)])
            bounds = np.concatenate([[0], *(e[1:] + b for e, b in zip(ends, before[:-1], strict=True))])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(np.repeat(np.arange(len(sets)), PARTS))),
                pa.array(np.tile(np.arange(PARTS, dtype=np.int32), len(sets))),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), as_long(np.concatenate(sets))),
            ], ["doc_id", "part", "grams"])
    return run


def _reachable(a: str, b: str, percent: int) -> str:
    """SQL: could sets of these sizes, with so many n-grams of their own, be linked?"""
    common = f"least({a}.size - {a}.own, {b}.size - {b}.own)"
    return f"100 * {common} >= {percent} * ({a}.size + {b}.size - {common})"


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b, sizes)`` whose summed partial overlaps reach the threshold."""
    left = segments.select(F.col("doc_id").alias("a"), "part", F.col("grams").alias("left"))
    right = segments.select(F.col("doc_id").alias("b"), "part", F.col("grams").alias("right"))
    overlaps = (pairs.join(left, "a").join(right, ["b", "part"])
                .select("a", "b", "sizes", F.size(F.array_intersect("left", "right")).alias("overlap")))
    return (overlaps.groupBy("a", "b", "sizes").agg(F.sum("overlap").alias("overlap"))
            .filter(f"100 * overlap >= {percent} * (sizes - overlap)").select("a", "b"))


def _count_links(percent: int):
    """Of rows sorted by their two blocks, how many documents of the other block each set is linked to."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _meetings(batches):
            grams = rows.column("grams").combine_chunks()
            sizes = grams.value_lengths().to_numpy().astype(np.int64)
            codes = np.unique(grams.flatten().to_numpy(), return_inverse=True)[1]
            starts = np.cumsum(sizes) - sizes
            ids, copies = rows.column("doc_id").to_numpy(), rows.column("copies").to_numpy()
            second = rows.column("own").to_numpy() != rows.column("low").to_numpy()
            # A block that meets itself has no second side.
            alone = not second.any() and rows.column("low")[0] == rows.column("high")[0]
            split = 0 if alone else int(np.count_nonzero(~second))
            links = np.zeros(len(ids), np.int64)
            if split < len(ids):
                others, at = codes[starts[split]:], starts[split:] - starts[split]
                marked = np.zeros(int(codes.max()) + 1, bool)
                for k in range(len(ids) if alone else split):
                    own = codes[starts[k]:starts[k] + sizes[k]]
                    marked[own] = True
                    overlap = np.add.reduceat(marked[others], at, dtype=np.int64)
                    marked[own] = False
                    linked = 100 * overlap >= percent * (sizes[k] + sizes[split:] - overlap)
                    if alone:
                        linked[k] = False
                    else:
                        links[split:][linked] += copies[k]
                    links[k] += copies[split:][linked].sum()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["doc_id", "n"])
    return run


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of the same component and blocks, as one table each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("component", "low", "high")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
            if held and tuple(keys[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            last = tuple(keys[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _link_numbers(led: DataFrame, found: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """``(node, n_links)``: to how many documents with other n-gram sets each set of a component is linked."""
    copies = led.groupBy("leader", "n_shingles").agg(F.count("*").alias("copies"))
    sets = stored(found.join(copies, found.node == copies.leader)
                  .select("component", F.col("node").alias("doc_id"), "n_shingles", "copies"), "sets")
    blocks = (sets.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_GRAMS).alias("blocks"))
              .filter("blocks > 1"))
    cells = (sets.join(blocks, "component", "left").fillna(1, ["blocks"])
             .withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "doc_id", "copies"))
    whole = segments.groupBy("doc_id").agg(F.flatten(F.collect_list("grams")).alias("grams"))
    meeting = ["component", "low", "high"]
    return (cells.join(whole, "doc_id").select(*meeting, "own", "doc_id", "copies", "grams")
            .repartition(*meeting).sortWithinPartitions(*meeting, "own")
            .mapInArrow(_count_links(percent), "doc_id long, n long")
            .groupBy(F.col("doc_id").alias("node")).agg(F.sum("n").alias("n_links")))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its group of near duplicates and its number of links.

    ``docs`` has doc_id (a unique long) and text. Two documents are linked when
    their sets of word n-grams share at least ``percent`` per cent of their
    union. Returns doc_id, n_shingles (the set's size), component_id, the
    smallest doc_id that links lead to, and n_links, the number of documents that
    this one is linked to. A null or empty text has an empty set and stands
    alone. No link is missed, and no document or bucket is capped.
    """
    led, found, segments = _groups(docs, n, percent)
    numbers = _link_numbers(led, found, segments, percent)
    same = led.groupBy("leader").agg((F.count("*") - 1).alias("same"))
    return (_placed(led, found).join(same, "leader", "left").join(numbers, F.col("leader") == numbers.node, "left")
            .select("doc_id", "n_shingles", "component_id",
                    (F.coalesce("same", F.lit(0)) + F.coalesce("n_links", F.lit(0))).alias("n_links")))


def _placed(led: DataFrame, found: DataFrame) -> DataFrame:
    """Every document with its set's first document and its component."""
    return (led.join(found, led.leader == found.node, "left")
            .select("doc_id", "n_shingles", "leader", F.coalesce("component", "leader", "doc_id").alias("component_id")))


def _groups(docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every document with the first one of the same set; the components of those; the candidates' n-grams.

    Only as many links are looked for as connect each component.
    """
    texts = docs.select("doc_id", "text")
    profiles = texts.mapInArrow(_profiles(n), "doc_id long, n_shingles long, set_a long, set_b long")
    profiles = stored(profiles, "profiles")
    same_set = ["n_shingles", "set_a", "set_b"]
    leaders = profiles.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("leader"))
    led = stored(profiles.join(leaders, same_set, "left").select("doc_id", "n_shingles", "leader"), "leaders")
    shared = stored(texts.mapInArrow(_keys(n, percent), "doc_id long, size long, key long, quota long")
                    .repartition("key").sortWithinPartitions("key")
                    .mapInArrow(_shared, "doc_id long, size long, key long, quota long"), "shared")
    members = stored(shared.join(led, "doc_id").select(F.col("leader").alias("doc_id"), "size", "key", "quota")
                     .distinct(), "members")
    # A few common segments, as from a shared passage, are too few for a link.
    enough = (members.groupBy("doc_id", "quota").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= F.col("quota") % QUOTA).drop("n"))
    members = stored(members.join(enough, ["doc_id", "quota"], "left_semi")
                     .withColumn("quota", F.expr(f"quota div {QUOTA}")).withColumnRenamed("quota", "top"), "members")

    # The n-gram sets of documents that share a segment, and how many n-grams no other of them has.
    candidates = members.select("doc_id").distinct()
    segments = stored(texts.join(candidates, "doc_id", "left_semi")
                      .mapInArrow(_segments(n), "doc_id long, part int, grams array<long>"), "segments")
    own = (segments.select("doc_id", F.explode("grams").alias("gram"))
           .groupBy("gram").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
           .filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("own")))
    # With too many n-grams of its own, a set has no partner at all.
    members = stored(members.join(own, "doc_id", "left").fillna(0, ["own"])
                     .filter(f"100 * (size - own) >= {percent} * size"), "members")

    # Each document meets one centre first, then the other centres that it isn't yet
    # linked to, then whatever else it could join.
    centres = members.groupBy("key").agg(F.min(F.struct("own", "doc_id", "size")).alias("c"))
    pairs = stored(members.alias("m").join(centres.select("key", "c.*").alias("c"), "key")
                   .filter("m.doc_id != c.doc_id").filter(_reachable("m", "c", percent))
                   .selectExpr("c.own", "c.doc_id AS a", "m.doc_id AS b", "m.size + c.size AS sizes").distinct(), "pairs")
    first = pairs.groupBy("b").agg(F.min(F.struct("own", "a", "sizes")).alias("c")).select("c.a", "b", "c.sizes")
    links = stored(_linked(first, segments, percent), "links")
    found = components(links)
    for others in (lambda: _between(pairs.select("a", "b", "sizes"), found),
                   lambda: _other_pairs(members, found, texts, n, percent)):
        more = stored(_linked(others(), segments, percent), "links")
        if not more.isEmpty():
            links = links.union(more)
            found = components(links)

    return led, found, segments


def _between(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b, sizes)`` that lie in different components."""
    placed = pairs
    for side in ("a", "b"):
        placed = (placed.join(found.toDF(side, "component"), side, "left")
                  .withColumn(f"in_{side}", F.coalesce("component", side)).drop("component"))
    return placed.filter("in_a != in_b").select("a", "b", "sizes")


def _other_pairs(members: DataFrame, found: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs that share a segment, lie in different components and may be linked.

    Members with too many n-grams of their own for any other set of their segment are
    left out first. Then components meet, once however many segments they share, and
    only if their sizes and own n-grams allow a link. The documents of two such
    components are compared by their parity bits, and possible links come out.
    """
    placed = (members.join(found, members.doc_id == found.node, "left")
              .select("key", "top", "size", "own", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    smallest = placed.groupBy("key").agg(F.min("size").alias("smallest"), F.min("component").alias("low"),
                                         F.max("component").alias("high")).filter("low < high")
    near = stored(placed.join(smallest.select("key", "smallest"), "key")
                  .filter(f"100 * (size - own) >= {percent} * (own + greatest(smallest, size - own))")
                  .drop("smallest"), "near")
    sides = near.groupBy("key", "top", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("least"), F.max(F.expr("size - own")).alias("common"))
    met = stored(sides.alias("x").join(sides.alias("y"), "key")
                 .filter("(x.n, x.component) < (y.n, y.component)")
                 .filter(f"{100 + percent} * least(x.common, y.common) >= {percent} * (x.least + y.least)")
                 .selectExpr("x.top AS top", "x.component AS from", "y.component AS to").distinct(), "components")

    docs = near.select("doc_id", "top", "size", "own", "component").distinct()
    docs = docs.join(met.selectExpr("top", "from AS component").union(met.select("top", "to")).distinct(),
                     ["top", "component"], "left_semi")
    parities = (texts.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
                .mapInArrow(_parities(n, percent), "doc_id long, top long, bits array<long>"))
    docs = stored(docs.join(parities, ["doc_id", "top"]).select("top", "component", "doc_id", "size", "own", "bits"), "bits")
    first = met.join(docs.selectExpr("top", "component AS from", "struct(doc_id, size, own, bits) AS x"), ["top", "from"])
    other = docs.selectExpr("top", "component AS to", "struct(doc_id, size, own, bits) AS y")
    gap = "aggregate(zip_with(x.bits, y.bits, (p, q) -> bit_count(p ^ q)), 0, (sum, n) -> sum + n)"
    possible = F.expr(f"{_reachable('x', 'y', percent)} AND {100 + percent} * {gap} <= {100 - percent} * (x.size + y.size)")
    return (first.join(other, ["top", "to"]).filter(possible)
            .selectExpr("least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b", "x.size + y.size AS sizes")
            .distinct())


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents, columns unchanged, with one left of each near-duplicate group."""
    led, found, _ = _groups(docs, n, percent)
    leaders = (_placed(led, found).filter("doc_id = component_id")
               .select(F.col("doc_id").alias("__leader")))
    return docs.join(leaders, F.col("doc_id") == F.col("__leader"), "left_semi")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links of documents that share 90 per cent of their three-word shingles."""
    return near_duplicates(corpus(spark, folder), n=3, percent=90)
