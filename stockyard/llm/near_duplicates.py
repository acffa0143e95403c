"""Exact set-similarity join of documents on word shingles, by universe partition.

Every document is a set of five-word shingles, and two documents link when
their sets have a Jaccard similarity of 0.75 or more.  The universe of shingle
hashes is cut into segments, as many as the size band of the smaller set needs
for one promise: two sets so close differ in fewer segments than they fill, so
at least one filled segment is the same in both.  Documents are therefore
indexed by the content of their segments.  Where a set fills too few segments,
its budget goes to one-deletion neighbourhoods of the larger ones, which allow
a difference inside a segment.  Segments that very many documents share are
skipped as long as a document has enough others; only documents made mostly of
such content are compared inside those groups, and only with documents that
they are not yet connected to.  Candidates are verified on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.llm.selection import counted_side
from stockyard.llm.words import mix, shingle_set, tidy, utf8_list
from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

#: Similarity as a fraction: 75 / 100 of the union must be shared.
SHARED, OF = 3, 4
#: Postings that one task sorts at a time.
BUCKET_POSTINGS = 1_000_000
#: Postings that one task holds before it hands them on.
POSTINGS_HELD = 1_000_000
#: Groups up to this size compare all their members; larger ones are skipped where that is safe.
COLD_GROUP = 24
#: Members of a larger group that are compared with as many others at a time.
CROWD_BLOCK = 4000
#: Shingles of such a block at most, at 8 bytes each, unless one set has more.
CROWD_SHINGLES = 1_000_000


@lru_cache(maxsize=None)
def band_start(band: int) -> int:
    """Smallest set size of a band; each band is a third wider than the one before."""
    return 1 if band == 0 else max(band_start(band - 1) + 1, -(-band_start(band - 1) * OF // SHARED))


def band_of(size: int) -> int:
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    return band


@lru_cache(maxsize=None)
def band_plan(band: int) -> tuple[int, int]:
    """Segments of a band, and the most segments in which two linked sets can differ.

    With the smaller set s, linked sets differ in at most |s| / 3 elements.  The
    number of segments grows until a set of the band fills more than that many,
    four standard deviations below the mean.
    """
    low, high = band_start(band), band_start(band + 1) - 1
    differ = high * (OF - SHARED) // SHARED
    segments = differ + 1
    while segments < 8 * high:
        empty = np.exp(-low / segments)
        filled = segments * (1 - empty)
        if filled - 4 * np.sqrt(max(segments * empty * (1 - (1 + low / segments) * empty), 0)) >= differ + 1:
            break
        segments += 1 + segments // 50
    return segments, differ


def filled_segments(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Segment of every element, where each filled segment starts, and how many of them are not needed."""
    segments, differ = band_plan(band)
    segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(2**63)))
    return segment, starts, len(starts) - differ - 1


def segment_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """Index keys of a set in a band."""
    segment, starts, spare = filled_segments(shingles, band)
    scattered = mix(shingles + np.uint64(band + 1))
    sums = np.add.reduceat(scattered, starts)
    place = mix(segment[starts] + np.uint64((band + 1) << 40))
    keys = mix(sums ^ place)
    if spare < 0:  # too few filled segments: allow one difference in those with several elements
        length = np.diff(np.append(starts, len(shingles)))
        several = np.repeat(length > 1, length)
        owner = np.repeat(np.arange(len(starts)), length)
        keys = np.concatenate([keys, mix((sums[owner] - scattered)[several] ^ place[owner][several])])
        if spare + int((length > 1).sum()) < 0:
            keys = np.concatenate([keys, mix(scattered ^ np.uint64(0x5851F42D4C957F2D))])
    return keys


def bands(size: int) -> list[int]:
    """The bands in which a set can be one of a linked pair: its own, and those of smaller partners."""
    own = band_of(size)
    return [b for b in range(max(own - 2, 0), own + 1) if b == own or (band_start(b + 1) - 1) * OF >= size * SHARED]


def set_id(shingles: np.ndarray) -> int:
    """Signed 64-bit name of a whole set: equal sets, equal names."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def parity_sketch(shingles: np.ndarray) -> list[int]:
    """A bit for each element at least, each the parity of the shingles that fall on it.

    Every element in which two sets differ flips one bit, so two sketches never
    differ in more bits than the sets do in elements.  The halves of a sketch,
    combined by exclusive or, are the sketch of half the length.
    """
    bits = max(512, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).tolist()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, spares, sketches = [], [], [], []
        for text in utf8_list(batch.column(1)):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            names.append(set_id(shingles) if len(shingles) else None)
            spares.append(min((filled_segments(shingles, b)[2] for b in bands(len(shingles))), default=0) if len(shingles) else None)
            sketches.append(parity_sketch(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, names, spares)), pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "spare", "sketch"])


def _postings(buckets: int):
    """Index entries of all sets of a task, one row for each bucket and chunk: set names, entries' keys, entries' sets."""

    def rows(names: list[int], owners: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        key, owner = np.concatenate(keys), np.concatenate(owners)
        bucket = ((key >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        bucket, key, owner = bucket[order], key[order].astype(np.uint32), owner[order]
        starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(2**63)))
        out: dict[str, list] = {"bucket": [], "names": [], "keys": [], "owners": []}
        all_names = np.array(names, np.int64)
        for a, b in zip(starts, np.append(starts[1:], len(bucket))):
            present, local = np.unique(owner[a:b], return_inverse=True)
            out["bucket"].append(int(bucket[a]))
            out["names"].append(all_names[present].tobytes())
            out["keys"].append(key[a:b].tobytes())
            out["owners"].append(local.astype(np.uint32).tobytes())
        return pa.RecordBatch.from_pydict(out, schema=pa.schema([("bucket", pa.int64()), ("names", pa.binary()), ("keys", pa.binary()), ("owners", pa.binary())]))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        names, owners, keys, held = [], [], [], 0
        for batch in batches:
            for text in utf8_list(batch.column(0)):
                shingles = shingle_set(text)
                name = set_id(shingles) if len(shingles) else None
                if name is None or name in seen:
                    continue
                seen.add(name)
                if len(seen) > 2_000_000:  # repeats beyond this are merged where the index is read
                    seen.clear()
                for band in bands(len(shingles)):
                    found = segment_keys(shingles, band)
                    keys.append(found)
                    owners.append(np.full(len(found), len(names), np.uint32))
                    held += len(found)
                names.append(name)
                if held > POSTINGS_HELD:
                    full = rows(names, owners, keys)
                    names, owners, keys, held = [], [], [], 0
                    yield full
        if names:
            yield rows(names, owners, keys)

    return emit


def _pairs_within(sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs inside groups of consecutive rows."""
    left, right = [], []
    for gap in range(1, int(sizes.max(initial=1))):
        at = np.flatnonzero(sizes > gap)
        count = sizes[at] - gap
        first = np.repeat(starts[at], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        left.append(first)
        right.append(first + gap)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def _match_bucket(table: pa.Table) -> pa.Table:
    """Candidate pairs of one bucket; of large groups, a chain of neighbours and the entries themselves.

    Rows with a key are entries of large groups: their pairs are not listed.
    """
    names, keys, owners, base = [], [], [], 0
    for n, k, o in zip(table["names"].to_pylist(), table["keys"].to_pylist(), table["owners"].to_pylist()):
        names.append(np.frombuffer(n, np.int64))
        keys.append(np.frombuffer(k, np.uint32))
        owners.append(np.frombuffer(o, np.uint32).astype(np.int64) + base)
        base += len(names[-1])
    name, key = np.concatenate(names)[np.concatenate(owners)], np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    key, name = key[order], name[order]
    repeated = np.flatnonzero(key[1:] == key[:-1])
    among = np.zeros(len(key), bool)
    among[repeated] = among[repeated + 1] = True
    key, name = key[among], name[among]
    order = np.lexsort((name, key))
    key, name = key[order], name[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (name[1:] != name[:-1])
    key, name = key[fresh], name[fresh]
    starts = np.flatnonzero(np.diff(key.astype(np.int64), prepend=-1))
    sizes = np.diff(np.append(starts, len(key)))
    cold = sizes <= COLD_GROUP
    left, right = _pairs_within(sizes[cold], starts[cold])
    hot = np.repeat(~cold, sizes)
    inside = np.flatnonzero(hot[1:] & (key[1:] == key[:-1])) if len(key) else np.empty(0, int)
    root = np.repeat(starts, sizes)[inside + 1] if len(key) else inside
    pairs = np.unique(np.stack([name[np.concatenate([left, inside, root])], name[np.concatenate([right, inside + 1, inside + 1])]], 1), axis=0)
    bucket = table["bucket"][0].as_py()
    whole = (np.int64(bucket) << 32) + key[hot].astype(np.int64)
    none = [None] * int(hot.sum())
    return pa.table({
        "a": pa.chunked_array([pa.array(pairs[:, 0], pa.int64()), pa.array(name[hot], pa.int64())]),
        "b": pa.chunked_array([pa.array(pairs[:, 1], pa.int64()), pa.array(none, pa.int64())]),
        "key": pa.chunked_array([pa.array([None] * len(pairs), pa.int64()), pa.array(whole, pa.int64())]),
    })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for s in map(shingle_set, utf8_list(batch.column(0))) if len(s)]
        yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "shingles"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            at = np.searchsorted(x, y)
            shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
            keep.append(OF * shared >= SHARED * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _near_in_block(table: pa.Table, root: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a block and their possible partners in the other, by size and sketch, unless ``root`` says they are connected."""
    name, size, block = (table[c].to_numpy() for c in ("name", "n_shingles", "own"))
    sketches = table["sketch"].to_pylist()
    shortest = min(map(len, sketches))
    sketch = np.stack([np.bitwise_xor.reduce(np.array(x, np.int64).reshape(-1, shortest)) for x in sketches]).view(np.uint64)
    first, second = (np.flatnonzero(block == table[c][0].as_py()) for c in ("low", "high"))
    for at in range(0, len(first), 128):
        x = first[at : at + 128, None]
        apart = sum(np.bitwise_count(sketch[x, k] ^ sketch[second, k]).astype(np.int64) for k in range(sketch.shape[1]))
        near = (root[x] != root[second]) & ((OF + SHARED) * apart <= (OF - SHARED) * (size[x] + size[second])) & (name[x] != name[second])
        i, j = np.nonzero(near)
        yield x[i, 0], second[j]


def _open_members(table: pa.Table) -> pa.Table:
    """The rows of two blocks that may have a partner to which they are not connected."""
    is_open = np.zeros(len(table), bool)
    for i, j in _near_in_block(table, table["root"].to_numpy()):
        is_open[i] = is_open[j] = True
    return table.filter(pa.array(is_open))


def _block_links(table: pa.Table) -> pa.Table:
    """Verified links between two blocks, each of which joins two components: fewer than there are rows."""
    root, name = table["root"].to_numpy().copy(), table["name"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
    held, links = np.zeros(numbers.max() + 1, bool), []
    for left, right in _near_in_block(table, root):
        for i, among in zip(left[np.r_[True, left[1:] != left[:-1]]] if len(left) else [], np.split(right, np.flatnonzero(np.diff(left)) + 1)):
            held[sets[i]] = True
            for j in among[root[among] != root[i]]:
                if root[i] != root[j]:
                    shared = int(np.count_nonzero(held[sets[j]]))
                    if OF * shared >= SHARED * (len(sets[i]) + len(sets[j]) - shared):
                        links.append((name[i], name[j]))
                        root[root == root[j]] = root[i]
            held[sets[i]] = False
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def _contents(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, shingles`` of the wanted sets, each made from its own text: a doc_id may have several."""
    ids = counted_side(wanted.join(sets, "set_id").select(F.col("doc_id").alias("wanted_id")).distinct(), "wanted")
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["wanted_id"]), "left_semi").select("text")
    return cut_lineage(texts.mapInArrow(tidy(_sets), "set_id long, shingles binary").join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Links that connect the same sets as all similar ones among the candidate pairs do.

    Sizes and parity sketches rule out most pairs.  Each set is first compared
    with one partner; pairs that this has connected need no look of their own.
    """
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    known = sets.select("set_id", "n_shingles", "sketch")
    sized = pairs.join(known.toDF("a", "na", "sa"), "a").join(known.toDF("b", "nb", "sb"), "b")
    words = F.least(F.size("sa"), F.size("sb"))
    half = lambda s: F.when(F.size(s) > words, F.zip_with(F.slice(s, 1, words), F.slice(s, words + 1, words), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(s))
    apart = F.aggregate(F.zip_with(half("sa"), half("sb"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, n: t + n)
    sized = sized.where(OF * F.least("na", "nb") >= SHARED * F.greatest("na", "nb"))
    near = ((OF + SHARED) * apart <= (OF - SHARED) * (F.col("na") + F.col("nb")))
    pairs = cut_lineage(sized.where(near).select("a", "b"), "candidates")
    contents = _contents(docs, sets, pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct())

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(contents.toDF("a", "x"), "a").join(contents.toDF("b", "y"), "b").select("a", "b", "x", "y")
        return cut_lineage(both.mapInArrow(tidy(_verified), "a long, b long"), "verified")

    first = verified(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    roots = connected_components(first)
    rooted = pairs.join(roots.toDF("a", "ra"), "a", "left").join(roots.toDF("b", "rb"), "b", "left")
    return first.union(verified(rooted.where("coalesce(ra, a) <> coalesce(rb, b)").select("a", "b")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents linked by a shingle similarity of 0.75 or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each row: ``doc_id, n_shingles, component_id``, the smallest doc_id that
    links can reach.  Null and empty texts, and texts of white space, have no
    shingles and link with nothing.  Repeated rows are copies of one another.
    A row without doc_id takes part; its component is null if all ids are.
    """
    docs = docs.select("doc_id", "text")
    described = cut_lineage(docs.mapInArrow(tidy(_describe), "doc_id long, n_shingles long, set_id long, spare long, sketch array<long>"), "described")
    sets = cut_lineage(described.where("set_id is not null").groupBy("set_id").agg(*(F.min(c).alias(c) for c in ("n_shingles", "spare", "sketch", "doc_id"))), "set-sizes")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(8, total // BUCKET_POSTINGS)
    index = docs.select("text").mapInArrow(tidy(_postings(buckets)), "bucket long, names binary, keys binary, owners binary")
    matched = cut_lineage(index.groupBy("bucket").applyInArrow(_match_bucket, "a long, b long, key long"), "matched")
    links = _links(docs, sets, matched.where("key is null").select("a", "b"))
    roots = connected_components(links)

    hot = matched.where("key is not null").select(F.col("a").alias("name"), "key")
    if not hot.isEmpty():
        links = links.union(_crowded_links(docs, hot, sets, roots))
        roots = connected_components(links)

    named = sets.join(roots, sets["set_id"] == roots["node"], "left").select("set_id", F.coalesce("root", "set_id").alias("root"), "doc_id")
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = named.join(least, "root").select("set_id", "component_id")
    return described.join(component, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _crowded_links(docs: DataFrame, hot: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Links inside large groups that no smaller group shows.

    A linked pair shares more segments than either set can spare, so each set
    leaves out as many of its groups as it can spare, the largest first: the
    smallest group of the pair is never among them.  What is left of a group is
    compared block by block, so no task holds all of it: by sketches first, then
    by the sets themselves where a partner may be left.
    """
    sizes = hot.groupBy("key").agg(F.count("*").alias("members"))
    largest = Window.partitionBy("name").orderBy(F.desc("members"), "key")
    known = sets.select(F.col("set_id").alias("name"), "n_shingles", "spare", "sketch")
    needed = hot.join(sizes, "key").withColumn("place", F.row_number().over(largest)).join(known, "name").where("place > spare")
    members = needed.join(roots, F.col("name") == roots["node"], "left").select("key", "name", "n_shingles", "sketch", F.coalesce("root", "name").alias("root"))
    members = cut_lineage(members, "crowded")
    mixed = members.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.ceil(F.greatest(F.count("*") / CROWD_BLOCK, F.sum("n_shingles") / CROWD_SHINGLES)).cast("int").alias("blocks")).where("x <> y").select("key", "blocks")
    own = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    dealt = members.join(mixed, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "name", "root", "n_shingles", "sketch")
    left = cut_lineage(dealt.groupBy("key", "low", "high").applyInArrow(_open_members, dealt.schema), "open-members")
    contents = _contents(docs, sets, left.select(F.col("name").alias("set_id")).distinct())
    return left.join(contents, left["name"] == contents["set_id"]).groupBy("key", "low", "high").applyInArrow(_block_links, "a long, b long")


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(read_table(spark, root, "documents"))
