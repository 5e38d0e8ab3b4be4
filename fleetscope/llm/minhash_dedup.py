"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of word shingles. Instead of separate minhashes for every table,
12 small collections of two minhashes are drawn, and a table is keyed by a pair of
collections: 66 tables of four minhashes each from 24 minhashes, where plain banding
needs 264. Two documents of similarity 0.8 agree on at least two collections, and so
meet in a table, in all but one of 10,000 cases.

Documents that meet are only candidates. They are gathered into clusters, and links
are decided inside a cluster by counting the shingles that documents share, exactly.

Pages made from one template meet often without being near-duplicates, and would gather
in huge clusters. A large cluster is therefore taken apart first: two documents can only
be linked if they share one of their rarest shingles, so those are matched once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm import hashing
from fleetscope.llm.links import components, written
from fleetscope.llm.memory import release_memory

COLLECTIONS = 12
HASHES_PER_COLLECTION = 2
#: Sizes of what one task compares with itself or with another such part.
PART_DOCS = 512
PART_BYTES = 2 << 20
#: Documents of a large cluster that tell which of its shingles are common, and in how many of them a common one stands.
#: They only decide how well a cluster falls apart, never which links are found.
SAMPLED_DOCS = 64
COMMON_DOCS = 3
#: Table keys in one bucket, roughly.
BUCKET_KEYS = 1 << 18

_SEEDS = hashing.mix(np.arange(1, 2 * COLLECTIONS * HASHES_PER_COLLECTION + 1, dtype=np.uint64))
_XOR, _ODD = _SEEDS[::2], _SEEDS[1::2] | np.uint64(1)


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order. A text with fewer words is one shingle."""
    for a, b, data, offsets in hashing.text_slices(texts):
        values, first = hashing.word_hashes(_lower(data), offsets)
        sizes = np.diff(first)
        begins = [hashing.window_starts(first, words), first[:-1][(sizes > 0) & (sizes < words)]]
        ends = [begins[0] + words, first[1:][(sizes > 0) & (sizes < words)]]
        starts = np.concatenate(begins)
        hashes = hashing.run_hashes(values, starts, np.concatenate(ends))
        order = np.argsort(starts, kind="stable")
        hashes, cuts = hashes[order], np.searchsorted(starts[order], first)
        for k in range(b - a):
            yield np.unique(hashes[cuts[k] : cuts[k + 1]])


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], words))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            signs = np.zeros((len(sets), COLLECTIONS), dtype=np.uint64)
            keys = np.zeros((len(sets), 2), dtype=np.uint64)
            for some in np.array_split(full, max(1, sizes.sum() // (1 << 20))):
                if not len(some):
                    continue
                hashes = np.concatenate([sets[k] for k in some])
                cuts = np.append(0, np.cumsum(sizes[some]))[:-1]
                keys[some, 0] = np.add.reduceat(hashes, cuts)
                keys[some, 1] = np.add.reduceat(hashing.mix(hashes.copy()), cuts)
                for k, (x, odd) in enumerate(zip(_XOR, _ODD, strict=True)):
                    signs[some, k // HASHES_PER_COLLECTION] = hashing.mix(signs[some, k // HASHES_PER_COLLECTION] + np.minimum.reduceat((hashes ^ x) * odd, cuts))
            lists = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * COLLECTIONS), len(sets), [None, pa.py_buffer(signs.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array(sizes), pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)), lists], ["row", "id", "n_shingles", "key_a", "key_b", "signs"])
        release_memory()

    return sign


_DEALT = "bucket int, keys binary, docs binary"


def _dealt(keys: np.ndarray, docs: np.ndarray, buckets: int) -> pa.Table:
    """Keys with one document each, cut by value into buckets. Others that have a key here are linked at once, in bucket -1."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    lead, links = _to_first(keys, docs)
    keys, docs = keys[lead], docs[lead]
    cuts = np.searchsorted(keys, np.array([(k << 64) // buckets for k in range(buckets)], dtype=np.uint64))
    cuts = np.append(cuts, len(keys))
    full = np.flatnonzero(np.diff(cuts))
    rows = [(int(k), keys[cuts[k] : cuts[k + 1]].tobytes(), docs[cuts[k] : cuts[k + 1]].tobytes()) for k in full]
    rows.append((-1, links[0].tobytes(), links[1].tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "keys", "docs"])


def _table_keys(buckets: int):
    """Send each table key to its bucket once for every batch of documents."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"])
            signs = np.frombuffer(b"".join(batch["signs"].to_pylist()), np.uint64).reshape(-1, COLLECTIONS)
            keys = np.concatenate([hashing.mix(signs[:, i] * np.uint64(3) + signs[:, j] + np.uint64(i * COLLECTIONS + j)) for i, j in combinations(range(COLLECTIONS), 2)])
            yield from _dealt(keys, np.tile(ids, COLLECTIONS * (COLLECTIONS - 1) // 2), buckets).to_batches()

    return deal


def _common_shingles(words: int):
    """The shingles that stand in several of a cluster's sampled documents, and in how many."""

    def count(key: tuple, table: pa.Table) -> pa.Table:
        hashes, docs = np.unique(np.concatenate(list(shingle_sets(table["text"], words))), return_counts=True)
        common = docs >= COMMON_DOCS
        return pa.table({"cluster": pa.array([key[0].as_py()]), "common": pa.array([hashes[common].tobytes()], pa.binary()), "docs": pa.array([docs[common].tobytes()], pa.binary())})

    return count


def _rarest_keys(words: int, percent: int, buckets: int):
    """Deal out each document's rarest shingles: so many that linked documents share one of them."""

    def deal(key: tuple, table: pa.Table, common: pa.Table) -> pa.Table:
        hashes, docs = np.frombuffer(common["common"][0].as_py(), np.uint64), np.frombuffer(common["docs"][0].as_py(), np.int64)
        keys = []
        for own in shingle_sets(table["text"], words):
            at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            often = np.where(hashes[at] == own, docs[at], 0) if len(hashes) else np.zeros(len(own), np.int64)
            keys.append(own[np.argsort(often, kind="stable")[: len(own) - -(-percent * len(own) // 100) + 1]])
        ids = np.repeat(np.asarray(table["id"]), [len(k) for k in keys])
        salt = hashing.mix(np.array([key[0].as_py()], np.int64).view(np.uint64).copy())
        return _dealt(hashing.mix(np.concatenate(keys) ^ salt), ids, buckets)

    return deal


def _candidates(dealt: DataFrame) -> DataFrame:
    """(node, component) of the documents that share keys, directly or over others."""
    met = dealt.where("bucket >= 0").groupBy("bucket").applyInArrow(_meet, "a bigint, b bigint")
    return components(met.unionByName(dealt.where("bucket < 0").mapInArrow(_unpack, "a bigint, b bigint")), "minhash")


def _to_first(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Of sorted keys: where each begins, and distinct links from later documents to the first with the key."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    lead = np.flatnonzero(new)
    first = docs[lead][np.cumsum(new) - 1]
    apart = first != docs
    pairs = np.unique(np.stack([docs[apart], first[apart]]), axis=1)
    return lead, (pairs[0], pairs[1])


def _meet(table: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
    order = np.argsort(keys, kind="stable")
    _, links = _to_first(keys[order], docs[order])
    return pa.table({"a": links[0], "b": links[1]})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, docs in zip(batch["keys"], batch["docs"], strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x.as_py(), np.int64)) for x in (keys, docs)], ["a", "b"])


def _links_between(sets: list[np.ndarray], side: np.ndarray | None, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets whose intersection is at least `percent` % of their union, enough to connect all that are.

    With `side`, only pairs of sets on different sides are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(values))
    rank = np.cumsum(new) - 1
    of_set = np.argsort(owner, kind="stable")
    position, cuts = of_set, np.append(0, np.cumsum(sizes))
    group = np.arange(len(sets))
    for k in range(len(sets)):
        at = position[cuts[k] : cuts[k + 1]]
        tail = end[rank[at]] - at - 1  # sets after this one with the same shingle
        at, tail = at[tail > 0], tail[tail > 0]
        if not len(at):
            continue
        steps = np.arange(tail.sum()) - np.repeat(np.cumsum(tail) - tail, tail)
        shared = np.bincount(owner[np.repeat(at + 1, tail) + steps], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes[k] + sizes - shared)
        linked &= shared > 0
        if side is not None:
            linked &= side != side[k]
        for other in np.flatnonzero(linked):
            if group[other] != group[k]:
                group[group == group[other]] = group[k]
                yield k, int(other)


def _confirm(words: int, percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("i", "ascending"), ("j", "ascending"), ("id", "ascending")])
        unit = np.stack([np.asarray(table[c]) for c in ("cluster", "i", "j")])
        cuts = np.append(np.flatnonzero(np.append(True, (unit[:, 1:] != unit[:, :-1]).any(axis=0))), table.num_rows)
        ids, part = np.asarray(table["id"]), np.asarray(table["part"])
        links: list[tuple[int, int]] = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            side = part[a:b] if unit[1, a] != unit[2, a] else None
            sets = list(shingle_sets(table["text"].slice(a, b - a), words))
            links += [(int(ids[a + x]), int(ids[a + y])) for x, y in _links_between(sets, side, percent)]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return confirm


def _parts(sized: DataFrame) -> DataFrame:
    """(cluster, bytes, parts): into how many parts a cluster's documents are cut, so that one task can compare two."""
    parts = sized.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    return parts.select("cluster", "bytes", F.greatest(F.ceil(F.col("n") / PART_DOCS), F.ceil(F.col("bytes") / PART_BYTES), F.lit(1)).cast("int").alias("parts"))


def _taken_apart(sized: DataFrame, words: int, percent: int) -> DataFrame:
    """`sized` with large clusters (those of several parts) cut into what their documents' rarest shingles connect."""
    large = written(_parts(sized).where("parts > 1"), "minhash")
    size = large.agg(F.sum("bytes")).first()[0]
    if not size:
        return sized
    crowded = sized.join(large.select("cluster", "parts"), "cluster")
    order = Window.partitionBy("cluster").orderBy(F.xxhash64("id"), "id")
    sample = crowded.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLED_DOCS).select("cluster", "text")
    common = sample.groupBy("cluster").applyInArrow(_common_shingles(words), "cluster bigint, common binary, docs binary")
    common = written(common, "minhash").join(large.select("cluster", F.explode(F.expr("sequence(0, parts - 1)")).alias("part")), "cluster")
    crowded = crowded.select("cluster", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "id", "text")
    buckets = size * (100 - percent) // 100 // 4 // BUCKET_KEYS + 1  # a shingle for every 4 bytes at most, nearly always
    dealt = crowded.groupBy("cluster", "part").cogroup(common.groupBy("cluster", "part")).applyInArrow(_rarest_keys(words, percent, buckets), _DEALT)
    connected = _candidates(written(dealt, "minhash")).select(F.col("node").alias("id"), "component")
    apart = sized.join(connected, "id", "left").join(large.select("cluster", F.lit(True).alias("large")), "cluster", "left")
    return written(apart.where("large is null or component is not null").select("id", F.coalesce("component", "cluster").alias("cluster"), "text"), "minhash")


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(row, id, text); `row` is a number that is never null and that only rows with the same key and text share."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.select(F.xxhash64("id", "text").alias("row"), "id", "text")


def _grouped(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(row, id, n_shingles, component_id, kept) for each row of `texts`."""
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    spark = texts.sparkSession
    signed = written(texts.mapInArrow(_sign(words), "row bigint, id bigint, n_shingles bigint, key_a bigint, key_b bigint, signs binary"), "minhash")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    equal = signed.where("n_shingles > 0").groupBy("key_a", "key_b").agg(first, F.min_by("signs", "row").alias("signs"))
    equal = written(equal.withColumn("rep", F.col("first.row")), "minhash")

    buckets = equal.count() * COLLECTIONS * (COLLECTIONS - 1) // 2 // BUCKET_KEYS + 1
    clusters = _candidates(written(equal.select(F.col("rep").alias("id"), "signs").mapInArrow(_table_keys(buckets), _DEALT), "minhash"))

    # The members grow with the documents, so both sides are dealt out by row at every size.
    sized = texts.select(F.col("row").alias("id"), "text").join(clusters.withColumnRenamed("node", "id").hint("merge"), "id")
    sized = written(sized.groupBy("id").agg(F.first("component").alias("cluster"), F.first("text").alias("text")), "minhash")
    sized = _taken_apart(sized, words, percent)
    parts = _parts(sized)
    total = parts.agg(F.sum(F.col("bytes") * F.col("parts"))).first()[0] or 0
    slots = max(total // (2 * PART_BYTES) + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    units = (
        sized.join(parts.drop("bytes"), "cluster")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("cluster", "id", "text", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .withColumn("slot", F.pmod(F.xxhash64("cluster", "i", "j"), F.lit(slots)).cast("int"))
    )
    confirmed = units.groupBy("slot").applyInArrow(_confirm(words, percent), "a bigint, b bigint")
    linked = written(components(confirmed, "minhash").withColumnRenamed("node", "rep").join(equal.select("rep", "first"), "rep"), "minhash")
    groups = linked.join(linked.groupBy("component").agg(F.min("first").alias("leader")), "component").select("rep", "leader")

    of_class = signed.join(equal.select("key_a", "key_b", "rep", "first"), ["key_a", "key_b"], "left").join(groups, "rep", "left")
    own = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    leader = of_class.withColumn("leader", F.when(F.col("n_shingles") > 0, F.coalesce("leader", "first")).otherwise(own))
    return leader.select("row", "id", "n_shingles", F.col("leader.id").alias("component_id"), (F.col("leader.row") == F.col("row")).alias("kept"))


def near_duplicate_groups(docs: DataFrame, *, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of `words`-word shingles overlap by at least `percent` % of their union.

    Texts are compared with A-Z in lower case and split at ASCII white space. `percent`
    may be higher than 80; for lower values the tables would miss pairs, so they are
    refused. Every row's link is confirmed on whole texts.

    Returns (key, n_shingles, component_id, kept), a row for each row of `docs`:
    component_id is the least key reachable by links, itself included, and `kept` marks
    the row that has it. Texts without words (null and empty ones too) have no shingles
    and are linked with nothing. Keys are whole numbers. A null key comes after all
    others: component_id is null only if no document of the group has a key. Rows that
    share key and text count as one document, and are kept or not together; rows that
    share only the key are documents of their own. An empty table gives an empty result.
    """
    return _grouped(_texts(docs, key, text), words, percent).select(F.col("id").alias(key), "n_shingles", "component_id", "kept")


def one_of_each_group(docs: DataFrame, *, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that near_duplicate_groups keeps, and of those that share key and text only the least by all columns."""
    texts = _texts(docs, key, text)
    kept = _grouped(texts, words, percent).where("kept").select("row").distinct()
    rows = docs.select(F.xxhash64(F.col(key).cast("long"), F.coalesce(text, F.lit(""))).alias("row"), F.struct("*").alias("doc"))
    return rows.groupBy("row").agg(F.min("doc").alias("doc")).join(kept, "row", "left_semi").select("doc.*")
