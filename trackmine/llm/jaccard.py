"""Exact Jaccard join of documents on word shingles, by PartEnum signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.functions.components import connected_components
from trackmine.llm.words import mix, runs, word_hashes
from trackmine.plans.stage import materialize

SKETCH_BITS = 1024
#: Members of one signature that one task compares; larger groups are split into blocks.
BLOCK = 4096
#: Texts whose shingles one step of a task holds.
SLICE = 256


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z taken as a-z."""
    return np.unique(runs(word_hashes((text or "").encode("utf-8", "surrogatepass"), lower=True)[0], words))


def set_key(shingles: np.ndarray) -> int:
    """A 63-bit key of a whole set."""
    return int(mix(np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))[-1:] + np.uint64(len(shingles)))[0] >> np.uint64(1))


@lru_cache(maxsize=8)
def _bands(percent: int, up_to: int) -> list[int]:
    """Smallest sizes of the size bands; sets that link lie in one band or in neighbouring ones."""
    low = [1]
    while low[-1] <= up_to or len(low) < 3:
        low.append(low[-1] * 100 // percent + 1)
    return [*low, low[-1] * 100 // percent + 1, 1 << 62]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set, of which two sets that link share at least one.

    Two sets of at most ``most`` shingles that link differ in at most ``k`` shingles. The hash
    domain is cut into more than ``k`` parts, so the sets agree in at least one whole part, and
    a hash of each part's content is a signature. Extra parts make up for empty ones, which say
    nothing; a set with still more empty parts has signatures for these too.
    """
    bands = _bands(percent, 1 << len(shingles).bit_length())
    own = int(np.searchsorted(bands, len(shingles), side="right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    out = []
    for band in {max(own - 1, 0), own}:
        most = bands[band + 2] - 1
        k = 2 * most * (100 - percent) // (100 + percent)
        spare = math.ceil(2 * (k + 1) * math.exp(-bands[band] / (k + 1))) if k else 0
        parts = k + 1 + spare
        limits = (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts)
        at = np.searchsorted(shingles >> np.uint64(32), limits)
        content = mix(sums[at[1:]] - sums[at[:-1]] + np.arange(parts, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(band))
        empty = at[1:] == at[:-1]
        out.append(content if empty.sum() > spare else content[~empty])
    # 40 bits take less room in a shuffle, and a chance match only adds a comparison
    return (np.concatenate(out) >> np.uint64(24)).view(np.int64)


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles per hash bucket: two sketches differ in no more bits than the sets."""
    return np.packbits(np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1).tobytes()


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of every shingle, which take less room in a shuffle."""
    return (shingles >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 5, 8), np.uint8)
    whole[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return whole.view("<u8").ravel()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that no task holds the sets of a whole batch."""
    for batch in batches:
        for k in range(0, len(batch), SLICE):
            yield batch.slice(k, SLICE)


def _profiles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for rows in _slices(batches):
        found = []
        for text in rows["text"].to_pylist():
            shingles = shingle_set(text, words)
            found.append((len(shingles), set_key(shingles), sketch(shingles)) if len(shingles) else (0, None, None))
        n, keys, sketches = zip(*found)
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())], ["doc_id", "n", "key", "sketch"])


def _signed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for rows in _slices(batches):
        keys, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text in rows["text"].to_pylist():
            shingles = shingle_set(text, words)
            if len(shingles) and (key := set_key(shingles)) not in seen:
                seen.add(key)
                found.append(signatures(shingles, percent))
                keys.append(np.full(len(found[-1]), key))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(keys))], ["signature", "key"])


def _may_link(size, bits, sizes, others, percent: int) -> np.ndarray:
    """False where sizes and sketches show that two sets cannot link."""
    differ = np.bitwise_count(bits ^ others).sum(1, dtype=np.int64)
    # 100 shared >= percent * union, with shared = (both - difference) / 2
    ok = (100 + percent) * differ <= (100 - percent) * (size + sizes)
    return ok & (100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes))


def _near(ids: np.ndarray, sizes: np.ndarray, bits: np.ndarray, classes: np.ndarray, percent: int, forest: bool) -> list[np.ndarray]:
    """Pairs of a group that may link and lie in different classes.

    With ``forest`` a pair joins its classes at once, so that few pairs connect the whole group.
    """
    out = []
    classes = classes.copy()
    for i in range(len(ids) - 1):
        apart = classes[i + 1 :] != classes[i]
        if not apart.any():
            break  # all that is left is one class
        found = np.flatnonzero(apart & _may_link(sizes[i], bits[i], sizes[i + 1 :], bits[i + 1 :], percent)) + i + 1
        if forest and len(found):
            joined, first = np.unique(classes[found], return_index=True)
            found = found[first]
            classes[np.isin(classes, joined)] = classes[i]
        if len(found):
            out.append(np.stack([np.full(len(found), ids[i]), ids[found]], 1))
    return out


def _pairs(batches: Iterator[pd.DataFrame], percent: int, forest: bool) -> Iterator[pd.DataFrame]:
    """Pairs to verify, from rows sorted by group; the last group waits for the next batch."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        group = held[["signature", "part", "other"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(1)])
        if len(starts) > 1:
            yield _pairs_of(held.iloc[: starts[-1]], starts, percent, forest)
            held = held.iloc[starts[-1] :]
    if held is not None and len(held):
        yield _pairs_of(held, np.array([0, len(held)]), percent, forest)


def _pairs_of(rows: pd.DataFrame, starts: np.ndarray, percent: int, forest: bool) -> pd.DataFrame:
    ids, sizes, classes = (rows[c].to_numpy() for c in ("id", "n", "class"))
    bits = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
    first, size = starts[:-1], np.diff(starts)
    several = np.minimum.reduceat(classes, first) < np.maximum.reduceat(classes, first)
    # most groups are two sets: these are compared all at once
    a = first[several & (size == 2)]
    a = a[_may_link(sizes[a], bits[a], sizes[a + 1], bits[a + 1], percent)]
    out, done = [np.stack([ids[a], ids[a + 1]], 1)], set()
    more = several & (size > 2)
    for a, b in zip(first[more].tolist(), (first + size)[more].tolist()):
        members = ids[a:b].tobytes()  # near copies share many signatures with the same members
        if members not in done:
            done.add(members)
            out += _near(ids[a:b], sizes[a:b], bits[a:b], classes[a:b], percent, forest)
    pairs = np.unique(np.concatenate(out), axis=0)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def _shared(signed: DataFrame) -> DataFrame:
    """The distinct rows (signature, key) whose signature at least two keys have.

    Near copies share many signatures with the same members. These become one, named by a hash of
    its members, so that the sets are compared once. If different groups ever get one name, their
    members are compared together, which loses no pair.
    """
    alike = Window.partitionBy("signature")
    total = F.sum(F.xxhash64("key").bitwiseAND(F.lit(0xFFFFFFFF))).over(alike)
    met = signed.withColumns({"least": F.min("key").over(alike), "most": F.max("key").over(alike), "total": total})
    return met.where("least <> most").select(F.xxhash64("least", "most", "total").alias("signature"), "key").distinct()


def _dealt(rows: DataFrame) -> DataFrame:
    """Deal the sets of every signature into pairs of parts, inside which they are compared.

    ``loose`` sets meet all sets of their signature, the others only the loose ones. Both kinds are
    dealt by hash into ``loose_parts`` and ``tied_parts``, so a pair of parts stays small, and with
    few loose sets a set that isn't loose gives one row however many share the signature.
    """
    own = F.pmod(F.xxhash64("id"), F.when(F.col("loose"), F.col("loose_parts")).otherwise(F.col("tied_parts"))).cast("int")
    loose = F.sequence(F.lit(0), F.col("loose_parts") - 1)
    tied = F.when(F.col("tied_parts") > 0, F.sequence(F.col("loose_parts"), F.col("loose_parts") + F.col("tied_parts") - 1)).otherwise(F.array().cast("array<int>"))
    pair = lambda a, b: F.struct(a.alias("part"), b.alias("other"))
    with_all = F.concat(F.transform(loose, lambda x: pair(F.least(x, F.col("own")), F.greatest(x, F.col("own")))), F.transform(tied, lambda x: pair(F.col("own"), x)))
    with_loose = F.transform(loose, lambda x: pair(x, F.col("loose_parts") + F.col("own")))
    rows = rows.withColumn("own", own).withColumn("meet", F.explode(F.when(F.col("loose"), with_all).otherwise(with_loose)))
    return rows.select("signature", "meet.part", "meet.other", "id", "n", "sketch", "class")


def _parts(count: str) -> F.Column:
    return F.ceil(F.col(count) / BLOCK).cast("int")


def _first_candidates(met: DataFrame, percent: int) -> DataFrame:
    """A few pairs (a, b) for each signature, enough to connect its sets if they are all alike.

    The sets of a large signature are compared within parts, and with two sets that all parts share.
    """
    large = met.groupBy("signature").agg(F.count(F.lit(1)).alias("sets"), F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("sets") > BLOCK)
    rows = met.join(large, "signature", "left").withColumns({
        "class": F.col("id"), "loose": F.col("sets").isNull() | F.col("id").isin(F.col("first"), F.col("last")),
        "loose_parts": F.lit(1), "tied_parts": F.coalesce(_parts("sets"), F.lit(0)),
    })
    return _compared(_dealt(rows), percent, True)


def _other_candidates(met: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) that share a signature, may link and are in different classes.

    Signatures whose sets are all in one class are done. In a large signature the sets of its
    greatest class meet only the sets outside that class.
    """
    rows = met.join(classes, "id", "left").withColumn("class", F.coalesce("component_id", "id"))
    members = classes.groupBy("component_id").agg(F.count(F.lit(1)).alias("members"))
    rows = rows.join(members, "component_id", "left").drop("component_id")
    groups = rows.groupBy("signature").agg(
        F.count(F.lit(1)).alias("sets"), F.min("class").alias("least"), F.max("class").alias("most"),
        F.max_by("class", F.coalesce("members", F.lit(1))).alias("main"),
    ).where("least <> most").select("signature", "sets", "main")
    rows = materialize(rows.join(groups, "signature"), "apart")
    large = rows.where((F.col("sets") > BLOCK) & (F.col("class") != F.col("main"))).groupBy("signature").agg(F.count(F.lit(1)).alias("outside"))
    rows = rows.join(large, "signature", "left").withColumns({
        "loose": F.col("outside").isNull() | (F.col("class") != F.col("main")),
        "loose_parts": F.coalesce(_parts("outside"), F.lit(1)), "tied_parts": F.when(F.col("outside").isNotNull(), _parts("sets")).otherwise(0),
    })
    return _compared(_dealt(rows), percent, False)


def _compared(rows: DataFrame, percent: int, forest: bool) -> DataFrame:
    rows = rows.repartition("signature", "part", "other").sortWithinPartitions("signature", "part", "other", "id")
    return rows.mapInPandas(partial(_pairs, percent=percent, forest=forest), "a long, b long").distinct()


def _verify(pairs: DataFrame, docs: DataFrame, names: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of set keys whose shingle sets really are as similar as asked.

    ``names`` has a document of each set, which is read again. Sets are told apart by their key, so a doc_id may have
    several texts.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    holders = names.join(wanted, "key", "left_semi").select("doc_id").distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            found = [shingle_set(t, words) for t in rows["text"].to_pylist()]
            found = [(set_key(s), _packed(s)) for s in found if len(s)]
            keys, packed = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(packed, pa.binary())], ["key", "set"])

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_links(_unpacked(x), _unpacked(y), percent) for x, y in zip(a, b)], dtype=bool)

    texts = docs.join(holders, "doc_id", "left_semi").select("text")
    packed = texts.mapInArrow(sets, "key long, set binary").join(wanted, "key", "left_semi").dropDuplicates(["key"])
    both = pairs.join(packed.select(F.col("key").alias("a"), F.col("set").alias("set_a")), "a")
    both = both.join(packed.select(F.col("key").alias("b"), F.col("set").alias("set_b")), "b")
    return both.where(similar("set_a", "set_b")).select("a", "b")


def _links(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def document_classes(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Classes of linked documents: doc_id, n_shingles, component_id.

    Documents link when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``percent`` / 100; component_id is the smallest doc_id reachable by links. Equal sets
    are joined first and go on as one. Within the sets of one signature, first a few pairs are
    verified that would connect them all, then every remaining pair between different classes, so
    no link that matters is missed and a large group costs no pair per link.

    A text of fewer words is one shingle. Null and empty texts, or those of white space, have
    no shingles and link with nothing. Repeated doc_ids give repeated rows, each in the class of its
    own text; a null doc_id links with nothing. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    profiles = materialize(known.mapInArrow(partial(_profiles, words=words), f"doc_id {kind}, n long, key long, sketch binary"), "profiles")
    sets = profiles.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    sets = materialize(sets, "shingle-sets")
    signed = known.select("text").mapInArrow(partial(_signed, words=words, percent=percent), "signature long, key long")
    met = materialize(_shared(signed), "signatures")
    met = materialize(met.join(sets.drop("doc_id"), "key").withColumnRenamed("key", "id"), "groups")

    tried = materialize(_first_candidates(met, percent), "pairs")
    links = materialize(_verify(tried, known, sets, words, percent), "links")
    classes = materialize(connected_components(links), "classes")
    rest = materialize(_other_candidates(met, classes, percent).join(tried, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        links = links.unionByName(_verify(rest, known, sets, words, percent))
        classes = materialize(connected_components(links), "classes")
    named = sets.select("key", "doc_id").join(classes.withColumnRenamed("id", "key"), "key", "left")
    named = named.select("key", "doc_id", F.coalesce("component_id", "key").alias("class"))
    least = named.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    rows = profiles.select("doc_id", "n", "key").join(named.join(least, "class").select("key", "component_id"), "key", "left")
    out = rows.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    nameless = docs.where("doc_id is null").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return out.unionByName(nameless)


def near_copy_classes(spark, folder: str) -> DataFrame:
    """Near-copy classes of all documents: 0.9 on three-word shingles."""
    return document_classes(spark.read.parquet(f"{folder}/documents.parquet"))
