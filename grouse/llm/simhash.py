"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's SimHash has 64 bits; near copies differ in few of them. To find every
pair within ``r`` bits, each bit position gets a nonzero vector of ``r + 1`` bits and
each nonzero vector ``v`` gives one table, whose mask keeps the positions with an odd
inner product with ``v``. The vectors of any ``r`` differing positions leave some
``v`` orthogonal to all of them, so the pair agrees on that mask and meets in that
table: no pair is missed (Pagh, Locality-sensitive Hashing without False Negatives,
2016). With ``r = 3`` there are 15 tables that keep about 34 bits each.

Equal fingerprints are merged before the tables are built, so copies cost nothing. A
bucket with more than ``DENSE_BUCKET`` different fingerprints is covered once more on
its free bits; what is left free then is at most 15 bits, which bounds every bucket.
Buckets give spanning links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouse.llm.common import stored
from grouse.llm.components import connected_components

BITS = 64
SEED = 42
DENSE_BUCKET = 512


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, lower-cased in A-Z only. A bit
    is set if it is set in more than half of the shingles' hashes, repeats included.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashed = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashed, len(hashed) // 65_536 + 1):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view("<u8")[0])


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions`` such that any ``radius`` of them are all left out of some mask."""
    size = 2 ** (radius + 1)
    return [
        sum(1 << p for i, p in enumerate(positions) if ((1 + i % (size - 1)) & v).bit_count() % 2)
        for v in range(1, size)
    ]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` in ``root``, which maps members to their least member."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != (up := root[root])).any():
            root[:] = up


def spanning_links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all rows of a bucket within ``radius`` bits of each other.

    Rows of one bucket are adjacent and ``bucket`` numbers them from 0.
    """
    n = len(bucket)
    end = np.searchsorted(bucket, bucket, side="right")
    root, rows, step = np.arange(n), np.arange(n), 1
    while len(rows := rows[rows + step < end[rows]]):
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= radius]
        if len(near := near[root[near] != root[near + step]]):
            _merge(root, near, near + step)
        step += 1
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _link_buckets(radius: int):
    """Links within the buckets of a sorted partition, a few whole buckets at a time."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
            bucket = np.concatenate([[0], np.cumsum(new)])
            a, b = spanning_links(bucket, rows[:, 3].view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(rows[a, 2]), pa.array(rows[b, 2])], names=["u", "v"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask", "part", "rep", "print")], axis=1)
            last = np.flatnonzero(np.any(rows[:, :2] != rows[-1, :2], axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if cut or (held and (held[-1][-1, :2] != rows[0, :2]).any()):
                yield links(np.ascontiguousarray(np.concatenate([*held, rows[:cut]])))
                held = []
            held.append(rows[cut:])
        if held:
            yield links(np.ascontiguousarray(np.concatenate(held)))

    return link


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(u, v)`` that connect all of ``prints(rep, print)`` within ``radius`` bits.

    ``print`` must be unique. Everything within ``radius`` is connected, by a path of links.
    """
    masks = covering_masks(list(range(BITS)), radius)
    tables = F.array(*(F.struct(F.lit(_signed(m)).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("part")) for m in masks))
    rows = prints.select("rep", "print", F.explode(tables).alias("t")).select("t.mask", "t.part", "rep", "print")
    sizes = rows.groupBy("mask", "part").count()
    dense = stored(sizes.where(F.col("count") > DENSE_BUCKET).select("mask", "part", F.lit(True).alias("dense")), "dense-buckets")
    finer = F.create_map(*(
        x
        for m in masks
        for x in (
            F.lit(_signed(m)),
            F.array(*(F.lit(_signed(m | f)) for f in covering_masks([p for p in range(BITS) if not m >> p & 1], radius))),
        )
    ))
    rows = rows.join(dense, ["mask", "part"], "left")
    rows = rows.select("rep", "print", F.explode(F.when(F.col("dense"), finer[F.col("mask")]).otherwise(F.array("mask"))).alias("mask"))
    rows = rows.select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("part"), "rep", "print")
    rows = rows.repartition("mask", "part").sortWithinPartitions("mask", "part")
    return rows.mapInArrow(_link_buckets(radius), "u bigint, v bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``fingerprint``, ``component_id`` per row of ``docs``.

    ``fingerprint`` is the SimHash as a signed 64-bit number. ``component_id`` is the
    smallest id reachable over links of at most ``max_distance`` bits, the row's own
    included. Texts without words (null, empty, blank) have fingerprint 0 and link like
    any other. Repeated rows each keep a row; a row with a null id has a null component
    and links nothing.
    """

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in texts], dtype="int64")

    prints = stored(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), simhash(F.col(text_col)).alias("fingerprint")), "simhash")
    reps = prints.where("doc_id is not null").groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("rep"))
    reps = stored(reps, "simhash-classes")
    linked = connected_components(near_links(reps, max_distance))
    classes = reps.join(linked, reps["rep"] == linked["node"], "left").select(
        F.col("print").alias("fingerprint"), F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(stored(classes, "simhash-components"), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
