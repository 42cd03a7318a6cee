"""Document fingerprints that paragraphs can be added to and taken from.

Each paragraph (line) hashes to a wide vector; a document's fingerprint is the sum over
its paragraphs, each lane modulo a power of two. So the order of the paragraphs does not
matter, and adding or deleting a paragraph adds or subtracts its vector.

* ``EXACT`` lanes of 64 bits sum strong hashes of whole paragraphs: equal lanes mean the
  same paragraphs, each as often.
* ``LIKE`` lanes of 32 bits, more than any text has words, sum one signed unit per run of three words in a paragraph: the
  cosine of two documents' lanes estimates how much of their wording they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT, LIKE = 4, 128
SLICE_BYTES = 2_000_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _like_lanes(texts: list[bytes]) -> np.ndarray:
    """Signed sums of word runs, one row per text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    first, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    lanes = np.zeros(len(texts) * LIKE)
    if len(first):
        # A word's hash is a polynomial in its bytes, read off the running sum of the whole buffer.
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers(int(_PRIME), len(data))[:-1], out=total[1:])
        words = _mixed((total[end] - total[first]) * _powers(pow(int(_PRIME), -1, 2**64), len(data))[first])
        line = np.cumsum(data == 10)[first]
        run = words * np.uint64(3)
        for ahead, factor in ((1, 5), (2, 7)):
            run[:-ahead] += np.where(line[ahead:] == line[:-ahead], words[ahead:] * np.uint64(factor), np.uint64(0))
        run = _mixed(run)
        at = np.searchsorted(ends, first, side="right") * LIKE + (run >> np.uint64(57)).astype(np.int64)
        lanes = np.bincount(at, (run & np.uint64(1)) * 2.0 - 1, len(lanes))
    return lanes.reshape(-1, LIKE).astype(np.int64).astype(np.uint32)


def fingerprints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Exact lanes and likeness lanes of each text; an empty text has no paragraph and all lanes zero."""
    coded = [t.encode() for t in texts]
    exact = np.zeros((len(texts), EXACT), np.uint64)
    for i, text in enumerate(coded):
        if text:
            hashes = b"".join([xxhash.xxh3_128_digest(p, seed) for p in text.split(b"\n") for seed in range(EXACT // 2)])
            exact[i] = np.frombuffer(hashes, "<u8").reshape(-1, EXACT).sum(axis=0, dtype=np.uint64)
    parts, at = [np.zeros((0, LIKE), np.uint32)], 0
    while at < len(coded):
        end, size = at + 1, len(coded[at])
        while end < len(coded) and size + len(coded[end]) < SLICE_BYTES:
            size, end = size + len(coded[end]), end + 1
        parts.append(_like_lanes(coded[at:end]))
        at = end
    return exact, np.concatenate(parts)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How alike fingerprints are, row by row: 1 if equal, else the cosine of their likeness lanes, at least 0."""
    x, y = a[1].view(np.int32).astype(float), b[1].view(np.int32).astype(float)
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.clip((x * y).sum(axis=1) / np.maximum(size, 1), 0, 1)
    return np.where((a[0] == b[0]).all(axis=1) & (a[1] == b[1]).all(axis=1), 1.0, cosine)


def as_hex(prints: tuple[np.ndarray, np.ndarray]) -> list[str]:
    return [e.astype("<u8").tobytes().hex() + x.astype("<u4").tobytes().hex() for e, x in zip(*prints)]


def followed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows ``(part, after, doc_id, text)`` in which each document is followed by the next one.

    Documents are dealt to parts by ranges of their id and sorted there; a part ends with
    the first document of the next part, marked ``after``, and the last part with the very
    first. Null ids come first, equal ids are ordered by text. Only the least id of each
    part passes through the driver.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.select(key.alias("key")).repartitionByRange(parts, "key")
    heads = np.array(sorted(r[0] for r in ranges.groupBy(F.spark_partition_id()).agg(F.min("key")).select("min(key)").collect()), np.int64)

    @F.arrow_udf("bigint")
    def place(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy()
        part = np.searchsorted(heads, keys, side="right") - 1
        return pa.array(2 * part + (heads[part] == keys))

    at = F.floor(F.col("place") / 2)
    own = F.struct(at.alias("part"), F.lit(False).alias("after"))
    before = F.struct(F.pmod(at - 1, F.lit(max(1, len(heads)))).alias("part"), F.lit(True).alias("after"))
    rows = docs.withColumn("place", place(key)).select(
        F.explode(F.when(F.col("place") % 2 == 1, F.array(own, before)).otherwise(F.array(own))).alias("at"), "doc_id", "text"
    )
    rows = rows.select("at.part", "at.after", "doc_id", "text")
    return rows.repartition("part").sortWithinPartitions("part", "after", "doc_id", "text")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and its edited text, and compare it with that and with the next document.

    The edited text has the last half (rounded down) of the text's characters replaced by
    as many from the start of the next document in ascending order of ids, or all it has;
    the first follows the last. A null text counts as empty; every row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, names, texts = [], [], []
        for batch in batches:
            after += batch.column(1).to_pylist()
            names += batch.column(2).to_pylist()
            texts += batch.column(3).to_pylist()
            own = [i for i in range(len(texts) - 1) if not after[i]]
            if own:
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
                whole = fingerprints(texts)
                this, following = ((whole[0][rows], whole[1][rows]) for rows in (np.array(own), np.array(own) + 1))
                changed = fingerprints(edited)
                columns = [
                    pa.array([names[i] for i in own], pa.int64()),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(as_hex(this)),
                    pa.array(as_hex(changed)),
                    pa.array(likeness(this, changed)),
                    pa.array(likeness(this, following)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])
            after, names, texts = after[-1:], names[-1:], texts[-1:]

    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return followed(docs, id_col, text_col).mapInArrow(run, schema)
