"""Find passages of a benchmark in documents.

A window is a run of ``window`` words of a benchmark item, or the whole item if it has fewer. A
document leaks an item if it holds one of its windows. A document that holds a window holds
all its shingles (runs of ``shingle`` words), so it is enough to look the window up by its rarest
one:

1. One pass over the texts keeps only the passages made of shingles that the benchmark has.
   The benchmark's shingles are known to that pass as a bitmap of a fixed size, so what is sent to the
   executors doesn't grow with the benchmark; a shingle taken for one of them costs time, not results.
2. The shingles of these passages are counted over all documents, and each window is
   joined to them by its rarest shingle alone.
3. Where the window would have to begin or end outside of the passage, the pair is dropped; all words of the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouse.llm.buffers import LOWER, slices
from grouse.llm.common import stored

#: What separates words: all ASCII characters but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])
#: The bitmap has 2 to the power of this bits: 8 MB.
PLACE_BITS = 26

_FACTOR = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Words:
    """Words of some texts, given as lower-case bytes and each text's edges in them."""

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        inside = _WORD[data]
        before, after = np.append(False, inside)[:-1], np.append(inside[1:], False)
        before[edges[:-1][edges[:-1] < len(data)]] = False
        after[edges[1:][edges[1:] > 0] - 1] = False
        self.first, self.end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        self.text = np.searchsorted(edges, self.first, side="right") - 1
        self.count = np.bincount(self.text, minlength=len(edges) - 1)
        # A word's hash is a polynomial in its bytes, read off the running sum over all of them.
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers(_FACTOR, len(data)), out=total[1:])
        self.hash = (total[self.end] - total[self.first]) * _powers(pow(_FACTOR, -1, 2**64), len(data))[self.first]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``length`` words of one text: index of its first word, and its place in the bitmap."""
        n = max(0, len(self.hash) - length + 1)
        runs = np.full(n, length, np.uint64)
        for k in range(length):
            runs = _mixed(runs + self.hash[k : k + n])
        within = np.flatnonzero(self.text[:n] == self.text[length - 1 :]) if n else np.zeros(0, np.int64)
        return within, (runs[within] >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _known_places(texts: DataFrame, shingle: int) -> np.ndarray:
    """Bitmap of the places of all shingles of ``texts``; those with fewer words are a shingle as they are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, edges in slices(batch.column(0)):
                words = Words(LOWER[data], edges)
                for length in range(1, shingle + 1):
                    first, place = words.shingles(length)
                    size = words.count[words.text[first]]
                    yield pa.RecordBatch.from_arrays([pa.array(place[(size == length) | (length == shingle)] + 1)], names=["place"])

    found = texts.mapInArrow(places, "place bigint").groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bitmap = np.zeros(2**PLACE_BITS // 8, np.uint8)
    for row in found.collect():
        bits = np.frombuffer(row.bits, np.uint8)
        bitmap[(row.part - 1) * len(bits) :][: len(bits)] = bits
    return bitmap


def _passages(data: np.ndarray, words: Words, bitmap: np.ndarray, lengths: list[int], least: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Longest runs of words covered by shingles of the bitmap: text, index of the first word in it, and the run.

    Runs of fewer than ``least`` words hold no window and are left out.
    """
    change = np.zeros(len(words.hash) + 1, np.int64)
    for length in lengths:
        first, place = words.shingles(length)
        first = first[(bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
        change += np.bincount(first, minlength=len(change)) - np.bincount(first + length, minlength=len(change))
    covered = np.cumsum(change)[:-1] > 0
    new_text = np.diff(words.text, prepend=-1) > 0
    begins = np.flatnonzero(covered & (new_text | ~np.append(False, covered)[:-1]))
    ends = np.flatnonzero(covered & (np.append(new_text[1:], True) | ~np.append(covered[1:], False)))
    long = ends - begins + 1 >= least
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return begins, begins, pa.array([], pa.string())
    # The runs and what lies between them follow each other in the buffer; every other one is a run.
    cuts = np.stack([words.first[begins], words.end[ends]], axis=1).ravel()
    parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
    before = np.cumsum(words.count) - words.count
    text = words.text[begins]
    return text, begins - before[text], parts.take(pa.array(np.arange(0, len(cuts), 2))).cast(pa.string())


def _lower_words(text: Column) -> Column:
    upper = "".join(map(chr, range(65, 91)))
    return F.filter(F.split(F.translate(text, upper, upper.lower()), BETWEEN_WORDS), lambda w: w != "")


def _runs_of(words: Column, length: Column | int) -> Column:
    """All runs of ``length`` neighbouring words of an array that has as many."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.slice(words, i, length))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where documents hold windows of benchmark items.

    Returns ``(documents, hits, members)``: ``documents (row, doc_id, n_words)`` has a row with a number of its own
    for each of ``docs``, also if ids are null or repeat; ``hits (row, start, length, window)`` has one for each place where a window occurs, ``start``
    counting words from 0; ``members (window, item_id)`` tells the items of each window.
    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z. Null, empty and wordless texts and items hold no
    windows. Items with the same id are one item.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item_id"), _lower_words(F.col(item_text_col)).alias("words")).where("size(words) > 0")
    sizes = items.groupBy(F.least(F.size("words"), F.lit(window)).alias("n")).count().collect()
    lengths, least = sorted({min(r.n, shingle) for r in sizes}), min((r.n for r in sizes), default=window)
    bitmap = spark.sparkContext.broadcast(_known_places(benchmark.select(F.col(item_text_col)), shingle))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, edges in slices(batch.column(1)):
                data = LOWER[data]
                words = Words(data, edges)
                text, start, run = _passages(data, words, bitmap.value, lengths, least)
                runs = pa.StructArray.from_arrays([pa.array(start, pa.int64()), run], ["start", "run"])
                bounds = pa.array(np.searchsorted(text, np.arange(len(edges))), pa.int32())
                ids = batch.column(0).slice(at, len(edges) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.count), pa.ListArray.from_arrays(bounds, runs)], names=["doc_id", "n_words", "passages"])

    schema = f"doc_id {dict(docs.dtypes)[id_col]}, n_words bigint, passages array<struct<start:bigint,run:string>>"
    scanned = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(scan, schema)
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned")

    whole = F.size("words") < window
    item_windows = items.select("item_id", F.explode(F.when(whole, F.array("words")).otherwise(_runs_of(F.col("words"), F.least(F.size("words"), F.lit(window))))).alias("words")).distinct()
    windows = stored(item_windows.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
    members = item_windows.join(windows, "words").select("window", "item_id")

    passages = scanned.select("row", F.explode("passages").alias("p")).select("row", "p.start", F.split("p.run", BETWEEN_WORDS).alias("words"))
    shingles = _shingles(passages, lengths, window)
    counted = shingles.groupBy("key").agg(F.count("*").alias("found"))
    length = F.least(F.size("words"), F.lit(shingle))
    prefix = (
        windows.select("window", "words", F.posexplode(F.transform(_runs_of(F.col("words"), length), lambda run: F.xxhash64(run))).alias("offset", "key"))
        .join(counted, "key")
        .groupBy("window", "words")
        .agg(F.min(F.struct("found", "key", "offset")).alias("rarest"))
        .select("window", F.col("words").alias("wanted"), "rarest.key", "rarest.offset")
    )
    n, first = F.size("wanted"), F.col("at") - F.col("offset")
    fits = (first >= 0) & (first + n <= F.col("size"))
    same = F.slice("around", F.col("before") - F.col("offset") + 1, n) == F.col("wanted")
    hits = shingles.join(prefix, "key").where(fits).where(same).select("row", (F.col("start") + first).alias("start"), n.alias("length"), "window")
    return scanned.select("row", "doc_id", "n_words"), hits, members


def _shingles(passages: DataFrame, lengths: list[int], window: int) -> DataFrame:
    """Shingles of all passages: hash, place, and the words around that a window with this shingle may have."""
    words = F.col("words")

    def shingle(length: int):
        def at(i: Column) -> Column:
            before = F.least(i, F.lit(window - 1))
            around = F.slice(words, i - before + 1, before + window)
            return F.struct(F.xxhash64(F.slice(words, i + 1, length)).alias("key"), i.alias("at"), before.alias("before"), around.alias("around"))

        return F.transform(F.sequence(F.lit(0), F.size(words) - length), at)

    each = [F.when(F.size(words) >= length, shingle(length)).otherwise(F.array()) for length in lengths]
    found = F.concat(*each) if each else F.array(shingle(1)[0])
    return passages.select("row", "start", F.size(words).alias("size"), F.explode(found).alias("s")).select("row", "start", "size", "s.*")


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """How much of each document is in the benchmark: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, ``n_items`` the items with one;
    ``items_sha256`` is the digest of their ids, sorted as text and joined by commas. Items without an id
    count for ``n_hit`` alone. Options are those of :func:`find_leaks`; every row of ``docs`` gives one row.
    """
    documents, hits, members = find_leaks(docs, benchmark, **options)
    hits = stored(hits, "hits")
    end = F.col("start") + F.col("length")
    earlier = F.coalesce(F.max(end).over(Window.partitionBy("row").orderBy("start", "length", "window").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    covered = hits.select("row", F.greatest(end - F.greatest("start", earlier), F.lit(0)).alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    items = hits.select("row", "window").distinct().join(members, "window").where("item_id is not null").select("row", F.col("item_id").cast("string").alias("item")).distinct()
    items = items.groupBy("row").agg(F.count("*").alias("n_items"), F.array_join(F.array_sort(F.collect_list("item")), ",").alias("items"))
    # Merged, not broadcast: a broadcast passes through the driver, and these grow with the documents.
    found = covered.join(items.hint("merge"), "row", "left")
    return documents.join(found.hint("merge"), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
