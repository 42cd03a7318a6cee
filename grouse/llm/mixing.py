"""Score texts by online logistic context mixing.

Words are coded byte by byte and bit by bit, most significant bit first. Each of several
contexts in the word (none, the last bytes, all bytes so far) gives a chance for the next
bit, from counts in a hashed table. The chances are mixed in the logistic domain with
weights that a gate selects and that learn online, by the error of each coded bit, and a
last table corrects what the mixer predicts by what has then happened (Mahoney, Adaptive
Weighing of Context Models for Lossless Data Compression, 2005). While it learns, a word
is predicted from the counts of all other words, as if it came last.

The mixed bits say how likely a spelling is. How often a word itself occurred refines
that: an absolute discount ``d`` is taken from every known word's count and given to all
spellings, so ``P(w) = (max(c - d, 0) + d V P_bits(w)) / N``, which sums to one over all
words. The counts are those of the whole corpus and stay in Spark tables, joined to the
words by shuffles; only the bit tables, whose size has a bound, are broadcast.

These contexts begin with the word, so every distinct word is spelled once, however often it occurs.

Which word comes next also depends on the words before it. Words are dealt to classes by
the language they were learnt in and a hash; those seen at most once have classes of their own, as new
words will. For every word of the running text the bits of its class are mixed in the same way
from three hashed contexts: the languages of the last three words, the word before, and the two words before.
Then ``P(w | before) = P(class | before) P(w) / P(class)``, where the last two come from the
word chances above. A text counts as the mixture of this and of its words in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouse.llm.buffers import IS_BLANK, LOWER, slices
from grouse.llm.common import stored

#: Bytes that the contexts look back in the word; the last one sees all of it.
ORDERS = (1, 2, 4, 255)
GATES, STEPS = 16, 33
#: Each table has ``2 ** TABLE_BITS`` places for each of the two values of a bit.
TABLE_BITS = 20
#: Tasks fill tables of their own, which are then added: one for so many words, and a few at least.
LEARNER_WORDS, LEARNERS = 500_000, 4
#: Text split into words at a time, and text that shares one list of words.
SPLIT_BYTES, BLOCK_BYTES = 8_000_000, 32_000_000
#: Bits of a word's language and of its whole class, and places of the tables for the words before, as for ``TABLE_BITS``.
LANGUAGE_BITS, CLASS_BITS, ORDER_CONTEXTS, ORDER_TABLE_BITS = 6, 11, 3, 21
#: Blocks of text for each task that learns the order of words, and running words coded at a time.
LEARNER_BLOCKS, RUN_WORDS = 4, 1 << 16
#: Share of the mixture that counts a text's words in any order.
ANY_ORDER = 0.1
#: Byte that ends a word, and the token that ends a text.
WORD_END, TEXT_END = 32, b"\n"
LN10 = float(np.log(10))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Bits:
    """The bits of some words: which word, the place in each context's table, the gate and the bit.

    Bits of running words have one bit for each of adjacent words, and the gate follows from the tables.
    """

    word: np.ndarray
    places: np.ndarray
    gate: np.ndarray | None
    bit: np.ndarray


def coded(words: pa.Array) -> Iterator[Bits]:
    """All bits of ``words``, eight runs for the eight bits of all their bytes."""
    words = words.cast(pa.large_binary())
    edges = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    size = np.diff(edges) + 1
    ends = np.cumsum(size)
    word = np.repeat(np.arange(len(size)), size)
    data = np.full(len(word), WORD_END, np.uint32)
    inner = np.ones(len(word), bool)
    inner[ends - 1] = False
    data[inner] = np.frombuffer(words.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    at = np.arange(len(word)) - (ends - size)[word]
    hashes = []
    for order in ORDERS[:-1]:
        seen = np.full(len(word), order + 1, np.uint32)
        for back in range(1, order + 1):
            before = np.where(at >= back, np.roll(data, back), WORD_END).astype(np.uint32)
            seen = (seen + before) * np.uint32(0x2F0B4C47)
        hashes.append(seen)
    # A polynomial in the bytes so far, read off the running sum of all words.
    step = np.cumprod(np.full(256, 0x9E3779B1, np.uint32), dtype=np.uint32)
    total = np.concatenate([[0], np.cumsum((data + 1) * step[at % 256], dtype=np.uint32)]).astype(np.uint32)
    hashes.append((total[:-1] - total[(ends - size)[word]]) * np.uint32(0x85EBCA6B) + np.uint32(77))
    hashes = np.stack(hashes)
    for k in range(8):
        node = (np.uint32(1 << k) | (data >> np.uint32(8 - k))).astype(np.uint32)
        mixed = (hashes ^ (node * np.uint32(0x9E3779B1))) * np.uint32(0xC2B2AE35)
        places = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - TABLE_BITS)
        gate = np.minimum(at, 7) * 2 + (k > 2)
        yield Bits(word, places, gate, ((data >> np.uint32(7 - k)) & np.uint32(1)).astype(np.intp))


def word_codes(words: pa.Array) -> np.ndarray:
    """A hash of 32 bits for each word."""
    words = words.cast(pa.large_binary())
    edges = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    at = np.arange(len(data)) - np.repeat(edges[:-1], np.diff(edges))
    step = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * step[at % 256], dtype=np.uint64)])
    found = (total[edges[1:]] - total[edges[:-1]]) * np.uint64(0xBF58476D1CE4E5B9)
    return ((found ^ (found >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)).astype(np.uint32)


def in_order(codes: np.ndarray, ends: np.ndarray) -> Iterator[Bits]:
    """All bits of the classes of running words, a run for each bit of some words.

    ``codes`` are the texts' words and ends one after the other, ``ends`` where each text stops.
    No context reaches into the text before.
    """
    if not len(codes):
        return
    stop, reach = codes[-1], np.full(len(codes), 3, np.uint8)
    for k in (2, 1, 0):
        reach[np.minimum(np.concatenate([[0], ends[:-1]]) + k, ends - 1)] = k
    padded = np.concatenate([np.full(3, stop), codes])
    for at in range(0, len(codes), RUN_WORDS):
        word = np.arange(at, min(at + RUN_WORDS, len(codes)))
        one, two, three = (np.where(reach[word] > k, padded[word + 2 - k], stop) for k in range(3))
        spoken = np.zeros_like(one)
        for before in (one, two, three):
            spoken = (spoken << np.uint32(LANGUAGE_BITS)) + (before >> np.uint32(32 - LANGUAGE_BITS))
        seen = np.stack([(spoken + np.uint32(1)) * np.uint32(0x9E3779B1), one * np.uint32(0x85EBCA6B) + np.uint32(1), (two * np.uint32(0x2F0B4C47) ^ one) * np.uint32(0x165667B1) + np.uint32(2)])
        group = codes[at : at + RUN_WORDS] >> np.uint32(32 - CLASS_BITS)
        for k in range(CLASS_BITS):
            node = np.uint32(1 << k) | (group >> np.uint32(CLASS_BITS - k))
            mixed = (seen ^ (node * np.uint32(0x9E3779B1))) * np.uint32(0xC2B2AE35)
            places = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - ORDER_TABLE_BITS)
            yield Bits(word, places, None, ((group >> np.uint32(CLASS_BITS - 1 - k)) & np.uint32(1)).astype(np.intp))


def order_gate(inputs: list[np.ndarray]) -> np.ndarray:
    """Gate by how much one and two words before say about a bit: nothing, something or a lot."""
    one, two = ((np.abs(x) > 0.01).astype(np.intp) + (np.abs(x) > 2) for x in inputs[1:])
    return one * 3 + two


def count(words: pa.Array, tables: np.ndarray) -> None:
    """Add to ``tables`` how often each bit followed each context; every word counts once."""
    count_bits(coded(words), tables)


def count_bits(runs: Iterator[Bits], tables: np.ndarray) -> None:
    for bits in runs:
        for table, places in zip(tables, bits.places):
            np.add.at(table, places.astype(np.intp) * 2 + bits.bit, np.uint32(1))


def expected(tables: np.ndarray, own: bool) -> np.ndarray:
    """Chance of a one after each context, in the logistic domain, for each place of the tables.

    ``own`` gives two numbers for a place: what the counts say without one zero, and without one one.
    """
    zeros, ones = tables.reshape(len(tables), -1, 2).astype(np.float32).transpose(2, 0, 1)
    if not own:
        return np.log((ones + 0.4) / (zeros + 0.4))
    pair = [np.log((ones + 0.4) / (np.maximum(zeros, 1) - 0.6)), np.log((np.maximum(ones, 1) - 0.6) / (zeros + 0.4))]
    return np.stack(pair, axis=2).reshape(len(tables), -1)


@dataclass
class Mixer:
    """Weights of the contexts for each gate, and what happened after each mixed prediction."""

    weights: np.ndarray = field(default_factory=lambda: np.full((len(ORDERS), GATES), 0.3, np.float32))
    outcomes: np.ndarray = field(default_factory=lambda: np.zeros((GATES, STEPS, 2)))

    def _mixed(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(x * w.take(gate) for x, w in zip(inputs, self.weights)), -12, 12)

    def learn(self, without: np.ndarray, words: pa.Array, rate: float = 0.02, step: int = 8192) -> None:
        """Predict every bit from ``expected(tables, own=True)`` and move the weights by the errors."""
        self.learn_bits(without, coded(words), rate, step)

    def learn_bits(self, without: np.ndarray, runs: Iterator[Bits], rate: float, step: int) -> None:
        for bits in runs:
            inputs = [table.take(places.astype(np.intp) * 2 + bits.bit) for table, places in zip(without, bits.places)]
            gates = order_gate(inputs) if bits.gate is None else bits.gate
            for first in range(0, len(bits.bit), step):
                part = slice(first, first + step)
                gate, rows = gates[part], [x[part] for x in inputs]
                mix = self._mixed(rows, gate)
                error = bits.bit[part].astype(np.float32) - _squash(mix)
                seen = np.maximum(np.bincount(gate, minlength=GATES), 1)
                for weight, row in zip(self.weights, rows):
                    weight += rate * np.bincount(gate, error * row, GATES) / seen
                cell = (gate * STEPS + np.rint((mix + 12) * (STEPS - 1) / 24).astype(np.intp)) * 2 + bits.bit[part]
                self.outcomes += np.bincount(cell, minlength=self.outcomes.size).reshape(self.outcomes.shape)

    def bits(self, chances: np.ndarray, words: pa.Array) -> np.ndarray:
        """Bits that each word takes, its end included, by ``expected(tables, own=False)``."""
        return self.cost(chances, coded(words), len(words))

    def cost(self, chances: np.ndarray, runs: Iterator[Bits], n: int) -> np.ndarray:
        """Bits that each of ``n`` words takes."""
        centre = _squash(np.linspace(-12, 12, STEPS))[None, :]
        refined = ((self.outcomes[:, :, 1] + 20 * centre) / (self.outcomes.sum(axis=2) + 20)).reshape(-1).astype(np.float32)
        total = np.zeros(n)
        for bits in runs:
            inputs = [table.take(places.astype(np.intp)) for table, places in zip(chances, bits.places)]
            gate = order_gate(inputs) if bits.gate is None else bits.gate
            mix = self._mixed(inputs, gate)
            spot = (mix + 12) * ((STEPS - 1) / 24)
            low = np.minimum(spot.astype(np.intp), STEPS - 2)
            share, cell = spot - low.astype(np.float32), gate * STEPS + low
            chance = ((1 - share) * refined.take(cell) + share * refined.take(cell + 1) + _squash(mix)) / 2
            taken = np.log2(np.where(bits.bit == 1, chance, 1 - chance))
            if bits.gate is None:
                total[bits.word[0] : bits.word[-1] + 1] -= taken
            else:
                total -= np.bincount(bits.word, taken, len(total))
        return total


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next ones, compressed: small numbers take little room."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def unpacked(data: pa.BinaryScalar, n: int) -> np.ndarray:
    """The ``n`` numbers that ``packed`` wrote."""
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _words(data: np.ndarray, edges: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of texts that lie in ``data`` between ``edges``, and how many each text has."""
    data = LOWER[data]
    solid = np.concatenate([[False], ~IS_BLANK[data], [False]])
    inside = np.zeros(len(data) + 1, bool)
    inside[edges] = True
    turn = (solid[1:] != solid[:-1]) | inside
    begins = np.flatnonzero(solid[1:] & turn).astype(np.int32)
    stops = np.flatnonzero(solid[:-1] & turn).astype(np.int32)
    offsets = np.append(np.stack([begins, stops], axis=1).reshape(-1), len(data)).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    found = runs.take(pa.array(np.arange(0, len(runs), 2, dtype=np.int32))).dictionary_encode()
    return found, np.diff(np.searchsorted(begins, edges))


def blocks(docs: DataFrame, id_col: str, text_col: str, held_col: str, lang_col: str) -> DataFrame:
    """Texts as numbered words, some megabytes of text to a row.

    ``words`` are the row's distinct words, lower-cased in A-Z, with the text's end first;
    ``trained`` is how often each occurs in texts that are not held out, and
    ``spoken`` a number for the language of one of them, 0 for none; ``tokens`` are the
    texts' words as ``packed`` places in ``words``, ``ends`` where each text ends there.
    """

    def block(number: int, parts: list[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        names, held, langs = (pa.concat_arrays([rows.column(k) for rows, *_ in parts]) for k in (0, 2, 3))
        size, lengths = (np.concatenate([part[k] for part in parts]) for k in (2, 3))
        ends = np.cumsum(size + 1)
        own = pa.chunked_array([found for _, found, *_ in parts]).unify_dictionaries()
        tokens, inner = np.zeros(ends[-1], np.uint32), np.ones(ends[-1], bool)
        inner[ends - 1] = False
        tokens[inner] = np.concatenate([x.indices.to_numpy() for x in own.chunks]) + 1
        words = pa.concat_arrays([pa.array([TEXT_END], pa.binary()), own.chunk(0).dictionary])
        kept = ~held.to_numpy(zero_copy_only=False)
        learnt = tokens[np.repeat(kept, size + 1)]
        spoken = np.zeros(len(words), np.int32)
        spoken[learnt] = np.repeat(langs.to_numpy()[kept], size[kept] + 1)
        lists = {"doc_ids": names, "held_out": held, "ends": ends, "sizes": lengths, "words": words, "trained": np.bincount(learnt, minlength=len(words)), "spoken": spoken}
        columns = {k: pa.ListArray.from_arrays([0, len(x)], x if isinstance(x, pa.Array) else pa.array(x)) for k, x in lists.items()}
        return pa.RecordBatch.from_pydict({"block": pa.array([number]), "tokens": pa.array([packed(tokens)], pa.binary())} | columns).select(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at, data, edges in slices(batch.column(1), SPLIT_BYTES):
                parts.append((batch.slice(at, len(edges) - 1), *_words(data, edges), np.diff(edges)))
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield block(number, parts)
                    number, parts, held = number + 1, [], 0
        if parts:
            yield block(number, parts)

    fields = ["block", "doc_ids", "held_out", "ends", "sizes", "tokens", "words", "trained", "spoken"]
    kind = dict(docs.dtypes)[id_col]
    # Languages are dealt to a fixed number of places by a hash, however many there are.
    spoken_in = F.coalesce(F.crc32(F.col(lang_col).cast("string").cast("binary")) % ((1 << LANGUAGE_BITS) - 1) + 1, F.lit(0))
    schema = f"block bigint, doc_ids array<{kind}>, held_out array<boolean>, ends array<bigint>, sizes array<bigint>, tokens binary, words array<binary>, trained array<bigint>, spoken array<int>"
    return docs.select(id_col, text_col, held_col, spoken_in.cast("int")).mapInArrow(run, schema)


def _learn_bits(known: DataFrame, size: int) -> tuple[np.ndarray, Mixer]:
    """Tables and mixer from all ``size`` words of ``known(word)``."""
    known = known.select("word").coalesce(max(LEARNERS, size // LEARNER_WORDS)).sortWithinPartitions("word")
    return _learn(known, len(ORDERS), TABLE_BITS, lambda batch: coded(batch.column(0)), rate=0.02, step=8192)


def _learn_order(texts: DataFrame) -> tuple[np.ndarray, Mixer]:
    """Tables and mixer from the running words of all texts that are not held out."""

    def runs(batch: pa.RecordBatch) -> Iterator[Bits]:
        for tokens, ends, held, codes in zip(*batch.columns):
            size, kept = np.diff(ends.values.to_numpy(), prepend=0), ~held.values.to_numpy(zero_copy_only=False)
            running = np.frombuffer(codes.as_buffer(), "<u4")[unpacked(tokens, size.sum())[np.repeat(kept, size)]]
            yield from in_order(running, np.cumsum(size[kept]))

    rows = texts.select("tokens", "ends", "held_out", "codes").coalesce(max(LEARNERS, texts.count() // LEARNER_BLOCKS))
    return _learn(rows, ORDER_CONTEXTS, ORDER_TABLE_BITS, runs, rate=0.2, step=4096)


def _learn(known: DataFrame, contexts: int, table_bits: int, runs: Callable[[pa.RecordBatch], Iterator[Bits]], rate: float, step: int) -> tuple[np.ndarray, Mixer]:
    """Tables and mixer from the bits of all rows. What reaches the driver has the tables' fixed size."""
    spark = known.sparkSession

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((contexts, 2 << table_bits), np.uint32)
        for batch in batches:
            count_bits(runs(batch), tables)
        pieces = tables.reshape(-1, 1 << 16)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pieces))), pa.array([pa.compress(p.tobytes(), "zstd", asbytes=True) for p in pieces], pa.binary())], names=["piece", "counts"])

    def add(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.uint32)
        for part in parts:
            for one in part.column(1):
                total += np.frombuffer(pa.decompress(one.as_py(), total.nbytes, "zstd"), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([pa.compress(total.tobytes(), "zstd", asbytes=True)], pa.binary())], names=["piece", "counts"])

    schema = "piece bigint, counts binary"
    pieces = known.mapInArrow(fill, schema).groupBy("piece").applyInArrow(add, schema).collect()
    tables = np.zeros((contexts, 2 << table_bits), np.uint32)
    for r in pieces:
        tables.reshape(-1, 1 << 16)[r["piece"]] = np.frombuffer(pa.decompress(bytes(r["counts"]), 4 << 16, "zstd"), np.uint32)
    shared = spark.sparkContext.broadcast(tables)

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n = Mixer(np.full((contexts, GATES), 0.3, np.float32)), 0
        without = np.concatenate([expected(shared.value[k : k + 1], own=True) for k in range(contexts)])
        for batch in batches:
            mixer.learn_bits(without, runs(batch), rate, step)
            n += len(batch)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([mixer.weights.tobytes()]), pa.array([mixer.outcomes.tobytes()])], names=["n", "weights", "outcomes"])

    mixer = Mixer(np.full((contexts, GATES), 0.3, np.float32))
    learnt = known.mapInArrow(mix, "n bigint, weights binary, outcomes binary").collect()
    if learnt:
        sizes = np.array([r["n"] for r in learnt], float)
        weights = np.stack([np.frombuffer(r["weights"], np.float32).reshape(contexts, -1) for r in learnt])
        mixer.weights = np.average(weights, axis=0, weights=sizes).astype(np.float32)
        mixer.outcomes = sum(np.frombuffer(r["outcomes"]).reshape(GATES, STEPS, 2) for r in learnt)
    shared.unpersist()
    return tables, mixer


def _discount(ones: int, twos: int) -> float:
    """Absolute discount by how many words were seen once and twice."""
    return min(0.95, max(0.1, ones / (ones + 2 * twos))) if ones else 0.1


def word_chances(c: np.ndarray, bits: np.ndarray, n: int, distinct: int, discount: float) -> np.ndarray:
    """Log10 chance of words that occur ``c`` times among ``n`` tokens, and take ``bits`` to spell.

    ``distinct`` words have a count. Without tokens the spelling alone counts.
    """
    spelling = -bits / np.log2(10)
    if not n:
        return spelling
    counted = np.where(c > 0, np.log(np.maximum(c - discount, 1e-300) / n), -np.inf)
    return np.logaddexp(counted, (np.log10(discount * distinct / n) + spelling) * LN10) / LN10


def score(docs: DataFrame, held_col: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Score every text by a model of those for which ``held_col`` is false.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and the text's end), ``n_known`` (those that
    occur in texts learnt from), ``train_tokens`` (all tokens learnt from), ``base_score`` (log10
    probability by smoothed word counts), ``score`` (by the model) and ``bits_per_byte``. A null text
    counts as empty: its end alone. Repeated rows each count and are each scored. ``lang_col`` may be null;
    that of a held-out text is never read, nor is a text's own language an input of its score. If all texts are held
    out, the spelling alone decides. An empty table gives an empty one; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = stored(blocks(docs, id_col, text_col, held_col, lang_col), "text-blocks")
    seen = texts.select(F.explode(F.arrays_zip("words", "trained", "spoken")).alias("x"))
    # A word's language is that of the texts in which it is most frequent.
    vote = F.col("x.trained") * (1 << LANGUAGE_BITS) + F.col("x.spoken")
    counts = stored(seen.groupBy(F.col("x.words").alias("word")).agg(F.sum("x.trained").alias("c"), F.max(vote).alias("vote")), "word-counts")
    total, kinds, ones, twos = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    discount = _discount(ones, twos)
    tables, mixer = _learn_bits(counts.where("c > 0"), kinds)
    model = spark.sparkContext.broadcast((expected(tables, own=False), mixer))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, c = batch.column(0), batch.column(1).to_numpy()
            chance = word_chances(c, model.value[1].bits(model.value[0], words), total, kinds, discount)
            spoken = np.where(c > 1, batch.column(2).to_numpy() % (1 << LANGUAGE_BITS), 0).astype(np.uint32)
            codes = (spoken << np.uint32(32 - LANGUAGE_BITS)) | (word_codes(words) >> np.uint32(LANGUAGE_BITS))
            yield pa.RecordBatch.from_arrays([words, batch.column(1), pa.array(chance.astype(np.float32)), pa.array(codes.view(np.int32))], names=["word", "c", "chance", "code"])

    scored = stored(counts.mapInArrow(spelled, "word binary, c bigint, chance float, code int"), "spelled-words")
    # The chance of a class is that of its known words; what all other words have goes to the classes of rare ones.
    of_class = np.zeros(1 << CLASS_BITS)
    for r in scored.where("c > 0").groupBy(F.shiftrightunsigned("code", 32 - CLASS_BITS)).agg(F.sum(F.pow(F.lit(10.0), "chance"))).collect():
        of_class[r[0]] = r[1]
    rare = 1 << (CLASS_BITS - LANGUAGE_BITS)
    of_class[:rare] += max(1 - of_class.sum(), 1e-9) / rare
    of_class = np.log10(np.maximum(of_class, 1e-300))

    def gathered(_: tuple[pa.Scalar, ...], words: pa.Table, rows: pa.Table) -> pa.Table:
        order_of = np.argsort(words["place"].to_numpy())
        c, chance, codes = (words[k].to_numpy()[order_of] for k in ("c", "chance", "code"))
        codes = codes.view(np.uint32)
        within = np.minimum(chance - of_class[codes >> np.uint32(32 - CLASS_BITS)], 0)
        base = np.log10((c + 0.5) / (total + 0.5 * (kinds + 1)))
        row = rows.slice(0, 1)
        ends = row["ends"].chunk(0).flatten().to_numpy()
        tokens, starts = unpacked(row["tokens"][0], ends[-1]), np.concatenate([[0], ends[:-1]])
        sums = {"known": (c > 0).astype(np.int64), "base": base, "any_order": chance.astype(float), "within": within}
        of = {k: pa.array([np.add.reduceat(x[tokens], starts)]) for k, x in sums.items()}
        return pa.table({k: row[k] for k in kept} | {"codes": pa.array([codes.tobytes()], pa.binary())} | of)

    kept = ["doc_ids", "held_out", "ends", "sizes", "tokens"]
    kind = dict(docs.dtypes)[id_col]
    places = texts.select("block", F.posexplode("words").alias("place", "word"))
    found = places.join(scored, "word").select("block", "place", "c", "chance", "code").groupBy("block")
    schema = f"doc_ids array<{kind}>, held_out array<boolean>, ends array<bigint>, sizes array<bigint>, tokens binary, codes binary, known array<bigint>, base array<double>, any_order array<double>, within array<double>"
    running = stored(found.cogroup(texts.select(F.col("block").alias("of_block"), *kept).groupBy("of_block")).applyInArrow(gathered, schema), "running-words")
    tables, mixer = _learn_order(running)
    order = spark.sparkContext.broadcast((expected(tables, own=False), mixer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {k: batch.column(k)[at] for k in batch.schema.names}
                ends, sizes, known, base, model_score, within = (row[k].values.to_numpy() for k in ("ends", "sizes", "known", "base", "any_order", "within"))
                if total:
                    codes = np.frombuffer(row["codes"].as_buffer(), "<u4")[unpacked(row["tokens"], ends[-1])]
                    taken = order.value[1].cost(order.value[0], in_order(codes, ends), len(codes))
                    in_turn = within - np.add.reduceat(taken, np.concatenate([[0], ends[:-1]])) * np.log10(2)
                    model_score = np.logaddexp((model_score + np.log10(ANY_ORDER)) * LN10, (in_turn + np.log10(1 - ANY_ORDER)) * LN10) / LN10
                per_byte = -model_score * LN10 / np.log(2) / (sizes + 1)
                columns = [row["doc_ids"].values, row["held_out"].values, np.diff(ends, prepend=0), known, np.full(len(ends), total, np.int64), base, model_score, per_byte]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=fields)

    fields = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return running.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double")
