"""Align the tokens that two tokenizers make of the same texts.

Tokens of both cover the same bytes. Two tokens are linked if their bytes overlap, and linked
tokens form groups: the shortest stretches of text that both tokenizers cut out whole. Groups
are found by pointer jumping: every token points to the token that reaches farthest to the
right among itself and those it overlaps, and replacing each pointer by its
target's pointer, again and again, doubles the way it covers. It ends at the last token of the group, which names it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grouse.llm.common import stored
from grouse.llm.pieces import PieceEncoder, byte_characters, runs, tokenizer_encoder

#: Id pairs looked up at a time; more are looked up in turn.
PAIRS_AT_ONCE = 4_000_000
#: Links that a task counts or looks up at a time.
LINKS_AT_ONCE = 500_000
#: Distinct id pairs a task adds up before it hands them on.
PAIRS_HELD = 500_000
_SPACE_MARK = "▁"


def byte_level_tokens(definition: str) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, given as its JSON text."""
    tokenizer = Tokenizer.from_str(definition)
    byte_of = {c: b for b, c in byte_characters().items()}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens]


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes of each id of a ``sentencepiece`` model."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]


def piece_encoder(model: SentencePieceProcessor) -> PieceEncoder:
    """Encoder for texts with a space before them, by a ``sentencepiece`` model that puts one there itself.

    A text is cut between two bytes that follow each other in no entry of the vocabulary, as no token can reach over them.
    """
    joined = np.zeros((256, 256), bool)
    for token in piece_tokens(model):
        joined[list(token[:-1]), list(token[1:])] = True
    joined[:, 128:192] = True  # bytes inside a character

    def starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        cut = np.ones(len(data), bool)
        cut[1:] = ~joined[data[:-1], data[1:]]
        cut[texts[texts < len(data)]] = True
        return np.flatnonzero(cut)

    def encode(pieces: list[str]) -> list[list[int]]:
        # Behind a line feed, which joins nothing, the model's own space stays apart; both are dropped.
        return [ids[2:] for ids in model.encode(["\n" + p for p in pieces], num_threads=1)]

    return PieceEncoder(encode, starts)


def _before(ends: np.ndarray, size: int) -> np.ndarray:
    """For each position below ``size``, how many of ``ends`` lie before it."""
    marks = np.zeros(size + 1, np.int32)
    marks[ends + 1] = 1
    return np.cumsum(marks, dtype=np.int32)[:size]


def token_groups(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each token of two cuts of the same bytes, numbered from 0, given the tokens' ends."""
    n, size = len(first_ends), int(first_ends[-1]) + 1 if len(first_ends) else 0
    over, under = _before(second_ends, size)[first_ends], _before(first_ends, size)[second_ends]
    # Of two tokens that end together, the second tokenizer's is the last one.
    itself = n + np.arange(len(second_ends))
    onwards = np.concatenate([n + over, np.where(first_ends[under] > second_ends, under, itself)]) if n else itself
    while not np.array_equal(farther := onwards[onwards], onwards):
        onwards = farther
    number = np.cumsum(onwards[n:] == itself) - 1
    group = number[onwards - n]
    return group[:n], group[n:]


def overlaps(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as indexes into both cuts, in text order."""
    size = int(first_ends[-1]) + 1 if len(first_ends) else 0
    cut = np.zeros(size, bool)
    cut[first_ends] = cut[second_ends] = True
    return _before(first_ends, size)[cut], _before(second_ends, size)[cut]


class _Tokens:
    """Bytes of a vocabulary's ids."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens])
        self._first = np.cumsum(self.size) - self.size
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self._bytes[runs(self._first[ids], self.size[ids])]


class _Digits:
    """Writes ids as decimal text with a separator after each, as an array of bytes."""

    def __init__(self, ids: int):
        self.width = len(str(ids))
        text = b"".join(str(i).encode().rjust(self.width, b"\0") + b"," for i in range(ids))
        self.length = np.array([len(str(i)) + 1 for i in range(ids)], np.int32)
        self.table = np.frombuffer(text, np.uint8).reshape(ids, self.width + 1)

    def groups(self, first: np.ndarray, second: np.ndarray, first_group: np.ndarray, second_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text ``a,a|b;`` of all groups, and how much of it there is up to and with each group."""
        count = int(second_group[-1]) + 1 if len(second_group) else 0
        of_first, of_second = np.bincount(first_group, minlength=count), np.bincount(second_group, minlength=count)
        first_end, second_end = np.cumsum(of_first), np.cumsum(of_second)
        ids = np.empty(len(first) + len(second), np.int64)
        ids[np.arange(len(first)) + (second_end - of_second)[first_group]] = first
        ids[np.arange(len(second)) + first_end[second_group]] = second
        rows = self.table[ids]
        last = first_end + second_end
        rows[last - of_second - 1, -1], rows[last - 1, -1] = ord("|"), ord(";")
        return rows[rows > 0], np.cumsum(self.length[ids])[last - 1]


def align(docs: DataFrame, byte_level: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens, links and groups of every text with a space put before it.

    ``byte_level`` is the path of a definition of the ``tokenizers`` library, ``piece_model`` that of a
    ``sentencepiece`` model. Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (digest
    of ``a1,a2|b1;a3|b2``, the ids group by group), ``links`` (both ids of each link, in
    as many bytes as the larger vocabulary needs, little-endian). A text that is null or empty, or
    whose tokens of either kind don't join to its bytes, has no tokens.
    """
    with open(byte_level, encoding="utf-8") as file, open(piece_model, "rb") as model_file:
        definition, model = file.read(), model_file.read()
    tokens = [_Tokens(byte_level_tokens(definition)), _Tokens(piece_tokens(SentencePieceProcessor(model_proto=model)))]
    shared = docs.sparkSession.sparkContext.broadcast((definition, model, tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model, tokens = shared.value
        coders = tokenizer_encoder(definition), piece_encoder(SentencePieceProcessor(model_proto=model))
        digits = _Digits(max(len(t.size) for t in tokens))
        for batch in batches:
            texts = batch.column(1)
            for (at, *a), (_, *b) in zip(coders[0].encode(texts), coders[1].encode(texts)):
                part = texts.slice(at, len(a[1]) - 1)
                a, b = _sound(part, (a, b), tokens)
                yield _aligned(batch.column(0).slice(at, len(part)), a, b, tokens, digits)

    kind = dict(docs.dtypes)[id_col]
    schema = f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"
    spaced = F.when(F.length(text_col) > 0, F.concat(F.lit(" "), F.col(text_col)))
    return docs.select(F.col(id_col), spaced).mapInArrow(run, schema)


def _sound(texts: pa.Array, coded: tuple, tokens: list[_Tokens]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and edges of texts by both tokenizers, without those of texts that either doesn't give back."""
    wanted = [(t or "").encode() for t in texts.to_pylist()]
    whole, good = np.frombuffer(b"".join(wanted), np.uint8), np.ones(len(wanted), bool)
    for (ids, edges), vocabulary in zip(coded, tokens):
        given = vocabulary.joined(ids)
        if not np.array_equal(given, whole):
            at = np.append(0, np.cumsum(vocabulary.size[ids]))[edges]
            good &= [given[x:y].tobytes() == w for x, y, w in zip(at, at[1:], wanted)]
    if good.all():
        return list(coded)
    return [(ids[np.repeat(good, np.diff(edges))], np.append(0, np.cumsum(np.diff(edges) * good))) for ids, edges in coded]


def _aligned(names: pa.Array, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], tokens: list[_Tokens], digits: _Digits) -> pa.RecordBatch:
    ends = [np.cumsum(t.size[ids]) for (ids, _), t in zip((a, b), tokens)]
    group_a, group_b = token_groups(*ends)
    link_a, link_b = overlaps(*ends)
    text, written = digits.groups(a[0], b[0], group_a, group_b)
    # Where each text's groups and links begin and end; texts end together for both tokenizers.
    groups = np.append(0, group_b + 1)[b[1]]
    links = np.searchsorted(link_b, b[1])
    chars = np.append(0, written)[groups]
    digest = [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(chars, chars[1:])]
    small = max(len(t.size) for t in tokens) <= 2**16
    pairs = np.stack([a[0][link_a], b[0][link_b]], axis=1).astype("<u2" if small else "<u4")
    coded = pa.array([pairs[x:y].tobytes() for x, y in zip(links, links[1:])], pa.binary())
    return pa.RecordBatch.from_arrays(
        [names, *(pa.array(np.diff(x)) for x in (a[1], b[1], groups, links)), pa.array(digest, pa.string()), coded],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
    )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with about ``LINKS_AT_ONCE`` links, and the id pair of each link as one number."""
    for batch in batches:
        total = np.cumsum(batch.column("n_links").to_numpy())
        cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, LINKS_AT_ONCE), side="right"))
        for at, end in zip([0, *cuts[cuts > 0]], [*cuts[cuts > 0], len(batch)]):
            part = batch.slice(at, end - at)
            data, links = b"".join(part.column("links").to_pylist()), int(np.sum(part.column("n_links").to_numpy()))
            pairs = np.frombuffer(data, f"<u{len(data) // links // 2}" if links else "<u2").reshape(-1, 2).astype(np.int64)
            yield part, pairs[:, 0] << 32 | pairs[:, 1]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``a, b, links``, and ``best``, whether no other ``a`` is linked to ``b`` more often."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

        def rows(keys: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
            columns = [(keys >> 32).astype(np.int32), (keys & 0xFFFFFFFF).astype(np.int32), links]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "links"])

        for _, keys in _parts(batches):
            held.append(np.unique(keys, return_counts=True))
            if sum(len(k) for k, _ in held) > PAIRS_HELD:
                held = [merged()]
                if len(held[0][0]) > PAIRS_HELD // 2:
                    yield rows(*held.pop())
        if held:
            yield rows(*merged())

    counts = aligned.select("n_links", "links").mapInArrow(add_up, "a int, b int, links bigint").groupBy("a", "b").agg(F.sum("links").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def agreement(aligned: DataFrame) -> DataFrame:
    """``aligned``, the stored result of :func:`align`, with how usual its links are.

    ``count_sum`` adds up over a text's links how often each one's ids are linked in all texts; ``n_best`` counts the
    links whose first id is the one that their second id is linked to most often, ties included. The counts are sent to the executors
    ``PAIRS_AT_ONCE`` pairs at a time, in as many turns as there are.
    """
    spark = aligned.sparkSession
    counts = stored(link_counts(aligned), "link-counts")
    turns = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    found = aligned.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for turn in range(turns):
        part = counts.where(F.pmod(F.hash("a", "b"), F.lit(turns)) == turn).toArrow()
        keys = part["a"].to_numpy().astype(np.int64) << 32 | part["b"].to_numpy()
        order = np.argsort(keys)
        known = spark.sparkContext.broadcast((keys[order], part["links"].to_numpy()[order], part["best"].to_numpy(zero_copy_only=False)[order]))
        found = _looked_up(found, known)
        if turns > 1:
            found = stored(found, "agreement")
    return found.drop("links")


def _looked_up(aligned: DataFrame, known) -> DataFrame:
    """Add what the pairs of ``known`` contribute to ``n_best`` and ``count_sum``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, links, best = known.value
        for batch, wanted in _parts(batches):
            at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            hit = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            edges = np.append(0, np.cumsum(batch.column("n_links").to_numpy()))
            for name, values in (("n_best", best), ("count_sum", links)):
                total = np.append(0, np.cumsum(np.where(hit, values[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)))
                more = total[edges[1:]] - total[edges[:-1]]
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(batch.column(name).to_numpy() + more, pa.int64()))
            yield batch

    return aligned.mapInArrow(run, aligned.schema)
