"""Quality of a text, learnt from heuristics instead of labels.

Several plain heuristics vote on every document: good, bad or no opinion. They overlap
and err, and expectation-maximisation finds from their agreements alone how often each
is right (Dawid and Skene, 1979; Ratner et al., Data Programming, 2016). That gives
every combination of votes a probability of being good, which then serves as the label
for a linear scorer on hashed character trigrams and repeated words. The scorer judges
the texts, so it also decides where the heuristics have no opinion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouse.llm.buffers import IS_BLANK, LOWER, slices, sums

BUCKETS = 1 << 12
REPEAT = BUCKETS - 1

#: Heuristics: a text is good by one whose measure is below the first number and bad above the second.
LABELLERS = {
    "symbols for each word": (0.05, 0.2),
    "share of other characters than letters and digits among all but blanks": (0.1, 0.2),
    "share of capitals among letters": (0.2, 0.5),
    "exclamation marks for each word": (0.05, 0.3),
    "share of words equal to the one before": (0.05, 0.2),
    "share of words equal to the second before": (0.15, 0.3),
    "share of digits among all characters": (0.1, 0.3),
    "bytes for each word": (12.0, 20.0),
    "words missing to ten": (0.5, 7.5),
}
_UPPER = np.isin(np.arange(256), range(65, 91))
_LETTER = np.isin(LOWER, range(97, 123))
_DIGIT = np.isin(np.arange(256), range(48, 58))
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _word_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    solid = ~IS_BLANK[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = edges[:-1][edges[:-1] < len(data)]
    first[inner] = solid[inner]
    return np.flatnonzero(first)


def _word_heads(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first eight bytes of each word as one number."""
    padded = np.concatenate([data, np.full(8, 32, np.uint8)])
    heads, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(8):
        byte = padded[starts + k]
        inside &= ~IS_BLANK[byte]
        heads = heads << np.uint64(8) | np.where(inside, byte, 0).astype(np.uint64)
    return heads


def _equal_words(heads: np.ndarray, bounds: np.ndarray, lag: int) -> np.ndarray:
    """How many words of each text equal the word ``lag`` before, less one for chance."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    same = np.zeros(len(heads), bool)
    same[lag:] = (heads[lag:] == heads[:-lag]) & (text[lag:] == text[:-lag])
    return np.maximum(0, sums(same, bounds) - 1)


def features(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes of the labellers (1 good, 0 bad, 2 none), and the unit vector of hashed features, a row for each text."""
    starts = _word_starts(data, edges)
    heads = _word_heads(data, starts)
    bounds = np.searchsorted(starts, edges)
    words = np.diff(bounds)
    repeats, second = (_equal_words(heads, bounds, lag) for lag in (1, 2))
    size, per_word = np.diff(edges), np.maximum(words, 1)
    measures = [
        sums(_SYMBOL[data], edges) / per_word,
        1 - sums(_LETTER[data] | _DIGIT[data] | (data > 127), edges) / np.maximum(sums(~IS_BLANK[data], edges), 1),
        sums(_UPPER[data], edges) / np.maximum(sums(_LETTER[data], edges), 1),
        sums(data == 33, edges) / per_word,
        repeats / per_word,
        second / per_word,
        sums(_DIGIT[data], edges) / np.maximum(size, 1),
        size / per_word,
        np.maximum(0, 10 - words),
    ]
    votes = np.stack([np.where(m < low, 1, np.where(m > high, 0, 2)) for m, (low, high) in zip(measures, LABELLERS.values())], axis=1)
    row = np.repeat(np.arange(len(size), dtype=np.int64) * BUCKETS, size)
    codes = data.astype(np.uint32)
    gram = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    place = (gram * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64) + row[: len(gram)]
    counts = np.bincount(place[row[: len(gram)] == row[2:]], minlength=len(size) * BUCKETS).reshape(-1, BUCKETS).astype(np.float32)
    counts[:, REPEAT] = 20 * repeats
    return votes.astype(np.uint8), np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None])


def agreement(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability of being good for each row of ``votes``, seen ``counts`` times, by expectation-maximisation.

    Starts from the belief that a text is bad if any labeller says so: bad texts are of many
    kinds, each known to a few labellers. Every labeller has its own chances of each vote on
    good and on bad texts, with half a text added to each count.
    """
    cast = votes[:, :, None] == np.arange(3)
    good = np.where((votes == 0).any(axis=1), 0.02, 0.98)
    for _ in range(steps):
        odds = 0.0
        for share, sign in ((good, 1), (1 - good, -1)):
            weight = counts * share
            chances = np.einsum("n,nlv->lv", weight, cast) + 0.5
            chances /= chances.sum(axis=1, keepdims=True)
            odds = odds + sign * (np.log(weight.sum() + 0.5) + np.einsum("nlv,lv->n", cast, np.log(chances)))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


@dataclass
class Scorer:
    """Probability of a good text: the logistic function of ``vectors @ weights + offset``."""

    weights: np.ndarray
    offset: float

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(vectors @ self.weights + self.offset, -30, 30)))


def train(vectors: np.ndarray, good: np.ndarray, ridge: float = 1e-4, steps: int = 400) -> Scorer:
    """Logistic regression on soft labels, both classes of equal weight, by accelerated gradient steps."""
    share = np.where(good > 0.5, 0.5 / max((good > 0.5).sum(), 1), 0.5 / max((good <= 0.5).sum(), 1)).astype(np.float32)
    padded = np.concatenate([vectors, np.ones((len(vectors), 1), np.float32)], axis=1)
    weights = ahead = np.zeros(padded.shape[1], np.float32)
    for step in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(padded @ ahead, -30, 30)))
        new = ahead - 2.0 * (padded.T @ (share * (chance - good)).astype(np.float32) + ridge * ahead)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return Scorer(weights[:-1].copy(), float(weights[-1]))


def learn(docs: DataFrame, text_col: str = "text", sample: int = 4000, id_col: str = "doc_id") -> Scorer | None:
    """Learn from all votes, then train on about ``sample`` random texts; ``None`` for an empty table.

    The Spark driver gets one count for each combination of votes, and the sample's
    feature vectors in half precision.
    """
    # Drawn by id and text, if there are ids, so that copies of a text aren't all drawn with it.
    mark = F.xxhash64(text_col, *([id_col] if id_col in docs.columns else []))
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), mark.alias("mark"))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, edges in slices(batch.column(0)):
                kinds, counts = np.unique(features(data, edges)[0], axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in kinds], pa.binary()), pa.array(counts)], names=["votes", "n"])

    seen = texts.select("text").mapInArrow(voted, "votes binary, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).sort("votes").collect()
    if not seen:
        return None
    good = agreement(np.array([list(r["votes"]) for r in seen]), np.array([r["n"] for r in seen], float))
    label = {bytes(r["votes"]): p for r, p in zip(seen, good)}

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, edges in slices(batch.column(0)):
                votes, vectors = features(data, edges)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in m], pa.binary()) for m in (votes, vectors.astype(np.float16))], names=["votes", "vector"])

    draw = F.pmod("mark", F.lit(1 << 30)) / (1 << 30)
    rows = texts.where(draw <= sample / sum(r["n"] for r in seen)).select("text").mapInArrow(drawn, "votes binary, vector binary").collect()
    rows.sort(key=lambda r: (bytes(r["votes"]), bytes(r["vector"])))
    if not rows:
        return Scorer(np.zeros(BUCKETS, np.float32), 0.0)
    vectors = np.stack([np.frombuffer(r["vector"], np.float16) for r in rows]).astype(np.float32)
    return train(vectors, np.array([label[bytes(r["votes"])] for r in rows]))


def judge(docs: DataFrame, scorer: Scorer | None, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` with ``quality``, the probability of a good text, and ``kept``, whether it is at least ``least``.

    A null text counts as empty. A text without words has quality 0. Columns of these two
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for _, data, edges in slices(texts):
            blank = sums(~IS_BLANK[data], edges) == 0
            found.append(np.where(blank, 0.0, shared.value.scores(features(data, edges)[1])))
        return pa.array(np.concatenate(found), pa.float64())

    return docs.drop("quality", "kept").withColumn("quality", score(F.col(text_col))).withColumn("kept", F.col("quality") >= least)
