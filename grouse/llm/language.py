"""Language of a text by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel of two texts counts the byte n-grams, of all
lengths from 1 to 3, that occur in both, divided by the geometric mean of how many each
has (Ionescu et al., String Kernels, 2016). A sample of the labelled texts fits the
model; some of them are its Nyström landmarks, so a text is scored by its kernel with
each landmark and one weight for each landmark and language: two matrix products for a
whole batch. N-grams are hashed to ``BUCKETS`` places, which bounds the model.

The whole text counts, in parts of about ``PART_BYTES``: presence alone would let a short
passage in another language weigh as much as the rest of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouse.llm.buffers import LOWER, slices

BUCKETS = 1 << 14
PART_BYTES = 1024
#: Texts or parts whose presence rows are held at a time: 16 MB as numbers.
ROWS_AT_ONCE = 256
UNKNOWN = "und"


def presence(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which hashed n-grams each text has, as a matrix of zeros and ones."""
    found = np.zeros((len(edges) - 1, BUCKETS), np.uint8)
    codes = LOWER[data].astype(np.uint32)
    flat = found.reshape(-1)
    row = np.repeat(np.arange(len(edges) - 1, dtype=np.int64) * BUCKETS, np.diff(edges))
    flat[row + codes] = 1
    gram = codes
    for n in (2, 3):
        gram = (gram[:-1] << np.uint32(8)) | codes[n - 1 :]
        place = (gram * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64) + row[: len(gram)]
        inside = row[: len(gram)] == row[n - 1 :]
        flat[place[inside]] = 1
    return found


def parts(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the parts of all texts, and how many parts each text has (at least one)."""
    size = np.diff(edges)
    count = np.maximum(1, -(-size // PART_BYTES))
    text = np.repeat(np.arange(len(size)), count)
    step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return np.append(edges[text] + step * size[text] // count[text], edges[-1]), count


def unit_rows(found: np.ndarray) -> np.ndarray:
    """``found`` with every row scaled to length one; a text without n-grams stays zero."""
    size = found.sum(axis=1, dtype=np.float32)
    return found / np.sqrt(np.maximum(size, 1))[:, None]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class Model:
    """``scores = unit_rows(presence) @ landmarks.T @ weights``, a column for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Mean scores of each text's parts."""
        within, count = parts(edges)
        each = np.concatenate([
            unit_rows(presence(data[part[0] : part[-1]], part - part[0])) @ self.landmarks.T @ self.weights
            for first in range(0, len(within) - 1, ROWS_AT_ONCE)
            for part in [within[first : first + ROWS_AT_ONCE + 1]]
        ])
        return np.add.reduceat(each, np.cumsum(count) - count) / count[:, None]


def fit(found: np.ndarray, languages: list[str], per_language: int, ridge: float) -> Model:
    """One-versus-rest kernel ridge regression; the first ``per_language`` texts of each language are landmarks.

    ``found`` holds the presence rows of the texts, eight places to a byte.
    """
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(label == k)[:per_language] for k in range(len(names))])
    landmarks = unit_rows(np.unpackbits(found[chosen], axis=1))
    kernel = np.concatenate([unit_rows(np.unpackbits(part, axis=1)) @ landmarks.T for part in np.array_split(found, len(found) // 256 + 1)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    sound = values > 1e-6 * values[-1]
    root = vectors[:, sound] / np.sqrt(values[sound])
    space = kernel @ root
    weight = 1 / np.bincount(label)[label]
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    gram = (space * weight[:, None]).T @ space + ridge * np.eye(space.shape[1])
    solved = np.linalg.solve(gram, (space * weight[:, None]).T @ target)
    return Model(names, landmarks, (root @ solved).astype(np.float32))


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 1000, landmarks: int = 32, ridge: float = 1e-3, id_col: str = "doc_id") -> Model | None:
    """Fit on about ``sample`` random texts of each language; ``None`` if no text has a language.

    The sample is all that reaches the Spark driver, as ``BUCKETS`` bits for each text.
    """
    # Drawn by id and text, if there are ids, so that copies of a text aren't all drawn with it.
    mark = F.xxhash64(text_col, *([id_col] if id_col in docs.columns else []))
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), mark.alias("mark"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod("mark", F.lit(1 << 20)) / (1 << 20)
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, edges in slices(batch.column(1)):
                some = (edges[first : first + ROWS_AT_ONCE + 1] for first in range(0, len(edges) - 1, ROWS_AT_ONCE))
                bits = np.concatenate([np.packbits(presence(data[e[0] : e[-1]], e - e[0]), axis=1) for e in some])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(bits)), pa.array([b.tobytes() for b in bits], pa.binary())], names=["lang", "bits"])

    rows = known.where((draw < share[F.col("lang")]) | (share[F.col("lang")] >= 1)).select("lang", "text").mapInArrow(packed, "lang string, bits binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["bits"])[::-1]))
    order = np.random.default_rng(0).permutation(len(rows))
    found = np.stack([np.frombuffer(rows[i]["bits"], np.uint8) for i in order])
    return fit(found, [rows[i]["lang"] for i in order], landmarks, ridge)


def identify(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the confidence from 0 to 1.

    A text that is null or has no letter gets the language ``und`` and score 0, as every
    text does without a model. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at, data, edges in slices(texts):
            lettered = np.array([has_letter(t.as_py()) for t in texts.slice(at, len(edges) - 1)])
            if shared.value is None:
                names += [UNKNOWN] * len(lettered)
                scores.append(np.zeros(len(lettered)))
                continue
            found = shared.value.scores(data, edges)
            best = found.argmax(axis=1)
            names += [shared.value.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
            scores.append(np.where(lettered, np.clip((found.max(axis=1) + 1) / 2, 0, 1), 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())], ["lang_pred", "score"])

    named: Column = guess(F.col(text_col))
    return docs.drop("lang_pred", "score").withColumn("guessed", named).select("*", "guessed.*").drop("guessed")


def length_class(text_col: str = "text") -> Column:
    """Number of the text's length: one for each doubling, all from 1024 characters on alike."""
    return F.least(F.floor(F.log2(F.greatest(F.length(text_col), F.lit(1)))), F.lit(10)).cast("int")


def least_scores(docs: DataFrame, model: Model | None, text_col: str = "text", lang_col: str = "lang", share: float = 0.005) -> list[float]:
    """For each ``length_class``, the confidence that all but a ``share`` of labelled texts reach, to four decimals.

    ``docs`` should not be those that the model was learnt from. As short texts say less about their language,
    every text also counts cut to each shorter length.
    """
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(text_col).alias("text"))
    cuts = known.select(F.explode(F.array_distinct(F.array("text", *(F.substring("text", 1, 3 << k >> 1) for k in range(10))))).alias("text"))
    # Rounded down, scores take at most 10,001 values, so their counts stay small however many texts there are.
    found = identify(cuts, model).where(F.col("lang_pred") != UNKNOWN).select(length_class().alias("k"), (F.floor(F.col("score") * 10_000) / 10_000).alias("score"))
    found = found.groupBy("k").agg(F.percentile("score", F.lit(share)).alias("least"))
    least = {r["k"]: r["least"] for r in found.collect()}
    limits = [0.0]
    for k in range(11):
        limits.append(least.get(k, limits[-1]))
    return limits[1:]
