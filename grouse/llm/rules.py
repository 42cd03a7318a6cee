"""Quality rules that compare a document's make-up with that of its language.

Two histograms describe a text: its characters by class, and its words by which common
word they are. A language's reference is the sum of the histograms of its documents. A
document is kept if some language is near it in both, by Jensen-Shannon distance; a
histogram is only compared if it counts enough characters or words to be more than
chance. Everything runs as Spark SQL expressions in one pass over the texts; the
references are a few hundred numbers for each language.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grouse.llm.common import stored

#: Frequent words of some languages; a reference counts how often each occurs in its documents.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is that for it as was with be on by at are this from",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas avec",
}
BLANK_CLASS = r"\s+"
#: Regular expressions of the character classes, each tried on what the ones before have left.
#: None takes a symbol, so all of those are in the rest.
CHARACTER_CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"[\p{L}\p{M}]+", BLANK_CLASS, r"[.,;:?!'\"()-]+", r"\p{N}+"]

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _total(numbers: Column, kind: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda a, x: a + x)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of ``words`` lie in runs of ``window`` words that occur twice or more in the array."""

    def covered(runs: Column) -> Column:
        order = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(order, lambda o: F.filter(o, lambda x, i: x["h"].eqNullSafe(F.get(o, i - 1)["h"]) | x["h"].eqNullSafe(F.get(o, i + 1)["h"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        fresh = _let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(window)), F.lit(window))))
        return _total(fresh, "bigint")

    def counted(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))
        repeats = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0).cast("bigint")))
        return F.when(F.size(w) > window, repeats).otherwise(F.lit(0).cast("bigint"))

    return _let(words, counted)


def measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str, common: list[str]) -> DataFrame:
    """Counts of every text: the plain ones, and both histograms as arrays with one last entry for all else."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), text.alias("rest0"))
    words = F.filter(F.split("rest0", f"[{BLANKS}]+"), lambda w: w != "")
    lines = F.filter(F.split("rest0", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    df = df.withColumns({
        "words": words,
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
    })
    for k, kind in enumerate(CHARACTER_CLASSES):
        df = df.withColumn(f"rest{k + 1}", F.regexp_replace(f"rest{k}", kind, ""))
    last = len(CHARACTER_CLASSES)
    classes = [F.length(f"rest{k}") - F.length(f"rest{k + 1}") for k in range(last)] + [F.length(f"rest{last}")]
    # Each common word becomes one letter, so that all of them are counted in one short string.
    letters = {w: chr(0x4E00 + i) for i, w in enumerate(common)}
    letter = F.create_map(*(F.lit(x) for pair in letters.items() for x in pair))
    known = F.array_join(F.transform(F.filter("words", lambda w: w.isin(common)), lambda w: letter[w]), "")
    df = df.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        (F.length("rest0") - classes[CHARACTER_CLASSES.index(BLANK_CLASS)]).cast("bigint").alias("word_chars"),
        (F.length(f"rest{last}") - F.length(F.translate(f"rest{last}", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        "n_dup_lines",
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array(*classes).alias("classes"),
        known.alias("known"),
    )
    each = [F.length("known") - F.length(F.replace("known", F.lit(x), F.lit(""))) for x in letters.values()]
    return df.withColumn("common", F.array(*each, F.col("n_words").cast("int") - F.length("known"))).drop("known")


def shares(counts: Column) -> Column:
    """A histogram's counts as shares of their sum; null if that is zero."""
    total = _total(counts, "bigint")
    return F.when(total > 0, _let(total, lambda n: F.transform(counts, lambda c: c / n)))


def _surprise(numbers: Column) -> Column:
    """Sum of ``x * log2(x)``, where 0 counts nothing."""
    return _total(F.transform(F.filter(numbers, lambda x: x > 0), lambda x: x * F.log2(x)), "double")


def distance(histogram: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of a histogram's shares from a reference's counts; null for null.

    As both sum to one, it follows from the logarithms of ``p``, ``q`` and ``p + q`` alone.
    """
    known = [x / sum(reference) for x in reference]
    own = sum(x * math.log2(x) for x in known if x)
    both = _surprise(F.zip_with(histogram, F.array(*map(F.lit, known)), lambda p, q: p + q))
    return F.sqrt(F.greatest(1 + (_surprise(histogram) + own - both) / 2, F.lit(0.0)))


def _references(good: DataFrame, common: int) -> list[tuple[list[int], list[int]]]:
    """Both histograms of each language, summed over ``good``; one small row for each language reaches the driver."""
    classes = len(CHARACTER_CLASSES) + 1
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, n in (("classes", classes), ("common", common + 1)) for i in range(n)]
    rows = good.where("lang is not null").groupBy("lang").agg(*sums).sort("lang").collect()
    return [(list(r[1 : classes + 1]), list(r[classes + 1 :])) for r in rows]


def _compared(counts: DataFrame, references: list[tuple[list[int], list[int]]], max_class: float, max_word: float, min_chars: int, min_words: int) -> DataFrame:
    """``counts`` with the distances from the nearest reference and the verdict ``kept``."""
    near = [
        F.struct(
            F.when(_total(F.col("classes"), "bigint") >= min_chars, distance(F.col("class_shares"), classes)).alias("class_distance"),
            F.when(F.col("n_words") >= min_words, distance(F.col("word_shares"), words)).alias("word_distance"),
        )
        for classes, words in references
    ]
    nothing = F.struct(F.lit(None).cast("double").alias("class_distance"), F.lit(None).cast("double").alias("word_distance"))
    excess = lambda x: F.greatest(F.coalesce(x["class_distance"] / max_class, F.lit(0.0)), F.coalesce(x["word_distance"] / max_word, F.lit(0.0)))
    ranked = F.transform(F.array(*near, *([] if near else [nothing])), lambda x: F.struct(excess(x).alias("excess"), x["class_distance"].alias("class_distance"), x["word_distance"].alias("word_distance")))
    # A generator, unlike a column, is computed once however many of its fields are used.
    return counts.select("*", F.inline(F.array(F.array_min(ranked)))).withColumn("kept", ~F.col("base_failed") & (F.col("excess") <= 1))


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: dict[str, str] = COMMON_WORDS,
    max_class_distance: float = 0.2,
    max_word_distance: float = 0.27,
    min_chars: int = 200,
    min_words: int = 100,
) -> DataFrame:
    """Judge every document by plain rules and by its distance from the languages of the corpus.

    Columns: ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one) and ``n_repeat_words``; ``base_failed`` (under 20 words, or over 30 % of them in
    repeated runs of eight); ``class_distance`` and ``word_distance`` from the language nearest in both; ``kept``.

    References come from all documents with a language that pass the plain rules, and then once
    more from those of them that the first references keep. Texts with
    fewer than ``min_chars`` characters or ``min_words`` words are not compared in the respective
    histogram, nor is any if no document gives a reference. A null text counts as empty and fails.
    """
    common = sorted({w for line in common_words.values() for w in line.split()})
    counts = measured(docs, id_col, text_col, lang_col, common)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = counts.withColumns({"base_failed": failed, "class_shares": shares(F.col("classes")), "word_shares": shares(F.col("common"))})
    counts = stored(counts, "text-counts")
    judged = counts.withColumn("kept", ~F.col("base_failed"))
    for _ in range(2):
        judged = _compared(counts, _references(judged.where("kept"), len(common)), max_class_distance, max_word_distance, min_chars, min_words)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"
    )
