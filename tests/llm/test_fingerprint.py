import hashlib
import random
from collections import Counter

import numpy as np

from grouse.llm import fingerprint


def exact_cosine(a, b):
    x, y = (Counter(tuple(w[i : i + 3]) for p in t.split("\n") for w in [p.split()] for i in range(len(w))) for t in (a, b))
    size = (sum(n * n for n in x.values()) * sum(n * n for n in y.values())) ** 0.5
    return sum(n * y[k] for k, n in x.items()) / size


def test_sum_of_paragraphs_in_any_order():
    lines = ["one two three four", "five six", "", "one two three four", "ü x\ty"]
    whole = fingerprint.fingerprints(["\n".join(lines), "\n".join(lines[::-1]), "\n".join(lines[1:]), lines[0], "", "\n"])
    for lanes in whole:
        assert (lanes[0] == lanes[1]).all() and (lanes[0] != lanes[2]).any()
        assert (lanes[0] == lanes[2] + lanes[3]).all()
        assert not lanes[4].any()
    assert whole[0][5].any()


def test_one_word_very_often():
    whole, half = (fingerprint.fingerprints(["word " * n]) for n in (40_000, 20_000))
    assert fingerprint.likeness(whole, half)[0] > 0.99


def test_slices_do_not_change_fingerprints(monkeypatch):
    texts = ["a b c " * n + "é" * n for n in range(40)]
    before = fingerprint.fingerprints(texts)
    monkeypatch.setattr(fingerprint, "SLICE_BYTES", 50)
    assert all((a == b).all() for a, b in zip(before, fingerprint.fingerprints(texts)))


def test_every_document_meets_the_next(spark):
    rng = random.Random(0)
    words = [f"word{i}" for i in range(5000)]
    rows = [(i * 3, "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(rng.choice([1, 5, 80]))), 1) for i in range(300)]
    rows += [(901, "", 2), (905, None, 2), (906, "é", 2), (6, "same id", 3), (6, "same id", 3), (None, "no id at all", 3)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id bigint, text string, part int")
    got = sorted(map(tuple, fingerprint.compare_with_next(docs).collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    order = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want, errors, near = [], [], {r[0]: r[5:] for r in got}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        a, b, c = ([x] for x in fingerprint.as_hex(fingerprint.fingerprints([text, edited, following])))
        if len(text) > 4000:
            errors += [near[i][0] - exact_cosine(text, edited), near[i][1] - exact_cosine(text, following)]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), *a, *b))
    assert [r[:5] for r in got] == sorted(want, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    assert len(errors) > 100 and np.abs(errors).mean() < 0.08 and np.abs(errors).max() < 0.4
    one = spark.createDataFrame([(1, "only one here")], "doc_id bigint, text string")
    assert fingerprint.compare_with_next(one).first()["near_next"] == 1
    assert fingerprint.compare_with_next(one.limit(0)).count() == 0
