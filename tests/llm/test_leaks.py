import hashlib
import random
import re

from grouse.llm import leaks


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_contamination(docs, items, window):
    """Every window of every item against every place in every document."""
    rows = []
    for doc_id, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            item = plain_words(item)
            n = min(window, len(item))
            for w in {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ():
                for i in range(len(words) - n + 1):
                    if tuple(words[i : i + n]) == w:
                        hit.update(range(i, i + n))
                        found.add(item_id)
        found = sorted(str(i) for i in found - {None})
        rows.append((doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit)))
    return rows


def same_rows(got, want):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_matches_plain_search(spark):
    # Made-up texts over a few words, so that windows repeat and overlap in many ways.
    rng = random.Random(4)
    said = lambda n, words="abcdé7": " ".join(rng.choice(words) for _ in range(n))
    items = [(i, said(rng.randint(0, 14))) for i in range(30)] + [(3, said(9)), (None, "solo item words here"), (99, None), (98, "?!"), (97, said(40))]
    docs = [(i, said(rng.randint(0, 60))) for i in range(60)]
    docs += [(100, f"x {items[-1][1].upper()}, y! Solo item\nwords here"), (100, items[-1][1]), (None, items[-1][1]), (101, None), (102, ""), (103, " -- "), (104, "solo item words")]
    docs += [(105, said(3000) + " " + items[-1][1])]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, window int").repartition(5)
    bench = spark.createDataFrame([(*i, "r") for i in items], "item_id bigint, text string, row string")
    for window, shingle in ((6, 3), (10, 5)):
        got = leaks.contamination(frame, bench, window=window, shingle=shingle).collect()
        same_rows(got, plain_contamination(docs, items, window))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    same_rows(leaks.contamination(docs, bench.limit(0)).collect(), plain_contamination([(1, "some words")], [], 10))
    assert leaks.contamination(docs.limit(0), bench).count() == 0


def test_a_shared_passage_of_a_long_text_is_found_whole(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = [(1, "start " + passage + " end " + passage), (2, " ".join(passage.split()[:9])), (3, " ".join(passage.split()[20:30]))]
    got = leaks.contamination(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([(5, passage)], "item_id bigint, text string"))
    assert sorted((r.doc_id, r.n_hit, r.contaminated) for r in got.collect()) == [(1, 120, True), (2, 0, False), (3, 10, True)]


def test_results_that_grow_with_the_documents_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x y")], "doc_id long, text string")
    found = leaks.contamination(docs, spark.createDataFrame([("i", "b c")], "item_id string, text string"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin [row") == 2
    assert {r.doc_id: r.n_hit for r in found.collect()} == {1: 2, 2: 0}
