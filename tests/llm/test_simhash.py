import random

import pytest
import xxhash

from grouse.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    ids = sorted(prints)
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if found[b] < found[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    found[a], changed = found[b], True
    return found


@pytest.mark.parametrize("text", [None, "", " \t", "One", "one TWO", "a b c", "É É É É x\x0by z é", "the cat sat on the mat " * 50])
def test_fingerprint_matches_plain_count(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_every_close_pair_meets_in_a_table():
    masks = simhash.covering_masks(list(range(64)), 3)
    rng = random.Random(1)
    for _ in range(3000):
        flipped = sum(1 << p for p in rng.sample(range(64), rng.randint(1, 3)))
        assert any(not m & flipped for m in masks)


def test_links_connect_all_close_prints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "DENSE_BUCKET", 8)
    rng = random.Random(2)
    prints = {}
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(60):
            p = centre
            for b in rng.sample(range(64), rng.randint(0, 5)):
                p ^= 1 << b
            prints[p] = None
    prints = {i: p for i, p in enumerate(rng.sample(sorted(prints), len(prints)))}
    rows = spark.createDataFrame([(i, simhash._signed(p)) for i, p in prints.items()], "rep bigint, print bigint")
    got = {r.node: r.component for r in components.connected_components(simhash.near_links(rows, 3)).collect()}
    assert {i: got.get(i, i) for i in prints} == plain_components(prints, 3)


def test_components_of_a_long_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 160)}


def test_near_duplicates_on_odd_rows(spark):
    # Made-up texts: copies, a near copy of a long text, blanks, a repeated row and a row without an id.
    rng = random.Random(3)
    long = " ".join(rng.choice("abcdefghij") * 3 + str(rng.randint(0, 99)) for _ in range(4000))
    rows = [(5, long, 1), (3, long + " end", 2), (9, long.upper(), 3), (4, None, 4), (8, "  ", 5), (2, "lone words here", 6), (2, "lone words here", 6), (None, long, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, None), (2, 2), (2, 2), (3, 3), (4, 4), (5, 3), (8, 4), (9, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
