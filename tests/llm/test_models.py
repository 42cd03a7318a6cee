"""Learnt models on small invented corpora."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from grouse.llm import language, mixing, pages, quality, rules

WORDS = {"en": "the of and house river with stone water light", "de": "der und nicht haus fluß mit stein wasser licht", "fr": "le et une maison rivière avec pierre eau lumière"}


def sentences(lang, n, rng):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)) + "."


def test_language_of_unseen_texts_and_odd_rows(spark):
    rng = random.Random(0)
    rows = [(i, sentences(lang, rng.randint(8, 60), rng), lang, 0.0) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    model = language.learn(spark.createDataFrame(rows, "doc_id int, text string, lang string, score double"))
    odd = [(1, None), (2, ""), (3, "123 !?"), (None, sentences("de", 3000, rng) + sentences("fr", 30, rng)), (4, sentences("en", 20, rng)), (4, sentences("en", 20, rng))]
    docs = spark.createDataFrame(odd, "doc_id int, text string")
    got = [(r.doc_id, r.lang_pred) for r in language.identify(docs, model).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (None, "de"), (4, "en"), (4, "en")]
    assert language.learn(docs.selectExpr("text", "cast(null as string) as lang")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0


def test_only_languages_of_the_corpus_stay(spark):
    rng = random.Random(7)
    rows = [(i, sentences(lang, rng.randint(4, 80), rng), lang) for i, lang in enumerate(["en", "de", "fr"] * 200)]
    short = [(1000, "The house and the river.", None), (1001, "Der stein und das haus.", None)]
    foreign = [
        (2000, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.", None),
        (2001, "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.", None),
        (2002, "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。", None),
    ]
    docs = spark.createDataFrame(rows + short + foreign, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()}
    assert {1000, 1001} <= kept and not kept & {2000, 2001, 2002}
    assert len(kept) > 0.99 * len(rows)


def test_votes_become_quality(spark):
    rng = random.Random(1)
    good = [sentences("en", rng.randint(30, 90), rng) for _ in range(150)]
    shouted = [t.upper().replace(" ", "!! ") for t in good[:20]]
    marked = [t.replace(" ", "$$$ ") for t in good[20:40]]
    rows = [(i, t) for i, t in enumerate([*good, *shouted, *marked])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    scorer = quality.learn(docs)
    got = {r.doc_id: r.kept for r in quality.judge(docs, scorer).collect()}
    assert [got[i] for i in range(150)] == [True] * 150 and not any(got[i] for i in range(150, 190))
    odd = spark.createDataFrame([(1, None, 3), (2, " ", 3)], "doc_id int, text string, quality int")
    assert [r.kept for r in quality.judge(odd, scorer).collect()] == [False, False]
    assert quality.learn(odd.limit(0)) is None and quality.judge(odd.limit(0), None).count() == 0


def test_rules_count_and_compare(spark):
    rng = random.Random(2)
    rows = [(i, sentences("en", 120, rng), "en") for i in range(30)]
    rows += [(90, None, "en"), (91, "a b\n\x0b\na b\nc #1", None), (92, " ".join("abcdefgh" * 5), "en"), (93, "#|% " * 300, "en"), (93, "#|% " * 300, "en")]
    got = [r for r in rules.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()]
    by = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and not any(by[i].kept for i in (90, 91, 92, 93))
    assert by[91][1:7] == (6, 7, 1, 1, 0, True)
    assert by[92].n_repeat_words == 40
    assert 0.29 < by[0].n_words / 400 < 0.31
    assert rules.judge(spark.createDataFrame([], "doc_id int, text string, lang string")).count() == 0


def test_repeated_words_match_plain_windows(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(0, 40))), "en") for i in range(60)]
    got = {r.doc_id: r.n_repeat_words for r in rules.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    for i, text, _ in rows:
        words = text.split()
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        assert got[i] == len({k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)})


def test_bit_chances_sum_to_one():
    mixer, tables = mixing.Mixer(), np.zeros((len(mixing.ORDERS), 2 << mixing.TABLE_BITS), np.uint32)
    words = pa.array([b"the", b"then", b"there", b"a", b"an"])
    mixing.count(words, tables)
    mixer.learn(mixing.expected(tables, own=True), words)
    every = pa.array([bytes([b]) for b in range(256)])
    first = np.zeros(256)
    for bits in mixing.coded(every):
        assert len(bits.bit) == 512
    chances = mixing.expected(tables, own=False)
    seen = mixer.bits(chances, pa.array([b"the", b"xqz"]))
    assert seen[0] < seen[1]
    first = mixer.bits(chances, every)
    assert 0 < np.exp2(-first).sum() <= 1


def test_scores_against_plain_counts(spark):
    rng = random.Random(4)
    rows = [(i, sentences(("en", "fr")[i % 2], rng.randint(1, 40), rng), ("en", "fr")[i % 2], i % 5 == 1) for i in range(200)]
    rows += [(200, None, None, False), (201, "", "en", True), (202, "The\x0bTHE Ünseen", "en", True), (None, "no id", "en", False)]
    got = {r.doc_id: r for r in mixing.score(spark.createDataFrame(rows, "doc_id int, text string, lang string, held boolean"), "held").collect()}
    tokens = {i: [*(t or "").replace("\x0b", " ").replace("T", "t").replace("H", "h").replace("E", "e").split(" "), "\n"] for i, t, _, _ in rows}
    tokens = {i: [w for w in x if w] for i, x in tokens.items()}
    c = Counter(w for i, _, _, held in rows if not held for w in tokens[i])
    n = sum(c.values())
    for i, _, _, held in rows:
        want = sum(math.log10((c[w] + 0.5) / (n + 0.5 * (len(c) + 1))) for w in tokens[i])
        assert got[i][1:5] == (held, len(tokens[i]), sum(c[w] > 0 for w in tokens[i]), n)
        assert abs(got[i].base_score - want) < 1e-9 and got[i].score < 0
    unseen = [r for r in got.values() if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    empty = spark.createDataFrame([], "doc_id int, text string, lang string, held boolean")
    assert mixing.score(empty, "held").count() == 0


def test_shuffled_words_score_lower(spark):
    rng = random.Random(5)
    after = {w: rng.sample(WORDS["en"].split(), 2) for w in WORDS["en"].split()}

    def prose(n):
        words = ["the"]
        while len(words) < n:
            words.append(rng.choice(after[words[-1]]))
        return words

    rows = [(i, " ".join(prose(60)), "en", False) for i in range(300)]
    for i in range(300, 340, 2):
        words = prose(60)
        rows += [(i, " ".join(words), "en", True), (i + 1, " ".join(rng.sample(words, len(words))), "en", True)]
    got = {r.doc_id: r for r in mixing.score(spark.createDataFrame(rows, "doc_id int, text string, lang string, held boolean"), "held").collect()}
    assert all(abs(got[i].base_score - got[i + 1].base_score) < 1e-9 for i in range(300, 340, 2))
    assert all(got[i].score > got[i + 1].score + 5 for i in range(300, 340, 2))


def test_held_out_texts_and_missing_languages_change_no_score(spark):
    rng = random.Random(6)
    schema = "doc_id int, text string, lang string, held boolean, c string"
    rows = [(i, sentences(("en", "fr")[i % 2], 30, rng), ("en", "fr")[i % 2], i % 5 == 1, "x") for i in range(100)]
    scores = lambda rows: {r.doc_id: r.score for r in mixing.score(spark.createDataFrame(rows, schema).coalesce(1), "held").collect()}
    first = scores(rows)
    more = scores(rows + [(i, "zebra quokka " * 40 + sentences("fr", 30, rng), "de", True, None) for i in range(100, 130)])
    assert all(abs(first[i] - more[i]) < 1e-6 for i in first)
    unlabelled = scores([(i, text, None, held, None) for i, text, _, held, _ in rows])
    assert all(math.isfinite(x) and x < 0 for x in unlabelled.values())
    held = scores([(i, text, lang, True, None) for i, text, lang, _, _ in rows])
    assert len(held) == 100 and all(math.isfinite(x) and x < 0 for x in held.values())


def test_article_and_repeated_runs(spark):
    notice = "this site would like to store small files on your device"
    html = [
        "<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<div class='comments'><p>first!</div><script>'</p>'</script></article><footer>x</footer>",
        f"<p>{notice}</p><p>only here</p>",
        f"<div>mine alone</div>{notice} more",
        None,
        "",
        "<article></article>",
    ]
    rows = [(i, "http://a.example/x", h) for i, h in enumerate(html)] + [(None, None, "<p>lone</p>")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {0: ("A & B\n\none two three", 20), 1: ("only here", 9), 2: ("mine alone\n\nmore", 16), 3: ("", 0), 4: ("", 0), 5: ("", 0), None: ("lone", 4)}
    assert pages.extract(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_repeated_text_of_sites_of_any_size(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"{rng.choice(WORDS['en'].split())}{rng.randint(0, 999)}" for _ in range(n))
    notice, quoted = prose(25), prose(12)
    own = [prose(40) for _ in range(1300)]
    rows = [(i, "http://large.example/x", f"<p>{own[i]}</p>" + f"<p>{notice}</p>" * (i < 50)) for i in range(1280)]
    rows += [(i, "http://small.example/x", f"<p>{own[i]} {quoted if i < 1282 else ''}</p>") for i in range(1280, 1300)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"{own[i]} {quoted}" if 1280 <= i < 1282 else own[i] for i in range(1300)}


def test_notice_inside_articles(spark):
    notice, passage = "this notice stands in each article of the site", "a passage that many of the articles quote at length"
    rows = [(i, "http://a.example/x", f"<article><h2>Summary</h2><p>text {i} {passage}</p><p>{notice}</p></article>") for i in range(30)]
    rows += [(i, "http://b.example/x", f"<article><p>text {i}</p><p>{notice}</p></article>") for i in range(30, 33)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Summary\n\ntext {i} {passage}" if i < 30 else f"text {i}\n\n{notice}" for i in range(33)}


def test_names_that_only_hold_a_mark_keep_their_text():
    text = lambda page: [b for blocks in pages.page_blocks(page)[:2] for b in blocks]
    page = "<h2 id='related-work'>a</h2><h2 id='search'>b</h2><p id='notice-of-meeting'>c</p><section class='social-history'>d</section><p data-id='share-3'>e</p>"
    assert text(page) == list("abcde")
    assert text("a<svg width='1'/><p>b<svg><path/>x</svg></p>") == ["a", "b"]
    assert text("<div class='cookie-notice'>x</div><div id='site-footer'>x</div><div class='related-posts'>x</div>a") == ["a"]
    assert text("<article>" + "<p>word</p>" * 50_000 + "</article>") == ["word"] * 50_000


def test_marked_elements_end_where_html_ends_them():
    text = lambda page: [b for blocks in pages.page_blocks(page)[:2] for b in blocks]
    assert text("<div class='content has-sidebar'>a</div><article class='post share-enabled'>b</article>") == ["b", "a"]
    assert text("<article class='comment'>a</article><div class='post comments'>b</div>") == ["a"]
    assert text("<article>a</article><article class='comment'>x</article>b") == ["a", "b"]
    assert text("<p class='notice'>x<p>a<p class=ad>x <b>y</b><div>b</div>") == ["a", "b"]
    assert text("<div><p class='notice'>x</div>a") == ["a"]
    assert text("<ul><li class='promo'>x<ul><li>y<li>z</ul>x<li>a<li class=ad>x</ul>b") == ["a", "b"]
    assert text("<dl><dt class=ad>x<dd>a</dl><p class=ad>x</p>b") == ["a", "b"]


def test_least_scores_count_every_text(spark):
    # A model that is sure of texts with an e and half sure of all others; one text in a hundred has none.
    landmark = np.zeros((1, language.BUCKETS), np.float32)
    landmark[0, ord("e")] = 1
    model = language.Model(["en"], landmark, np.ones((1, 1), np.float32))
    docs = spark.range(10_100).selectExpr("if(id < 100, 'b', 'e') as text", "'en' as lang")
    assert language.least_scores(docs, model) == [0.5] * 11
