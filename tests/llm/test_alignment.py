import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grouse.llm import alignment, pieces
from grouse.llm.common import stored

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up fragments that the two tokenizers cut differently.
PARTS = ["a", " ", "  ", "\n", "é", "'s", "23", "...", "日本", "🙂", "the", " unbelievable", " Straße", "<s>", "<|endoftext|>", "\x00", "\r\n", "tokenization "]


def made_up_texts(n, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 20))) for _ in range(n)]


def plain_alignment(docs):
    """Every token of one tokenizer against every token of the other, groups by merging linked tokens."""
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    tokens = alignment.byte_level_tokens(first.to_str()), alignment.piece_tokens(second)
    per_doc, counts = [], Counter()
    for doc_id, text in docs:
        sides = [[], []]
        if text:
            sides = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)]
            if any(b"".join(t[i] for i in ids) != (" " + text).encode() for ids, t in zip(sides, tokens)):
                sides = [[], []]
        spans = []
        for ids, t in zip(sides, tokens):
            ends = np.cumsum([len(t[i]) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        links = [(a, b) for a, (x, y) in enumerate(spans[0]) for b, (u, v) in enumerate(spans[1]) if x < v and u < y]
        cuts = sorted({y for _, y in spans[0]} & {y for _, y in spans[1]})
        groups = ["|".join(",".join(str(i) for i, (_, y) in zip(ids, span) if low < y <= high) for ids, span in zip(sides, spans)) for low, high in zip([0, *cuts], cuts)]
        pairs = [(sides[0][a], sides[1][b]) for a, b in links]
        counts.update(pairs)
        per_doc.append((doc_id, *map(len, (*sides, groups, links)), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", pairs))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*row, sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs)) for *row, pairs in per_doc]


@pytest.mark.parametrize("at_once", [10**6, 50])
def test_matches_plain_alignment(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    docs = list(enumerate(made_up_texts(150 if at_once > 50 else 12)))
    docs += [(7, None), (8, ""), (None, " "), (9, "with ▁ inside"), (9, "with ▁ inside"), (10, "the words " * 2000 if at_once > 50 else "x"), (11, "Ünïcödé" * 30)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, n_best int").repartition(3)
    aligned = stored(alignment.align(frame, BYTE_LEVEL, PIECES), "aligned")
    got = alignment.agreement(aligned)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain_alignment(docs)))


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.agreement(stored(alignment.align(empty, BYTE_LEVEL, PIECES), "aligned")).count() == 0


def test_words_alone_give_the_pieces_of_whole_texts(monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 3000)
    model = SentencePieceProcessor(model_file=PIECES)
    texts = made_up_texts(3000, seed=1)
    coder = alignment.piece_encoder(model)
    got = [x.tolist() for _, ids, edges in coder.encode(pa.array([" " + t for t in texts])) for x in np.split(ids, edges[1:-1])]
    assert got == model.encode(texts)


def test_groups_of_a_long_chain():
    # Tokens that overlap like bricks share no end but the last.
    first, second = np.arange(2, 2002, 2), np.append(np.arange(1, 2000, 2), 2000)
    groups = alignment.token_groups(first, second)
    assert not groups[0].any() and not groups[1].any()
    assert [g.tolist() for g in alignment.token_groups(np.array([1, 3, 4]), np.array([1, 2, 3, 4]))] == [[0, 1, 2], [0, 1, 1, 2]]
