import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from grouse.llm import bytebpe, packing, pieces, tokenfiles

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up fragments that sit at the edges of the split pattern.
PARTS = ["a", "b", " ", "  ", "\n", "\n\n", "\t", "é", "ß", "'s", "'", "1", "23", "!", "...", "日本", "̈", "ΑΣ", "\x1c", "\x85", "the", "The", "\r\n", "🙂", "​", "İ", "ﬁ", "#", "Ö", "×"]


def odd_texts(n, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(n)] + [None, "", "word " * 3000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 5000)
    path = os.path.join(FOLDER, name)
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts(5000)
    with open(path, encoding="utf-8") as file:
        coder = pieces.tokenizer_encoder(file.read())
    got = [x.tolist() for _, ids, edges in coder.encode(pa.array(texts)) for x in np.split(ids, edges[1:-1])]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_byte_bpe_matches_tiktoken_and_decodes(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines)}
    plain = tiktoken.Encoding("plain", pat_str=bytebpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts(3000, 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    coded = bytebpe.encode_documents(docs, path)
    rows = coded.withColumn("back", bytebpe.decoded(coded["ids"], path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text)
        assert bytes(r.back) == text.encode()
        begins = np.cumsum([0, *(len(plain.decode_single_token_bytes(i)) for i in r.ids)])[:-1]
        of_byte = [i for i, c in enumerate(text) for _ in c.encode()]
        assert r.offsets == [of_byte[b] for b in begins]
    assert bytebpe.encode_documents(docs.limit(0), path).count() == 0


def test_packing_places_every_id_once(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts(700, 2) + ["two words"] * 5
    docs = spark.createDataFrame([(i if i else None, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    rows = packing.pack_documents(docs.coalesce(2), path, end_id=1, max_tokens=256, max_segments=20).collect()
    filled, ids = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(filled.setdefault(r.sequence_id, []))
        filled[r.sequence_id].append(r.length)
        ids.setdefault(r.doc_id or 0, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    assert all(sum(x) <= 256 and len(x) <= 20 for x in filled.values())
    for i, t in enumerate(texts):
        whole = [x for start in sorted(ids[i]) for x in ids[i][start]]
        assert whole == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    assert sum(sum(x) < 256 and len(x) < 20 for x in filled.values()) <= 2


def test_packing_keeps_every_limit():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 400, 300)
    prompts = (tokens * rng.random(300)).astype(int)
    sequences, rest = packing.pack(tokens, prompts, (256, 4, 100))
    assert not rest
    got = np.zeros(300, int)
    for sequence in sequences:
        assert sum(t for _, _, t in sequence) <= 256 and len(sequence) <= 4
        assert sum(max(0, s + t - max(s, prompts[i])) for i, s, t in sequence) <= 100
        for i, s, t in sequence:
            assert s == got[i] and t > 0
            got[i] += t
    assert (got == tokens).all()


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 31, 32])
def test_bits_round_trip_and_random_access(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001).astype(np.uint32)
    payload = tokenfiles.pack_bits(ids, width)
    assert len(payload) == -(-1001 * width // 8)
    for a, b in [(0, 1001), (0, 0), (5, 6), (333, 1000)]:
        assert (tokenfiles.unpack_bits(payload, width, a, b) == ids[a:b]).all()


def test_token_table_reads_back_in_order(spark, scratch, monkeypatch):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts(400, 4)
    rows = [(7 * i - 50, t, 0) for i, t in enumerate(texts)] + [(-50, "again", 1), (None, "no id", 2)]
    docs = spark.createDataFrame(random.Random(5).sample(rows, len(rows)), "doc_id bigint, text string, part int")
    tokenfiles.write_tokens(docs.repartition(3), f"{scratch}/tokens", path, end_id=2)
    got = sorted(tokenfiles.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    start = 0
    for r, (i, t, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, zlib.crc32(bytes(r.ids))) == (i, start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    tokenfiles.write_tokens(docs.limit(0), f"{scratch}/none", path, end_id=2)
    assert tokenfiles.read_tokens(spark, f"{scratch}/none").count() == 0
