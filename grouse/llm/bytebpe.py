"""Byte-level BPE by a rank file: ids, character offsets and decoding.

The rank file lists each token's bytes (base64) and its rank, which is its id. The
``tokenizers`` library works on characters, so every byte is written as one printable
character, and the ranks become its merge list.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from grouse.llm.pieces import PieceEncoder, byte_characters, tokenizer_encoder

#: Split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


def rank_tokenizer(tokens: list[bytes]) -> str:
    """Definition of a tokenizer whose merges follow the ranks of ``tokens``.

    Any two tokens may merge whose bytes together are a token, the lowest rank first.
    """
    letters = byte_characters()
    known = {t: "".join(letters[b] for b in t) for t in tokens}
    merges = [(known[t[:i]], known[t[i:]]) for t in tokens for i in range(1, len(t)) if t[:i] in known and t[i:] in known]
    tokenizer = Tokenizer(models.BPE(vocab={known[t]: i for i, t in enumerate(tokens)}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer.to_str()


def decode_bytes(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that ``ids`` stand for. A character split over tokens is whole again in them."""
    return b"".join([tokens[i] for i in ids.tolist()])


def character_offsets(ids: np.ndarray, text: bytes, token_bytes: np.ndarray) -> np.ndarray:
    """Index of the character in which each token begins; a split character counts for all its tokens."""
    begins = np.cumsum(token_bytes[ids]) - token_bytes[ids]
    return (np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1)[begins]


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = True) -> DataFrame:
    """Ids of every text: ``doc_id``, ``ids`` and, if wanted, ``offsets``, the character where each id begins.

    A null or empty text has no ids. Rows keep their number; ids of documents may be null or repeat.
    """
    tokens = read_ranks(ranks_path)
    definition = docs.sparkSession.sparkContext.broadcast((rank_tokenizer(tokens), np.array([len(t) for t in tokens])))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder: PieceEncoder = tokenizer_encoder(definition.value[0])
        for batch in batches:
            texts = batch.column(1)
            for at, ids, edges in coder.encode(texts):
                part = batch.slice(at, len(edges) - 1)
                columns = [part.column(0), pa.LargeListArray.from_arrays(edges, ids.astype(np.int32)).cast(pa.list_(pa.int32()))]
                if offsets:
                    where = [
                        character_offsets(ids[a:b], (t.as_py() or "").encode(), definition.value[1])
                        for a, b, t in zip(edges, edges[1:], part.column(1))
                    ]
                    flat = np.concatenate([*where, np.zeros(0)]).astype(np.int32)
                    columns.append(pa.LargeListArray.from_arrays(edges, flat).cast(pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "offsets"][: len(columns)])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, f"doc_id {kind}, ids array<int>" + ", offsets array<int>" * offsets)


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes of an array of ids, as a binary column; null for null."""
    tokens = read_ranks(ranks_path)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([decode_bytes(x.values.to_numpy(), tokens) if x.is_valid else None for x in lists], pa.binary())

    return decode(ids)
