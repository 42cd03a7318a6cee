"""Token ids on disk in as few bits as the vocabulary needs.

A token table is a Parquet folder. Each row is one block of consecutive documents:

=============  =====================================================================
``part``       number of the file's range of document ids, ascending
``block``      number of the block in its part, from 0
``before``     ids in the part before the block
``width``      bits per id: the least that hold the largest id of the vocabulary
``doc_ids``    ids of the block's documents, ascending
``offsets``    where each document begins in the block, counted in token ids; one more for the end
``payload``    the ids, ``width`` bits each, lowest bit first, packed without gaps
=============  =====================================================================

A document's ids begin at bit ``offsets[i] * width`` of its block, so any of them can be
read alone. Spark writes and reads the blocks, so they may lie in any store it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grouse.llm.pieces import tokenizer_encoder

BLOCK_IDS = 1 << 18


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(payload: bytes, width: int, first: int, last: int) -> np.ndarray:
    """The ids from ``first`` up to ``last`` (exclusive) of a block, as unsigned 32-bit numbers."""
    low, high = first * width, last * width
    data = np.frombuffer(payload, np.uint8)[low // 8 : -(-high // 8)]
    if width in (8, 16, 32):
        return data.view(f"<u{width // 8}").astype("<u4")
    bits = np.unpackbits(data, bitorder="little")[low % 8 : low % 8 + high - low].reshape(-1, width)
    whole = np.zeros((len(bits), 32), np.uint8)
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").reshape(-1)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text, each ended by ``end_id``, to the new token table ``path``.

    Documents lie in ascending order of their id, null ids first, equal ids by text.
    A null or empty text is its end id alone. ``tokenizer`` is the path of a definition
    file of the ``tokenizers`` library.
    """
    with open(tokenizer, encoding="utf-8") as file:
        text = file.read()
    width = max(end_id, Tokenizer.from_str(text).get_vocab_size() - 1).bit_length()
    definition = docs.sparkSession.sparkContext.broadcast(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer_encoder(definition.value)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        held: list[np.ndarray] = []

        def written() -> pa.RecordBatch:
            nonlocal block, before, names, held
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in held])])
            row = {"part": part, "block": block, "before": before, "width": width, "doc_ids": names, "offsets": offsets.tolist(), "payload": pack_bits(np.concatenate(held), width)}
            block, before, names, held = block + 1, before + int(offsets[-1]), [], []
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for at, ids, edges in coder.encode(batch.column(1)):
                names_here = batch.column(0).slice(at, len(edges) - 1).to_pylist()
                for name, a, b in zip(names_here, edges, edges[1:]):
                    names.append(name)
                    held.append(np.append(ids[a:b], np.uint32(end_id)))
                    size += b - a + 1
                    if size >= BLOCK_IDS:
                        yield written()
                        size = 0
        if held:
            yield written()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("payload", pa.binary())])
    ordered = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(run, "part int, block int, before bigint, width int, doc_ids array<bigint>, offsets array<bigint>, payload binary")
    blocks.write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Of the whole table, only one
    number per part passes through the driver.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.max(F.col("before") + F.element_at("offsets", -1))).sort("part").collect()
    first = dict(zip([part for part, _ in sizes], np.cumsum([0, *(n for _, n in sizes)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, width, names, offsets, payload in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack_bits(payload, width, 0, offsets[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64()),
                        pa.array(np.array(offsets[:-1]) + first[part] + before, pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.select("part", "before", "width", "doc_ids", "offsets", "payload").mapInArrow(run, "doc_id bigint, start bigint, ids binary")
