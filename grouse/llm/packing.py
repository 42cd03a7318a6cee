"""Pack tokenised examples into training sequences under several limits at once.

A sequence has room for a number of tokens, of segments and of loss-bearing tokens.
It is filled by the dot-product heuristic for vector bin packing (Panigrahy et al.,
Heuristics for Vector Bin Packing, 2011): of all waiting examples that fit, the one
whose needs point most in the direction of the room left goes in next. When none fits
whole, the longest is cut to fill the gap. Each task packs the documents it reads,
``WINDOW`` at a time, so there is no shuffle and only the last sequence of a task has
padding, unless another limit than the tokens is reached first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from grouse.llm.pieces import tokenizer_encoder

WINDOW = 2048


def pack(tokens: np.ndarray, prompts: np.ndarray, limits: tuple[int, int, int], last: bool = True) -> tuple[list[list[tuple[int, int, int]]], dict[int, int]]:
    """Sequences as lists of ``(example, start, length)``, and what waits: example -> start.

    ``tokens`` are the examples' lengths; the first ``prompts`` of them bear no loss.
    ``limits`` are those on tokens, segments and loss-bearing tokens. Unless ``last``,
    packing stops when the waiting examples no longer fill a sequence.
    """
    limit = np.array(limits, float)
    begin = np.zeros(len(tokens), np.int64)
    waiting = np.flatnonzero(tokens > 0)
    left = int(tokens.sum())
    sequences = []
    while len(waiting) and (last or left >= limits[0]):
        room, sequence = np.array(limits), []
        while room.min() > 0 and len(waiting):
            rest = tokens[waiting] - begin[waiting]
            loss = np.minimum(rest, tokens[waiting] - prompts[waiting])
            need = np.stack([rest, np.ones_like(rest), loss], axis=1)
            fits = (need <= room).all(axis=1)
            if fits.any():
                at = int(np.argmax(np.where(fits, (need / limit) @ (room / limit), -1.0)))
                take = int(rest[at])
            else:
                at = int(np.argmax(rest))
                take = int(min(room[0], rest[at] - loss[at] + room[2], rest[at]))
            one = int(waiting[at])
            sequence.append((one, int(begin[one]), take))
            room = room - [take, 1, max(0, take - max(0, int(rest[at] - loss[at])))]
            begin[one] += take
            left -= take
            if begin[one] == tokens[one]:
                waiting = np.delete(waiting, at)
        sequences.append(sequence)
    return sequences, {int(i): int(begin[i]) for i in waiting}


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    max_tokens: int = 2048,
    max_segments: int = 1024,
    max_loss_tokens: int | None = None,
) -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and pack them: one row per piece placed.

    ``tokenizer`` is the path of a definition file of the ``tokenizers`` library. A text
    in ``prompt_col`` comes before the text of its row and bears no loss. Columns:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``prompt_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text is its end id alone; repeated rows are packed each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer_encoder(definition.value)
        context = TaskContext.get()
        sequence_id = (context.partitionId() if context else 0) << 32
        names: list = []
        ids: list[np.ndarray] = []
        spent: list[int] = []
        prompts: list[int] = []

        def placed(last: bool) -> pa.RecordBatch:
            nonlocal sequence_id, names, ids, spent, prompts
            size = np.array([len(x) for x in ids]) - np.array(spent)
            sequences, rest = pack(size, np.maximum(0, np.array(prompts) - np.array(spent)), limits, last)
            rows = []
            for sequence in sequences:
                offset = 0
                for one, start, length in sequence:
                    start += spent[one]
                    rows.append((names[one], start, length, ids[one][start : start + length].tobytes(), len(ids[one]), prompts[one], sequence_id, offset))
                    offset += length
                sequence_id += 1
            spent = [spent[i] + start for i, start in rest.items()]
            names, ids, prompts = ([x[i] for i in rest] for x in (names, ids, prompts))
            columns = zip(*rows) if rows else [[]] * 8
            kinds = [name_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=fields)

        name_type = None
        for batch in batches:
            name_type = batch.schema.field(0).type
            heads = [x for _, flat, edges in coder.encode(batch.column(2)) for x in np.split(flat, edges[1:-1])] if prompt_col else None
            for at, flat, edges in coder.encode(batch.column(1)):
                for i, (a, b) in enumerate(zip(edges, edges[1:]), at):
                    head = heads[i] if heads else flat[:0]
                    names.append(batch.column(0)[i].as_py())
                    ids.append(np.concatenate([head, flat[a:b], [end_id]]).astype("<u4"))
                    spent.append(0)
                    prompts.append(len(head))
                    if len(ids) >= WINDOW:
                        yield placed(last=False)
            # Before the next batch is read, or two are held at a time.
            del batch
        if ids:
            yield placed(last=True)

    fields = ["doc_id", "start", "length", "ids", "doc_tokens", "prompt_tokens", "sequence_id", "offset"]
    kind = dict(docs.dtypes)[id_col]
    schema = f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, prompt_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(id_col, text_col, *([prompt_col] if prompt_col else [])).mapInArrow(run, schema)
