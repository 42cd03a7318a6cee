"""Tokenise whole Arrow batches, encoding each distinct piece of text once.

Byte-pair encoders split a text by a pattern first and never merge across the split.
Texts can therefore be cut before white space without changing their ids, and as a
batch holds few distinct pieces, the tokenizer sees each of them once; the ids of the
texts are then gathered with NumPy.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Text encoded at a time, and pieces kept between batches; both bound a worker's memory.
SLICE_BYTES = 1_000_000
KEPT_PIECES = 200_000

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
#: First bytes of characters that are surely not white space in any script.
_SOLID = np.isin(np.arange(256), [*range(33, 127), *(b for b in range(0xC3, 0xF5) if b not in (0xE1, 0xE2, 0xE3))])


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 ``data`` where pieces begin; ``starts`` are those where texts do.

    A piece may begin at a space before a solid character (the split pattern gives that
    space to the word), at white space after a solid character, at an ASCII mark after a
    letter and at a letter after such a mark other than an apostrophe. Inside longer runs
    of white space there is no cut, as the pattern looks ahead there.
    """
    cut = np.zeros(len(data) + 1, bool)
    solid_next = _SOLID[data[1:]]
    solid_next[starts[(starts > 0) & (starts < len(data))] - 1] = False
    cut[:-2] = (data[:-1] == 32) & solid_next
    mark, letter = _MARK[data], _LETTER[data]
    latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter_ends = letter.copy()
    letter_ends[1:] |= latin
    letter[:-1] |= latin
    cut[1:-1] |= _SPACE[data[1:]] & _SOLID[data[:-1]] & (data[:-1] < 128)
    cut[1:-1] |= mark[1:] & letter_ends[:-1]
    cut[1:-1] |= letter[1:] & mark[:-1] & (data[:-1] != 39)
    cut[starts] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def runs(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions ``first[i], first[i] + 1, ...``, ``length[i]`` of them for each ``i``, in one array."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - length), length)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, take
    the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(others)) for b in range(256)}


def give_back_memory() -> None:
    """Return freed memory to the system: Spark reuses its Python workers, which otherwise keep what earlier tasks took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


class PieceEncoder:
    """Encodes texts with ``encode``, a function from a list of strings to their lists of ids.

    ``starts`` finds where pieces begin, as :func:`piece_starts` does. Make one for each task: Spark
    reuses its Python workers, and what an encoder keeps should not outlive the task.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], starts: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_starts):
        give_back_memory()
        self._encode, self._starts = encode, starts
        self._place: dict[str, int] = {}
        self._first, self._length, self._seen = (np.zeros(0, np.int64) for _ in range(3))
        self._ids = np.zeros(0, np.uint32)

    def _forget_rare(self) -> None:
        """Keep the quarter of all pieces that most slices held; most others are never seen again."""
        keep = np.sort(np.argsort(-self._seen, kind="stable")[: KEPT_PIECES // 4])
        pieces = list(self._place)
        self._place = {pieces[i]: n for n, i in enumerate(keep.tolist())}
        self._ids = self._ids[runs(self._first[keep], self._length[keep])]
        self._length, self._seen = self._length[keep], self._seen[keep] // 2
        self._first = np.cumsum(self._length) - self._length

    def _places(self, pieces: list[str]) -> np.ndarray:
        if len(self._place) > KEPT_PIECES:
            self._forget_rare()
        if new := [p for p in pieces if p not in self._place]:
            lists = self._encode(new)
            length = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter((i for x in lists for i in x), np.uint32, length.sum())
            self._place.update(zip(new, range(len(self._first), len(self._first) + len(new))))
            self._first = np.concatenate([self._first, len(self._ids) + np.cumsum(length) - length])
            self._length = np.concatenate([self._length, length])
            self._seen = np.concatenate([self._seen, np.zeros(len(new), np.int64)])
            self._ids = np.concatenate([self._ids, ids])
        place = np.fromiter(map(self._place.__getitem__, pieces), np.int64, len(pieces))
        self._seen[place] += 1
        return place

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slices of ``texts`` in order: index of the first text, all ids, and where each text's ids begin and end.

        A null text has no ids.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return
        bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
            edges = bounds[at : end + 1] - bounds[at]
            if not edges[-1]:
                yield at, np.zeros(0, np.uint32), np.zeros(end - at + 1, np.int64)
                at = end
                continue
            whole = pa.py_buffer(texts.buffers()[2]).slice(int(bounds[at]), int(edges[-1]))
            cuts = self._starts(np.frombuffer(whole, np.uint8), edges[:-1])
            offsets = pa.py_buffer(np.append(cuts, edges[-1]).astype(np.int64))
            coded = pa.Array.from_buffers(pa.large_string(), len(cuts), [None, offsets, whole]).dictionary_encode()
            place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            length = self._length[place]
            ids = self._ids[runs(self._first[place], length)]
            yield at, ids, np.concatenate([[0], np.cumsum(length)])[np.searchsorted(cuts, edges)]
            at = end


def tokenizer_encoder(definition: str) -> PieceEncoder:
    """Encoder for a tokenizer of the ``tokenizers`` library, given as its JSON text.

    No special tokens are added, and their names in a text are ordinary text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, split, normal = tokenizer.model, tokenizer.pre_tokenizer, tokenizer.normalizer
    lowers = normal is not None and normal.normalize_str("A") == "a"
    letters = byte_characters()
    space = split.pre_tokenize_str(" a")[0][0][:-1]

    def encode_piece(piece: str) -> list[int]:
        # A plain word is one unit of the split pattern, so it can go straight to the model.
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
            word = word.lower() if lowers else word
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(letters)
            return [t.id for t in model.tokenize((space if piece[0] == " " else "") + word)]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return PieceEncoder(lambda pieces: [encode_piece(p) for p in pieces])
