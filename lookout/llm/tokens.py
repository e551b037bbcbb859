"""Token ids of whole texts, with a cache of the pieces that texts share.

The tokenizers used here first cut a text into pieces (words, numbers,
punctuation) and encode every piece by itself, and no piece reaches across the
start of a blank.  Natural text repeats most of its words, so Arrow splits the
texts at blanks, distinct words are cut into pieces, and the tokenizer encodes
each piece once per Python worker.  Arrow then puts the ids of a text together.
"""

from __future__ import annotations

import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Which characters go together, restricted to Latin-1, whose classes are the same in every Unicode version.
_SPACES, _LETTERS, _DIGITS, _OTHERS = range(4)
_KINDS = np.full(256, _OTHERS, np.uint8)
_KINDS[[ord(c) for c in " \t\n\r\x0b\x0c\xa0"]] = _SPACES
_KINDS[[c for c in range(256) if chr(c).isalpha()]] = _LETTERS
_KINDS[[ord(c) for c in "0123456789²³¹¼½¾"]] = _DIGITS
_ENDINGS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]  # one piece with the apostrophe before them
# Bytes of characters beyond Latin-1, and separators that not every tokenizer takes for white space.
_BEYOND = np.isin(np.arange(256), [*range(0x1C, 0x20), *range(0xC4, 0x100)])
# A blank between other white space belongs to a longer piece; such texts are encoded whole.
_SPACE = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WIDE_GAP = rf"[{_SPACE}] ([{_SPACE}]|$)"
CACHED_CHARS = 4_000_000  # with their ids some 100 MB per worker
SLICE_BYTES = 4 << 20
# Printable bytes stand for themselves, the others for the characters after Latin-1; 255, never in UTF-8, parts pieces.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_SYMBOLS = np.arange(256, dtype="<u2")
_BYTE_SYMBOLS[_HIDDEN] = 256 + np.arange(len(_HIDDEN))
_BYTE_SYMBOLS[255] = 10


def buffers(values: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Where each string or binary value starts and the last one stops, counted from the first, and all their bytes."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, kind)[values.offset :][: len(values) + 1]
    return offsets - offsets[0], np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]


def piece_starts(chars: np.ndarray, begin: np.ndarray, lower: bool) -> np.ndarray:
    """Where the pieces of words start; ``chars`` are the words' Latin-1 characters and ``begin`` where each word starts.

    Letters, digits and other characters form pieces of their own.  Byte-level
    tokenizers add a blank to the piece after it and keep the last of several
    white spaces apart from those before; lower-case ones take digits singly.
    """
    chars = np.r_[chars, np.zeros(3, np.uint8)]
    kind = _KINDS[chars]
    word = np.zeros(len(chars), bool)
    word[begin] = True
    first = word.copy()
    first[1:] |= kind[1:] != kind[:-1]
    if lower:
        first |= kind == _DIGITS
    else:
        space = kind == _SPACES
        last = np.flatnonzero(space[:-4] & ~space[1:-3] & ~word[1:-3])
        first[last] = True
        first[last[chars[last] == 32] + 1] = False
    quote = np.flatnonzero((chars == 39) & first)
    for ending in _ENDINGS if len(quote) else []:
        hit = quote
        for i, c in enumerate(ending, 1):
            hit = hit[(chars[hit + i] == c) & ~word[hit + i]]
        first[hit + 1] = False
        first[hit + 1 + len(ending)] = True
    return np.flatnonzero(first[:-3])


class PieceEncoder:
    """Encodes texts with one tokenizer file, as the tokenizer itself does, but adds no special tokens.

    A text that names a special token is encoded whole, since that token has an id of its own.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lower = self.tokenizer.normalizer is not None
        self.known: dict[str, int] = {}  # the number of each piece in ``ids``
        self.ids = pa.array([], pa.large_binary())
        self.chars = 0

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, spelled in the symbols that byte-level vocabularies have for bytes."""
        spelled = ["" if p.isspace() else p for p in pieces] if self.lower else pieces
        raw = np.frombuffer(b"\xff".join(map(str.encode, spelled)), np.uint8)
        symbols = _BYTE_SYMBOLS[raw].tobytes().decode("utf-16-le").split("\n")
        merge = self.model.tokenize
        ids = pa.array([array("I", [t.id for t in merge(s)]).tobytes() for s in symbols], pa.large_binary())
        self.known.update(zip(pieces, range(len(self.ids), len(self.ids) + len(pieces))))
        self.ids = pa.concat_arrays([self.ids, ids])
        self.chars += sum(map(len, pieces))

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The place of each piece in ``ids``; if too many are kept, all others are forgotten."""
        if self.chars > CACHED_CHARS:
            kept = [p for p in pieces if p in self.known]
            self.ids = self.ids.take(pa.array([self.known[p] for p in kept], pa.int64()))
            self.known = {p: k for k, p in enumerate(kept)}
            self.chars = sum(map(len, kept))
        found = list(map(self.known.get, pieces))
        if new := [p for p, k in zip(pieces, found) if k is None]:
            self._learn(new)
            found = [self.known[p] if k is None else k for p, k in zip(pieces, found)]
        return np.array(found, np.int64)

    def word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word by itself, as the bytes of 32-bit integers."""
        bounds, raw = buffers(words, np.int32)
        beyond = _BEYOND[raw]
        beyond[1:] |= (raw[1:] == 0x85) & (raw[:-1] == 0xC2)
        if beyond.any():
            odd = np.unique(np.searchsorted(bounds, np.flatnonzero(beyond), "right") - 1)
            whole = pa.array([self.whole(words[int(i)].as_py()) for i in odd], pa.large_binary())
            use = np.arange(len(words))
            use[odd] = len(words) + np.arange(len(odd))
            plain = np.ones(len(words), bool)
            plain[odd] = False
            rest = self.word_ids(pc.if_else(pa.array(plain), words, ""))
            return pa.concat_arrays([rest, whole]).take(pa.array(use))

        text = raw.tobytes().decode()
        text = text.lower() if self.lower else text
        chars = np.frombuffer(text.encode("latin-1"), np.uint8)
        begin = bounds - np.r_[0, np.cumsum(raw & 0xC0 == 0x80)][bounds]  # counted in characters
        start = np.r_[piece_starts(chars, begin, self.lower), len(chars)]
        offsets = (start + np.r_[0, np.cumsum(chars >= 128)][start]).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(start) - 1, pa.py_buffer(offsets), pa.py_buffer(text.encode()))
        coded = pieces.dictionary_encode()
        numbers = self._numbers(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        found = self.ids.take(pa.array(numbers[coded.indices.to_numpy()]))
        stops, ids = buffers(found, np.int64)
        stops = stops[np.searchsorted(start, begin)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(stops), pa.py_buffer(ids)])

    def _slice(self, texts: pa.StringArray, end: int) -> tuple[np.ndarray, np.ndarray]:
        odd = np.zeros(len(texts), bool)
        if not self.lower:
            odd = pc.match_substring_regex(texts, WIDE_GAP).to_numpy(zero_copy_only=False)
        for token in self.special:
            odd = odd | pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        whole = [self.whole(texts[int(i)].as_py()) for i in np.flatnonzero(odd)]
        split = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ") if len(whole) else pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        words, use = coded.dictionary, coded.indices.to_numpy().astype(np.int32)
        first = bounds[:-1]  # the first word of a text has no blank before it
        opening, back = np.unique(use[first], return_inverse=True)
        inner = words if self.lower else pc.binary_join_element_wise("", words, " ")
        known = self.word_ids(pa.concat_arrays([inner, words.take(pa.array(opening))]))
        table = pa.concat_arrays([known, pa.array([*whole, np.array([end], "<u4").tobytes()], pa.large_binary())])
        use[first] = len(words) + back
        use[first[odd]] = len(known) + np.arange(len(whole))
        use = np.insert(use, bounds[1:], len(table) - 1)
        stops, ids = buffers(table.take(pa.array(use)), np.int64)
        return ids.view("<u4"), stops[bounds[1:] + np.arange(1, len(texts) + 1)] // 4

    def encode(self, texts: pa.Array, end: int):
        """Yield ``first text, ids, ends``: the ids of a run of texts, each closed by id ``end``, and where each stops.

        A null text counts as empty.  Runs hold a few megabytes of text, or one longer text.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else []
        i = 0
        while i < len(texts):
            before = size[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
            ids, ends = self._slice(texts.slice(i, j - i), end)
            yield i, ids, ends
            i = j


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and file, kept between tasks."""
    return PieceEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
