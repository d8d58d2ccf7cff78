"""Token ids of texts by the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before they look for tokens.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Byte-level vocabularies write a byte as the character of its number if that is visible, else as the
#: next character from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}
SPACE = chr(BYTE_CHARACTERS[ord(" ")])


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes whole texts, without special tokens.

    Byte-level tokenizers never join a token over a space that follows a visible character. Texts without
    other blanks before a space are therefore encoded by the pieces between spaces: each distinct piece of a
    batch once, with the ids of recent pieces at hand. All other texts go to the library whole.
    """

    def __init__(self, definition: str, remembered: int = 300_000):
        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.added = [token["content"] for token in parts.get("added_tokens") or []]
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                         and split.get("use_regex", True) and not parts.get("normalizer")
                         and not any(" " in token for token in self.added))
        self.remembered = remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, by the library alone."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _piece(self, piece: str) -> bytes:
        for token in self.added:
            if token in piece:
                return self.encode(piece).tobytes()
        # The library may know fewer Unicode characters than the pattern above; it decides on unusual ones.
        if not piece.isascii() and not "".join(piece.split()).isprintable():
            return self.encode(piece).tobytes()
        return b"".join([self.parts.get(part) or self._repeated_part(part) for part in SPLIT.findall(piece)])

    def _repeated_part(self, part: str) -> bytes:
        """The ids of a part that is likely to occur in other pieces too, kept at hand."""
        if len(self.parts) >= self.remembered:
            self.parts = {}
        self.parts[part] = self._part(part)
        return self.parts[part]

    def _part(self, part: str) -> bytes:
        return self._tokens(part.encode().decode("latin-1").translate(BYTE_CHARACTERS))

    def _tokens(self, characters: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(characters)]
        return pack(f"={len(ids)}I", *ids)

    def _after_space(self, word: str) -> bytes:
        known = self.older.get(word)
        if known is None:
            if word.isalpha():
                known = self._tokens(SPACE + word) if word.isascii() else self._part(" " + word)
            elif word[:-1].isalpha() and word[-1] in ",.;:!?":
                known = (self.recent.get(word[:-1]) or self._after_space(word[:-1])) + (
                    self.parts.get(word[-1]) or self._repeated_part(word[-1]))
            else:
                known = self._piece(" " + word)
        if len(self.recent) >= self.remembered:
            self.older, self.recent = self.recent, {}
        self.recent[word] = known
        return known

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null is the empty text."""
        texts = texts.fill_null("")
        if not self.by_piece:
            return [self.encode(text) for text in texts.to_pylist()]
        split = pc.split_pattern(texts, " ")
        pieces = split.flatten().dictionary_encode()
        ends = split.offsets.to_numpy() - split.offsets[0].as_py()
        code = pieces.indices.to_numpy().astype(np.int64)
        words = pieces.dictionary.to_pylist()

        # A blank before a space may belong to the same token; such texts are encoded whole.
        blank = np.array([not word or word[-1].isspace() for word in words], bool)[code]
        blank[ends[1:] - 1] = False
        opening = ends[:-1]
        blank[opening] &= np.array([bool(words[i]) for i in code[opening]], bool)
        whole = np.add.reduceat(blank, opening, dtype=np.int64) > 0 if len(opening) else np.zeros(0, bool)

        # The first piece of a text has no space before it.
        first = [self._piece(words[i]) for i in code[opening].tolist()]
        code[opening] = len(words) + np.arange(len(opening))
        recent = self.recent.get
        encoded = [recent(word) or self._after_space(word) for word in words] + first
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        size = sizes[code]
        past = np.cumsum(size)
        at = np.repeat((np.cumsum(sizes) - sizes)[code] - (past - size), size)
        at += np.arange(len(at))
        found = np.split(ids[at], past[ends[1:-1] - 1])
        for i in np.flatnonzero(whole).tolist():
            found[i] = self.encode(texts[i].as_py())
        return found[:len(texts)]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(definition)


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``max_bytes`` of text, or one text if it is longer."""
    size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + max_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end
