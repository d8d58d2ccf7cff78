"""Exact token counts of every prefix of a text.

A byte-pair encoding is the only sequence of tokens of which every two neighbours are encoded as these two. So
the last token of each prefix of a word follows from the last tokens of the shorter ones: a dynamic program
over the word's prefixes, without encoding any of them again. The counts of all prefixes are stored with the
text. They tell how many tokens a cut text has, and where to cut it to keep within a budget.

This module is for tokenizers that split a text into words at white space, drop it, and mark the last
character of each word, for example by ``</w>``.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm.batches import add_columns
from postlens.llm.tokens import BYTE_CHARACTERS

BLANKS = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

#: How the tokenizer splits plain ASCII text, lower-cased and without blanks. It splits all other text itself.
ASCII_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

MARKS = ",.;:!?"
#: Letters up to this one have one lower-case form of one character, and no marks of their own.
LAST_SIMPLE_LETTER = "ÿ"

#: Lengths of the starts of words that are kept at hand, as many words share them.
STEMS = (3, 5, 7)

#: Length of the endings of prefixes whose possible last tokens are kept at hand.
ENDING = 4

#: The count of a prefix that ends inside a character written as several.
NO_PLACE = -(1 << 30)


class PrefixCounter:
    """Counts the tokens of every prefix of a text by a tokenizer's definition.

    Up to ``remembered`` pieces, words, prefixes and pairs of tokens are kept at hand.
    """

    def __init__(self, definition: str, remembered: int = 400_000):
        parts = json.loads(definition)
        model = parts["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = model["end_of_word_suffix"]
        self.special = [token["content"] for token in parts.get("added_tokens") or []]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.order = {pair: i for i, pair in enumerate(pairs)}
        #: The merge that makes each token, and its parts. Single characters come before all merges.
        self.made = dict.fromkeys(model["vocab"], (-1, "", "")) | {a + b: (i, a, b) for i, (a, b) in enumerate(pairs)}
        self.tokens = list(model["vocab"])
        number = {token: i for i, token in enumerate(self.tokens)}
        #: For the characters of each token, its number if the word goes on and if the word ends; -1 for no token.
        self.forms = {characters: (number.get(characters, -1), number.get(characters + self.end, -1))
                      for characters in (token.removesuffix(self.end) for token in self.tokens)}
        #: The lengths of longer tokens with the same last ``ENDING`` characters.
        self.longer: dict[str, set[int]] = {}
        for characters in self.forms:
            if len(characters) > ENDING:
                self.longer.setdefault(characters[-ENDING:], set()).add(len(characters))
        self.remembered = remembered
        self.apart: dict[int, bool] = {}
        self.endings: dict[str, list[tuple[int, tuple[int, int] | None]]] = {}
        self.stems: dict[str, tuple[tuple[int, int, int], ...]] = {}
        self.words: dict[str, list[int]] = {}
        self.pieces: dict[str, bytes] = {}
        self.character = lru_cache(100_000)(self.tokenizer.normalizer.normalize_str)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens are encoded as they are, so that no merge joins them.

        Goes back in time: as long as two symbols meet at the border, a merge of them must not come before the
        ones that took them into their tokens. Of equal merges the left one comes first.
        """
        taken_left = taken_right = len(self.order)
        while True:
            merge = self.order.get((left, right), taken_left)
            if merge < taken_left and merge <= taken_right:
                return False
            (made_left, _, last), (made_right, first, _) = self.made[left], self.made[right]
            if made_left > made_right:
                left, taken_left = last, made_left
            elif made_right >= 0:
                right, taken_right = first, made_right
            else:
                return True

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens, given by number, stay apart; keeps the answer at hand."""
        if len(self.apart) >= self.remembered:
            self.apart.clear()
        known = self.apart[left * len(self.tokens) + right] = self._stay_apart(self.tokens[left], self.tokens[right])
        return known

    def _last_tokens(self, ending: str) -> list[tuple[int, tuple[int, int] | None]]:
        """The lengths of tokens that a prefix with this ending may end in, the greatest first, with their numbers.

        The numbers of tokens longer than the ending depend on what is before it, so they are None.
        """
        if len(self.endings) >= self.remembered:
            self.endings.clear()
        found = [(size, None) for size in sorted(self.longer.get(ending, ()), reverse=True)]
        found += [(len(ending) - at, self.forms[ending[at:]]) for at in range(len(ending)) if ending[at:] in self.forms]
        self.endings[ending] = found
        return found

    def _extend(self, word: str, found: list[tuple[int, int, int]]) -> None:
        """Add to ``found``, which covers the shorter prefixes of a word, what holds for the others."""
        forms, endings, apart, width = self.forms, self.endings, self.apart, len(self.tokens)
        for past in range(len(found), len(word) + 1):
            last = opened = closed = 0
            ending = word[past - ENDING:past] if past > ENDING else word[:past]
            for size, form in endings.get(ending) or self._last_tokens(ending):
                start = past - size
                if form is None:
                    form = forms.get(word[start:past]) if start >= 0 else None
                    if form is None:
                        continue
                before, done, _ = found[start]
                going_on, ends = form
                if not opened and going_on >= 0:
                    stay = apart.get(before * width + going_on) if start else True
                    if self._neighbours(before, going_on) if stay is None else stay:
                        last, opened = going_on, done + 1
                if not closed and ends >= 0:
                    stay = apart.get(before * width + ends) if start else True
                    if self._neighbours(before, ends) if stay is None else stay:
                        closed = done + 1
                if opened and closed:
                    break
            else:
                raise ValueError(f"the tokenizer has no token for {word[past - 1]!r}")
            found.append((last, opened, closed))

    def word_prefixes(self, word: str) -> list[int]:
        """The tokens of each prefix of a word, from one character on, when the word ends there."""
        # For each prefix: its last token and number of tokens if the word goes on, and their number if it ends.
        found = [(0, 0, 0)]
        for size in STEMS:
            if size > len(word):
                break
            stem = word[:size]
            known = self.stems.get(stem)
            if known is None:
                self._extend(stem, found)
                if len(self.stems) >= self.remembered:
                    self.stems.clear()
                self.stems[stem] = tuple(found)
            else:
                found = list(known)
        self._extend(word, found)
        return [closed for _, _, closed in found[1:]]

    def _word(self, word: str) -> list[int]:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= self.remembered:
                self.words.clear()
            if len(word) > 1 and word[0] == "'" and word[1].isalpha():
                # A shorter form of 're or 'll is an apostrophe and a word.
                found = [1, *(1 + n for n in self.word_prefixes(word[1:]))]
                found[-1] = self.word_prefixes(word)[-1]
            else:
                found = self.word_prefixes(word)
            self.words[word] = found
        return found

    def _letters(self, word: str) -> list[int]:
        """The tokens of each prefix of a word of lower-case Latin letters, from one letter on."""
        if word.isascii():
            return self._word(word)
        data = word.encode()
        counts = self._word(data.decode("latin-1").translate(BYTE_CHARACTERS))
        # A byte that another one of the same letter follows is no place to cut.
        return [n for n, after in zip(counts, [*data[1:], 0]) if after & 0xC0 != 0x80]

    def _unblanked(self, part: str) -> list[int]:
        """The tokens of each prefix of a part without blanks or special tokens, the empty one first."""
        counts = [0]
        if part.isascii():
            for word in ASCII_WORDS.findall(part.lower().translate(BYTE_CHARACTERS)):
                done = counts[-1]
                counts += [done + n for n in self._word(word)]
            return counts
        # What a character becomes may depend on the marks after it.
        units = list(part) if unicodedata.is_normalized("NFC", part) else regex.findall(r"\X", part)
        normal = [self.character(unit) for unit in units]
        if "".join(normal) != self.tokenizer.normalizer.normalize_str(part):
            units, normal = [part], [self.tokenizer.normalizer.normalize_str(part)]
        by_byte = [0]
        for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("".join(normal)):
            done = by_byte[-1]
            by_byte += [done + n for n in self._word(word)]
        at = 0
        for unit, text in zip(units, normal):
            at += len(text.encode())
            counts += [NO_PLACE] * (len(unit) - 1) + [by_byte[at]]
        return counts

    def _piece(self, piece: str) -> bytes:
        """The tokens of each prefix of a piece between spaces, the empty one first, as 32-bit integers."""
        # Most pieces are a word, or a word and a mark, which is a token.
        marked = piece[-1:] in MARKS
        word = piece[:-1] if marked else piece
        if word.isalpha() and max(word) <= LAST_SIMPLE_LETTER:
            counts = self._letters(word.lower())
            return array("i", [0, *counts, counts[-1] + 1] if marked else [0, *counts]).tobytes()
        counts, start = [0], 0
        while start < len(piece):
            found = min(((at, token) for token in self.special if (at := piece.find(token, start)) >= 0), default=None)
            past = found[0] + len(found[1]) if found else len(piece)
            done = counts.pop()
            # A special token that isn't complete is plain text.
            at = start
            for blank in [*BLANKS.finditer(piece, start, past), None]:
                end = blank.start() if blank else past
                counts += [done + n for n in self._unblanked(piece[at:end])]
                if blank:
                    done = counts[-1]
                    counts += [done] * (blank.end() - blank.start() - 1)
                    at = blank.end()
            if found:
                counts[-1] = counts[found[0]] + 1
            start = past
        return array("i", counts).tobytes()

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The counts of all prefixes of all texts, the empty ones first, and how many each text has."""
        # A line feed is a blank like a space, so both may end a piece.
        lists = [(text or "").replace("\n", " ").split(" ") for text in texts]
        pieces = list(chain.from_iterable(lists))
        encoded = list(map(self.pieces.get, pieces))
        for i, found in enumerate(encoded):
            if found is None:
                piece = pieces[i]
                found = self.pieces.get(piece)
                if found is None:
                    if len(self.pieces) >= self.remembered:
                        self.pieces.clear()
                    found = self.pieces[piece] = self._piece(piece)
                encoded[i] = found
        counts = np.frombuffer(b"".join(encoded), np.int32)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        # Each piece goes on from the total of those before it in its text.
        past = np.cumsum(sizes)
        total = np.cumsum(counts[past - 1], dtype=np.int64)
        before = total - counts[past - 1]
        number = np.fromiter(map(len, lists), np.int64, len(lists))
        first = np.cumsum(number) - number
        before -= np.repeat(before[first], number)
        return counts + np.repeat(before, sizes).astype(np.int32), np.add.reduceat(sizes, first) if len(first) else number


@lru_cache(maxsize=1)
def shared_counter(definition: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker."""
    return PrefixCounter(definition)


def add_prefix_counts(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "prefix_tokens",
                      slice_characters: int = 4 << 20) -> DataFrame:
    """``docs`` with ``out``: element i is the number of tokens of the first i characters of the whole text.

    Special tokens in a text count as the library counts them. An element is null if the text can't be cut
    there, inside a character that is written as several. Null texts are empty, so they have one element, 0. A
    column of ``docs`` that is named like ``out`` is replaced. ``tokenizer`` is a definition from
    ``read_tokenizer``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        counter, texts, arrays = shared_counter(definition.value), batch.column(text).to_pylist(), []
        past = np.cumsum([len(value or "") for value in texts])
        start = 0
        while start < len(texts):
            before = past[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(past, before + slice_characters, "right")))
            counts, sizes = counter.count(texts[start:end])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(offsets, pa.array(counts, mask=counts < 0)))
            start = end
        return [pa.concat_arrays(arrays) if arrays else pa.array([], pa.list_(pa.int32()))]

    return add_columns(docs, run, f"`{out}` array<int>")


def token_count(prefixes: Column) -> Column:
    """The number of tokens of a whole text."""
    return F.element_at(prefixes, -1)


def tokens_within(prefixes: Column, characters: Column) -> Column:
    """The number of tokens of the first ``characters`` characters; null past the end of the text."""
    return F.get(prefixes, characters)


def longest_prefix(prefixes: Column, max_tokens: int) -> Column:
    """The most characters from the start of a text that have at most ``max_tokens`` tokens."""
    return F.array_max(F.transform(prefixes, lambda n, i: F.when(n <= max_tokens, i)))
