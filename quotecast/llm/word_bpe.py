"""Byte-pair encoding with word ends, computed prefix by prefix.

Merging byte pairs in order of rank gives every prefix of a word exactly one
last token: the only vocabulary entry that ends the prefix and is compatible
with the last token of what stands before it.  An automaton over the
vocabulary lists, for each prefix, the entries that are suffixes of it; two
tokens are compatible when no merge would ever cross the border between them.
So a word takes one pass and its ids are read off by following the last tokens
back.  The time grows with the length of the word only, however long it is.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotecast.llm.common import WORD_REGEX, text_of

# Texts repeat their words; each worker remembers this many of them.
REMEMBERED_WORDS = 1 << 18
REMEMBERED_PAIRS = 1 << 18
REMEMBERED_LENGTH = 64
# Rows that are worked on as Python objects at once.
SLICE = 256
# Letters without a rule of their own in composition or case, and marks that may end a word.
PLAIN_LETTERS = "".join(c for c in map(chr, range(0x130)) if c.isalpha())
END_MARKS = ".,;:!?"
# Bytes that the vocabulary spells as other letters: white space, controls and the soft hyphen, in order.
SPELLED_BYTES = {b: 0x100 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
# Added to the last letter of a word, which has tokens of its own.
WORD_END = 0x1000


class Merges:
    """A vocabulary in which every token but the single letters is made by one merge of two others."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], end_of_word: str):
        import ahocorasick

        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, int] = {}
        spelled = {i: t if len(t) == 1 else chr(ord(t[0]) + WORD_END)
                   for t, i in vocabulary.items() if len(t.removesuffix(end_of_word)) == 1}
        self.made |= dict.fromkeys(spelled, -1)
        usable = set(spelled)
        for rank, (left, right) in enumerate(merges):
            token, pair = vocabulary[left + right], (vocabulary[left], vocabulary[right])
            if token in self.made or rank <= max(self.made.get(p, rank) for p in pair):
                raise ValueError(f"{left + right!r} is made by two merges or before its parts")
            self.parts[token], self.rank[pair], self.made[token] = pair, rank, rank
            spelled[token] = spelled[pair[0]] + spelled[pair[1]]
            # Other merges may always come before this one; then the token never appears.
            if usable.issuperset(pair) and self._border_stays(*pair, rank):
                usable.add(token)
        self.length = {i: len(s) for i, s in spelled.items()}
        self.suffixes = ahocorasick.Automaton()
        for i in usable:
            self.suffixes.add_word(spelled[i], (i, len(spelled[i])))
        self.suffixes.make_automaton()
        self.compatible: dict[int, bool] = {}  # by both tokens in one number

    def _border_stays(self, left: int, right: int, until: int) -> bool:
        """Whether no merge of a rank below ``until`` joins the end of ``left`` with the start of ``right``.

        Goes back in time from the finished tokens to their letters.  The two
        tokens at the border exist side by side until the first of them is
        merged into a larger one; of two equal merges, the left one comes first.
        """
        left_gone, right_gone = until, until - 1
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_gone and rank <= right_gone:
                return False
            if self.made[left] > self.made[right]:
                left_gone, left = self.made[left], self.parts[left][1]
            elif right in self.parts:
                right_gone, right = self.made[right], self.parts[right][0]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """The ids of a word given in the vocabulary's letters."""
        letters = word[:-1] + chr(ord(word[-1]) + WORD_END)
        compatible = self.compatible
        if len(compatible) > REMEMBERED_PAIRS:
            compatible.clear()
        last: list[int | None] = [None] * len(letters)
        for at, (token, length) in self.suffixes.iter(letters):
            if last[at] is None:
                if length <= at:
                    pair = last[at - length] << 32 | token
                    fits = compatible.get(pair)
                    if fits is None:
                        fits = compatible[pair] = self._border_stays(pair >> 32, token, len(self.rank))
                    if not fits:
                        continue
                last[at] = token
        ids, at = [], len(letters) - 1
        while at >= 0:
            ids.append(last[at])
            at -= self.length[last[at]]
        return ids[::-1]


def _in_bytes(text: str) -> str:
    """The text's UTF-8 bytes as the vocabulary spells them: those that print as themselves, others from U+0100 on."""
    return text if text.isascii() else text.encode().decode("latin-1").translate(SPELLED_BYTES)


class _Remembered(dict):
    """Results of ``encode`` by string, worked out when first asked for; starts anew when full."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, string: str) -> bytes:
        ids = self.encode(string)
        if len(string) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[string] = ids
        return ids


class WordBpe:
    """Encodes texts with a tokenizer file whose model is a :class:`Merges` vocabulary, and decodes them.

    The file's own rules for letters and word borders are applied to one
    stretch between white space at a time, which they never look across.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        if rules["decoder"] or rules["post_processor"]:
            raise ValueError(f"{path} has rules for decoding or special tokens that are not supported")
        library, model = Tokenizer.from_file(path), rules["model"]
        normal, split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        names = re.compile(f"({'|'.join(map(re.escape, added))})") if added else re.compile("(?!)()")
        self.tokens = {i: t for t, i in (model["vocab"] | added).items()}

        # Most stretches are a word of plain letters and at most one mark.  Where the rules only lower the letters'
        # case and set the mark apart, these need no further look at the rules.
        plain = [word for word, _ in split(normal(PLAIN_LETTERS + END_MARKS))] == [*map(_in_bytes, (PLAIN_LETTERS.lower(), END_MARKS))]

        def of_word(word: str) -> bytes:
            return array("i", merges.encode(word)).tobytes()

        def of_stretch(stretch: str) -> bytes:
            word, mark = (stretch[:-1], stretch[-1]) if stretch[-1] in END_MARKS else (stretch, "")
            if plain and word.isalpha() and max(word) <= PLAIN_LETTERS[-1]:
                return words[_in_bytes(word.lower())] + (words[mark] if mark else b"")
            ids = []
            for part in names.split(stretch):
                if part in added:
                    ids.append(array("i", [added[part]]).tobytes())
                elif part:
                    ids += [words[word] for word, _ in split(normal(part))]
            return b"".join(ids)

        words, self._stretches = _Remembered(of_word), _Remembered(of_stretch)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._stretches.__getitem__, re.findall(WORD_REGEX, text))), np.intc)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' own spellings with a space between them; unknown ids are left out."""
        return " ".join([t for t in map(self.tokens.get, ids) if t is not None])


@lru_cache(maxsize=1)  # a worker process loads the vocabulary once, not in every task
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def _in_slices(values: pa.Array, kind: pa.DataType, change: Callable[[pa.Scalar], object]) -> pa.Array:
    """``change`` applied to every value, a few at a time, so that only they are held as Python objects."""
    slices = [pa.array(map(change, values.slice(at, SLICE)), kind) for at in range(0, len(values), SLICE)]
    return pa.concat_arrays(slices) if slices else pa.array([], kind)


def token_ids(text: str | Column, path: str) -> Column:
    """The ids of each text as an array; null and empty texts have none.

    ``path`` names the tokenizer file, which must exist on every executor.
    Added tokens are single ids wherever a text spells them out.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = word_bpe(path)
        return _in_slices(texts, pa.list_(pa.int32()), lambda t: bpe.encode(t.as_py()))

    return encode(text_of(text))


def decoded(ids: str | Column, path: str) -> Column:
    """The text that the tokenizer file gives for each array of ids; null for null."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        bpe = word_bpe(path)
        return _in_slices(lists, pa.string(), lambda i: bpe.decode(i.values.to_pylist()) if i.is_valid else None)

    return decode(ids)


def round_trip(text: str | Column, path: str) -> Column:
    """struct of ``ids`` and what they are ``decoded`` to, from one Python worker per task instead of two."""
    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = word_bpe(path)
        ids = _in_slices(texts, pa.list_(pa.int32()), lambda t: bpe.encode(t.as_py()))
        return pa.StructArray.from_arrays([ids, _in_slices(ids, pa.string(), lambda i: bpe.decode(i.values.to_pylist()))],
                                          ["ids", "decoded"])

    return both(text_of(text))
