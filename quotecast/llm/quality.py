"""Quality rules as a cascade: the rule that rejects most for its cost runs first.

Every text is measured once.  The rules then run one after the other until one
rejects the text, so their order decides the cost but never the verdict.  The
order comes from a bounded sample, on which each rule's running time and share
of rejected texts are measured.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import text_of

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Texts that costs and rejections are estimated on at most.
SAMPLE_TEXTS = 300

_LETTERS = bytes(c for c in range(256) if c >= 128 or chr(c).isalpha())
_MIX = np.random.default_rng(3).integers(1, 2**63, REPEAT_WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)


class Facts:
    """What the rules ask about a text; costly facts are worked out when first asked for."""

    def __init__(self, text: str):
        self.text = text
        self.data = text.encode("utf-8", "surrogatepass")
        self.words = self.data.split()  # bytes split on ASCII white space only
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(self.text.count(c) for c in SPACES)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.data.count(c.encode()) for c in SYMBOLS)

    @cached_property
    def worded_lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.worded_lines) - len(set(self.worded_lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of 8 words found at least twice in the text."""
        n = self.n_words - REPEAT_WINDOW + 1
        if n < 2:
            return 0
        words = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        windows = sum(words[i:i + n] * _MIX[i] for i in range(REPEAT_WINDOW))
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return 0
        edge = np.zeros(self.n_words + 1, np.int64)
        starts = np.flatnonzero(np.isin(windows, twice))
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + REPEAT_WINDOW, -1)
        return int((np.cumsum(edge) > 0).sum())

    @cached_property
    def base_failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Facts], bool]


def _odd_word_length(f: Facts) -> bool:
    return not 2 * f.n_words <= f.word_chars <= 20 * f.n_words


def _many_symbols(f: Facts) -> bool:
    return 10 * f.n_symbols > 3 * f.n_words


def _repeated_lines(f: Facts) -> bool:
    return 10 * f.n_dup_lines > 6 * len(f.worded_lines)


def _stuttering(f: Facts) -> bool:
    """More than a fifth of the words repeat the word before them."""
    return 5 * sum(map(eq, f.words, f.words[1:])) > f.n_words


def _few_letters(f: Facts) -> bool:
    letters = len(f.data) - len(f.data.translate(None, _LETTERS))
    return 10 * letters < 6 * (len(f.data) - f.data.count(b" "))


def _compressible(f: Facts) -> bool:
    return 10 * len(zlib.compress(f.data, 1)) < len(f.data)


RULES = (
    Rule("odd_word_length", _odd_word_length),
    Rule("many_symbols", _many_symbols),
    Rule("repeated_lines", _repeated_lines),
    Rule("stuttering", _stuttering),
    Rule("few_letters", _few_letters),
    Rule("compressible", _compressible),
)


def cascade_order(texts: Sequence[str], rules: Sequence[Rule] = RULES) -> tuple[Rule, ...]:
    """Rules by rejected texts per second on a sample; of those that reject nothing, the cheapest first."""
    def worth(rule: Rule) -> tuple[float, float]:
        facts = [Facts(t) for t in texts]  # anew, so that each rule pays for the facts it needs
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, facts))
        cost = max(1e-9, time.perf_counter() - began)
        return -rejected / cost, cost

    return tuple(sorted(rules, key=worth)) if texts else tuple(rules)


def sample_texts(docs: DataFrame, text: str = "text", n: int = SAMPLE_TEXTS) -> list[str]:
    """At most ``n`` non-null texts, about one in sixteen of those that it looks at."""
    some = docs.where(F.col(text).isNotNull() & (F.pmod(F.xxhash64(text), F.lit(16)) == 0))
    return [r[0] for r in some.select(text).limit(n).collect()]


def judge(text: str | Column, order: Sequence[Rule]) -> Column:
    """struct of the base measures, ``base_failed``, ``kept`` and ``rejected_by`` (the first rule that did).

    Null and empty texts have no words and fail; ``rejected_by`` is ``base``
    for texts that fail the base limits on length and repetition.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def row(t: str) -> tuple:
        f = Facts(t)
        by = "base" if f.base_failed else next((r.name for r in order if r.rejects(f)), None)
        return *(getattr(f, n) for n in names), f.base_failed, by is None, by

    @F.arrow_udf(f"struct<{','.join(n + ':bigint' for n in names)},base_failed:boolean,kept:boolean,rejected_by:string>")
    def measure(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(row, texts.to_pylist()))) or [()] * 8
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          [*names, "base_failed", "kept", "rejected_by"])

    return measure(text_of(text))
