"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones.  One linear classifier
per position of the codewords, over hashed byte n-grams, predicts its sign;
a text gets the language whose codeword loses least against the predicted
margins.  A wrong bit or two is so outvoted by the others, and a text that
fits two codewords about as well is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import text_of

UNKNOWN = "und"
FEATURES = 2048
# Labelled texts that the classifiers are fitted on at most, per language.
SAMPLE_PER_LANGUAGE = 400
RIDGE = 0.02
# A text is ambiguous when the classifiers that tell the best language from the next favour it by less than this
# on average.  They are fitted to 1; texts half in one language and half in another mostly stay below 0.3, texts in
# one language above.
AMBIGUOUS = 0.3

_SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def features(text: str) -> np.ndarray | None:
    """Hashed counts of the text's 1- to 3-byte strings, square-rooted and of length 1; None without letters."""
    if not any(map(str.isalpha, text)):
        return None
    b = np.frombuffer(b"  " + text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8).astype(np.uint32)
    one = b[2:] * _SPREAD[0]
    two = one + b[1:-1] * _SPREAD[1]
    three = two + b[:-2] * _SPREAD[2]
    shift = np.uint32(33 - FEATURES.bit_length())
    counts = sum(np.bincount((g * np.uint32(0x27D4EB2F)) >> shift, minlength=FEATURES) for g in (one, two, three))
    x = np.sqrt(counts.astype(np.float32))
    return x / np.linalg.norm(x)


def codewords(n: int) -> np.ndarray:
    """``n`` distinct codewords, one per row: every two-way split of few languages, else random ones."""
    if n <= 7:
        splits = np.arange(1, max(2, 1 << max(0, n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, -1.0, 1.0)
    return np.random.default_rng(7).choice([-1.0, 1.0], (n, int(15 * np.log2(n))))


@dataclass(frozen=True)
class LanguageModel:
    """Fitted bit classifiers: ``weights`` (features + 1, bits) and a codeword per language."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """The language, its share of the likelihood (0 to 1), and whether the choice is ambiguous."""
        x = features(text)
        if x is None or not self.languages:
            return UNKNOWN, 0.0, True
        margins = x @ self.weights[:-1] + self.weights[-1]
        loss = np.log1p(np.exp(-4.0 * self.codes * margins)).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        order = np.argsort(loss, kind="stable")
        best, others = order[0], order[1:]
        if not len(others):
            return self.languages[best], float(share[best]), False
        apart = self.codes[best] != self.codes[others[0]]
        lead = (self.codes[best] * margins)[apart].mean()
        return self.languages[best], float(share[best]), bool(lead < AMBIGUOUS)


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample: about ``per_language`` labelled texts of each language, chosen by a hash of the id.

    Rows without a label or text are passed over.  Only the sample's feature
    vectors, of fixed length, come to the driver.  Without any labelled text
    the model knows no language and answers ``und``.
    """
    rows = labelled.select(F.xxhash64(F.lit("sample"), doc_id).alias("place"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((FEATURES + 1, 1), np.float32))
    chosen = F.lit(False)
    for name, n in counts.items():
        below = int((min(1.0, per_language / n) - 0.5) * (2**64 - 2))
        chosen = chosen | ((F.col("lang") == name) & (F.col("place") <= max(-2**63, min(2**63 - 1, below))))
    sample = rows.where(chosen).orderBy("place", "lang").limit(2 * per_language * len(counts))

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        found = (features(t) for t in texts.to_pylist())
        return pa.array([None if x is None else x.astype(np.float16).tobytes() for x in found], pa.binary())

    got = [(r["lang"], r["x"]) for r in sample.select("lang", vector("text").alias("x")).collect() if r["x"] is not None]
    languages = tuple(sorted({name for name, _ in got}))
    codes = codewords(len(languages))
    if not got:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((FEATURES + 1, 1), np.float32))
    x = np.stack([np.frombuffer(v, np.float16) for _, v in got]).astype(np.float64)
    which = np.array([languages.index(name) for name, _ in got])
    weight = np.sqrt(1.0 / np.bincount(which)[which])[:, None]  # each language counts alike
    x1 = np.hstack([x, np.ones((len(x), 1))]) * weight
    gram = x1 @ x1.T  # there are fewer texts than features as a rule
    solved = np.linalg.solve(gram + RIDGE / len(languages) * np.eye(len(x)), codes[which] * weight)
    return LanguageModel(languages, codes, (x1.T @ solved).astype(np.float32))


def identify(text: str | Column, model: LanguageModel) -> Column:
    """struct<lang, score, ambiguous> of a text column; ``und`` with score 0 for null and texts without letters."""
    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        lang, score, ambiguous = zip(*map(model.predict, texts.to_pylist())) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous, pa.bool_())],
            ["lang", "score", "ambiguous"])

    return predict(text_of(text))
