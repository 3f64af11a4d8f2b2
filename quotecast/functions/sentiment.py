"""Lexicon sentiment scores.

Rule-based valence scoring in the style of Hutto and Gilbert's VADER (ICWSM
2014), with its published constants.  The word list and the modifier words
are small reference tables: they are read once and travel with the scoring
function, which runs over Arrow batches and looks every token up by hash, so
the time per post does not depend on the length of the lists.

Scoring a text:

* tokens are the text split on white space; each is lower-cased and looked up
  whole, else without its leading and trailing characters that are neither
  letters nor digits of any script; a token
  that is not found and is empty after removal is ignored;
* a found token starts at its valence ``v`` (others at 0); it gains
  ``CAPS_BOOST`` in magnitude when written in capitals inside text that has a
  lower-case letter; ``MODIFIER_STEP`` after a booster (less after a
  dampener); is multiplied by ``NEGATION_FACTOR`` when a negator is among the
  ``NEGATION_WINDOW`` previous tokens; and is weighted ``BEFORE_CONTRAST``
  before the first contrast word and ``AFTER_CONTRAST`` after it;
* ``s`` is the sum; a non-zero ``s`` gains ``EXCLAMATION_STEP`` in magnitude
  per '!' (at most ``MAX_EXCLAMATIONS``); compound = s / sqrt(s^2 + ALPHA);
* positive, negative and neutral are the shares of sum(v + 1) over v > 0,
  sum(1 - v) over v < 0 and the count of v = 0.  Text without tokens scores 0.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Published VADER constants.
CAPS_BOOST = 0.733
MODIFIER_STEP = 0.293
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_STEP = 0.292
MAX_EXCLAMATIONS = 4
ALPHA = 15.0

SCORE_COLUMNS = ("negative", "neutral", "positive", "compound")


def _bare(token: str) -> str:
    """A token without leading and trailing characters that are neither letters nor digits."""
    a, b = 0, len(token)
    while a < b and not token[a].isalnum():
        a += 1
    while b > a and not token[b - 1].isalnum():
        b -= 1
    return token[a:b]


@dataclass(frozen=True)
class WordMaps:
    """The word list (word -> valence) and the modifier words (word -> kind)."""

    valences: Mapping[str, float]
    kinds: Mapping[str, str]

    def _tokens(self, text: str) -> list[tuple[str, float | None, str | None]]:
        found = []
        for token in text.split():
            low = token.lower()
            valence, kind = self.valences.get(low), self.kinds.get(low)
            if valence is None or kind is None:
                bare = _bare(low)
                if valence is None:
                    valence = self.valences.get(bare)
                if kind is None:
                    kind = self.kinds.get(bare)
                if not bare and valence is None and kind is None:
                    continue
            found.append((token, valence, kind))
        return found

    def score(self, text: str | None) -> tuple[float, float, float, float]:
        """Negative, neutral, positive and compound score of a text; all 0 without tokens."""
        tokens = self._tokens(text or "")
        if not tokens:
            return 0.0, 0.0, 0.0, 0.0
        kinds = [kind for _, _, kind in tokens]
        contrast = kinds.index("contrast") if "contrast" in kinds else None
        mixed_case = any(map(str.islower, text))
        total, up, down, flat = 0.0, 0.0, 0.0, 0
        for i, (token, valence, _) in enumerate(tokens):
            if not valence:
                flat += 1
                continue
            gain = CAPS_BOOST if mixed_case and token.isupper() else 0.0
            gain += {"booster": MODIFIER_STEP, "dampener": -MODIFIER_STEP}.get(kinds[i - 1], 0.0) if i else 0.0
            v = valence + math.copysign(1.0, valence) * gain
            if "negator" in kinds[max(0, i - NEGATION_WINDOW):i]:
                v *= NEGATION_FACTOR
            if contrast is not None and i != contrast:
                v *= BEFORE_CONTRAST if i < contrast else AFTER_CONTRAST
            total += v
            up += v + 1 if v > 0 else 0.0
            down += 1 - v if v < 0 else 0.0
            flat += v == 0
        if total:
            total += math.copysign(EXCLAMATION_STEP * min(text.count("!"), MAX_EXCLAMATIONS), total)
        parts = up + down + flat
        return down / parts, flat / parts, up / parts, total / math.sqrt(total * total + ALPHA)


def load_word_maps(lexicon: DataFrame, modifiers: DataFrame) -> WordMaps:
    """Read the two reference tables; of a repeated word, the smallest entry counts."""
    valences = lexicon.where("token IS NOT NULL").groupBy("token").agg(F.min("valence")).collect()
    kinds = modifiers.where("word IS NOT NULL").groupBy("word").agg(F.min("kind")).collect()
    return WordMaps(dict(map(tuple, valences)), dict(map(tuple, kinds)))


def with_scores(df: DataFrame, text: str, maps: WordMaps) -> DataFrame:
    """Add the four score columns for ``text``; every row is kept."""
    @F.arrow_udf("struct<" + ",".join(f"{c}:double" for c in SCORE_COLUMNS) + ">")
    def scores(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(maps.score, texts.to_pylist()))) or [()] * len(SCORE_COLUMNS)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], list(SCORE_COLUMNS))

    scored = df.withColumn("_sentiment", scores(F.col(text)))
    return scored.select(*df.columns, *[F.col("_sentiment")[c].alias(c) for c in SCORE_COLUMNS])
