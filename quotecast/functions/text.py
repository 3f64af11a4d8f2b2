"""Post text: bytes-literal decoding, normalising, cashtags and term matching.

Everything here is a native Spark expression (regexp_replace, transform,
url decoding), so it runs inside whole-stage code generation with no Python
worker in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive texts are printed bytes literals: b'...' or b"...".
SINGLE_QUOTED_LITERAL = r"(?s)^b'(.*)'\z"
DOUBLE_QUOTED_LITERAL = r'(?s)^b"(.*)"\z'

# White space as Python's str.isspace() sees it (used by the link rule below).
_SPACE_CLASS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"

# One left-to-right pass, alternatives tried in this order at each position:
# a mention ('@' + ASCII letters/digits); any single character that is not an
# ASCII letter, digit, space or tab; a word run followed by '://' and the rest
# of the link.  Each match becomes one space.
NORMALISE_REGEX = r"@[A-Za-z0-9]+|[^0-9A-Za-z \t]|[\p{L}\p{N}_]+://[^" + _SPACE_CLASS + r"]+"

# Terms the live post tracker follows (whole runs of ASCII letters and digits).
TRACKED_TERMS = ("btc", "bitcoin", "cryptocurrency")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_bytes_literal(c) -> Column:
    """Decode a printed bytes literal to text; other values pass through unchanged.

    Inside the quotes ``\\xNN`` is byte NN and ``\\n``, ``\\r``, ``\\t``,
    ``\\\\``, ``\\'`` and ``\\"`` are their characters; the bytes are read as
    UTF-8 with bad sequences becoming U+FFFD.  The escapes are rewritten to
    percent-encoding (after protecting literal ``%`` and ``+``) and decoded
    by ``try_url_decode``, which reads UTF-8 with replacement.
    """
    c = _col(c)
    inner = F.coalesce(
        F.when(c.rlike(SINGLE_QUOTED_LITERAL), F.regexp_extract(c, SINGLE_QUOTED_LITERAL, 1)),
        F.when(c.rlike(DOUBLE_QUOTED_LITERAL), F.regexp_extract(c, DOUBLE_QUOTED_LITERAL, 1)),
    )
    x = F.replace(inner, F.lit("%"), F.lit("%25"))
    x = F.replace(x, F.lit("+"), F.lit("%2B"))
    # Escaped backslashes first: one left-to-right pass pairs them up.
    x = F.regexp_replace(x, r"\\\\", "%5C")
    x = F.regexp_replace(x, r"\\x([0-9a-fA-F]{2})", "%$1")
    x = F.regexp_replace(x, r"\\n", "%0A")
    x = F.regexp_replace(x, r"\\r", "%0D")
    x = F.regexp_replace(x, r"\\t", "%09")
    x = F.regexp_replace(x, r"\\'", "'")
    x = F.regexp_replace(x, r'\\"', '"')
    return F.when(inner.isNotNull(), F.try_url_decode(x)).otherwise(c)


def drop_lower_b(c) -> Column:
    """Delete every lower-case ``b`` (the legacy cleaner's way of losing the b'' prefix)."""
    return F.replace(_col(c), F.lit("b"), F.lit(""))


def normalise(c) -> Column:
    """Reduce text to ASCII words: drop mentions, links, emoji and punctuation; collapse spaces."""
    x = F.regexp_replace(_col(c), NORMALISE_REGEX, " ")
    return F.trim(F.regexp_replace(x, r"[ \t]+", " "))


def clean_archive_text(c, mode: str = "decode") -> Column:
    """The archive cleaning chain.

    ``mode="decode"`` reads the bytes literal first; ``mode="drop_b"`` deletes
    every lower-case b instead, for parity with models trained on that text.
    """
    if mode == "decode":
        return normalise(decode_bytes_literal(c))
    if mode == "drop_b":
        return normalise(drop_lower_b(c))
    raise ValueError(f"unknown cleaning mode {mode!r}")


def cashtag_symbols(c, quote: str = "USD") -> Column:
    """Distinct bar symbols named by cashtags: '$' + a maximal run of ASCII letters."""
    tags = F.regexp_extract_all(_col(c), F.lit(r"\$([A-Za-z]+)"), 1)
    return F.array_distinct(F.transform(tags, lambda t: F.concat(F.upper(t), F.lit(quote))))


def mentions_terms(c, terms=TRACKED_TERMS) -> Column:
    """True when a maximal run of ASCII letters/digits, lower-cased, equals a term."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"[A-Za-z0-9]+"), 0)
    wanted = F.array(*[F.lit(t) for t in terms])
    return F.arrays_overlap(F.transform(runs, lambda r: F.lower(r)), wanted)


def has_hashtag(c, tag: str = "bitcoin") -> Column:
    """True when the text holds ``#tag`` in any case, not followed by a word character."""
    return _col(c).rlike(r"(?i)#" + tag + r"([^A-Za-z0-9_]|\z)")


def bytes_literal(c) -> Column:
    """Print text as a Python-style bytes literal of its UTF-8 bytes.

    b'...' with ``\\\\``, ``\\'``, ``\\t``, ``\\n``, ``\\r`` and lower-case
    ``\\xNN`` for other bytes outside 0x20-0x7e; b"..." (quote unescaped)
    when the text holds ' but no ".
    """
    c = _col(c)
    dq = c.contains("'") & ~c.contains('"')
    codes = F.transform(
        F.regexp_extract_all(F.hex(F.encode(c, "UTF-8")), F.lit("(..)"), 1),
        lambda h: F.conv(h, 16, 10).cast("int"),
    )

    def one(code, double_quoted):
        return (F.when(code == 92, F.lit("\\\\"))
                .when((code == 39) & ~double_quoted, F.lit("\\'"))
                .when(code == 9, F.lit("\\t"))
                .when(code == 10, F.lit("\\n"))
                .when(code == 13, F.lit("\\r"))
                .when((code >= 32) & (code <= 126), F.chr(code))
                .otherwise(F.concat(F.lit("\\x"), F.lower(F.lpad(F.hex(code), 2, "0")))))

    body = F.array_join(F.transform(codes, lambda k: one(k, dq)), "")
    return F.when(c.isNotNull(),
                  F.when(dq, F.concat(F.lit('b"'), body, F.lit('"')))
                  .otherwise(F.concat(F.lit("b'"), body, F.lit("'"))))
