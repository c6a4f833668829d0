"""Column expressions for cleaning and splitting text.

All run inside the JVM (built-in string and regex functions), except accent
stripping, which needs Unicode canonical decomposition; ``lower_strip_accents``
sends only rows that contain non-ASCII characters through an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.split/str.strip see it.
PY_WS = r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS_RUN = f"[{PY_WS}]+"

# Punctuation: Unicode category P, plus the ASCII symbol ranges !-/ :-@ [-` {-~.
PUNCT_CLASS = r"\p{P}!-/:-@\[-`{-~"
# Characters dropped before splitting: U+FFFD and category C except tab, LF, CR.
DROP_CLASS = r"[\x{FFFD}\p{C}&&[^\t\n\r]]"
# White space mapped to a plain space: tab, LF, CR and category Zs.
SPACE_CLASS = r"[\t\n\r\p{Zs}]"
# After the mapping, Python's split also cuts at the line and paragraph separators.
WORD_OR_PUNCT = rf"[{PUNCT_CLASS}]|[^{PUNCT_CLASS} \x{{2028}}\x{{2029}}]+"


def nz(col: Column | str) -> Column:
    """Null text as empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


# ---------------------------------------------------------------- web markup

def clean_web_text(col: Column | str) -> Column:
    """Remove web markup left in review text.

    In order: '<br />' to a space, '&quot;' to '"', '<p>' to a space; when
    '<a href=' occurs, each '<a href=' through the next '>' is removed (only the
    marker when no '>' follows) and then every '</a>'; backslash-n to a space;
    any other backslash to a space.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.replace(c, F.lit("<br />"), F.lit(" "))
    c = F.replace(c, F.lit("&quot;"), F.lit('"'))
    c = F.replace(c, F.lit("<p>"), F.lit(" "))
    has_link = F.instr(c, "<a href=") > 0
    no_links = F.replace(
        F.replace(F.regexp_replace(c, r"<a href=[^>]*>", ""), F.lit("<a href="), F.lit("")),
        F.lit("</a>"), F.lit(""),
    )
    c = F.when(has_link, no_links).otherwise(c)
    c = F.replace(c, F.lit("\\n"), F.lit(" "))
    c = F.replace(c, F.lit("\\"), F.lit(" "))
    return c


# HTML entities replaced in this fixed order; '&mdash;' is deleted.
ENTITY_REPLACEMENTS = [
    ("&quot;", '"'),
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&nbsp;", " "),
    ("&ldquo;", "“"),
    ("&rdquo;", "”"),
    ("&mdash;", ""),
    ("\u00a0", " "),
]


def unescape_entities(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    for src, dst in ENTITY_REPLACEMENTS:
        c = F.replace(c, F.lit(src), F.lit(dst))
    return c


# Full-width forms U+FF01..U+FF5E map to ASCII U+0021..U+007E; U+3000 to a space.
_FULL = "\u3000" + "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_HALF = " " + "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))


def full_to_half(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _FULL, _HALF)


def fold_digits(col: Column | str, lower: bool = False) -> Column:
    """Every Unicode decimal digit (category Nd) becomes '0'."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, r"\p{Nd}", "0")
    return F.lower(c) if lower else c


def printable_ascii(col: Column | str) -> Column:
    """Keep printable ASCII and ASCII white space only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^\x{09}-\x{0D}\x{20}-\x{7E}]", "")


# ------------------------------------------------------------------ splitting

def single_space_pieces(col: Column | str) -> Column:
    """Pieces between single spaces, empty pieces included ('' gives [''])."""
    return F.split(nz(col), " ", -1)


def ws_tokens(col: Column | str) -> Column:
    """Non-empty pieces between runs of white space."""
    return F.array_remove(F.split(nz(col), WS_RUN, -1), "")


def rstrip_ws(col: Column | str) -> Column:
    return F.regexp_replace(nz(col), f"{WS_RUN}$", "")


def clean_for_words(col: Column | str) -> Column:
    """Drop U+FFFD and control characters, map white space to spaces."""
    c = F.regexp_replace(nz(col), DROP_CLASS, "")
    return F.regexp_replace(c, SPACE_CLASS, " ")


def words_and_punct(col: Column | str) -> Column:
    """Split cleaned text at white space, each punctuation character a word."""
    return F.regexp_extract_all(col if isinstance(col, Column) else F.col(col), F.lit(WORD_OR_PUNCT), 0)


#: Bytes of one Arrow batch sent to a Python task, set for the session, so that long texts don't pile up.
BATCH_BYTES = 4 << 20


def _lower_strip(s: str) -> str:
    s = unicodedata.normalize("NFD", s.lower())
    return "".join(ch for ch in s if unicodedata.category(ch) != "Mn")


@F.pandas_udf(T.StringType())
def _lower_strip_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else _lower_strip(s))


def lower_strip_accents(df: DataFrame, col: str, out: str) -> DataFrame:
    """Lower-case and strip accents (NFD, drop nonspacing marks) into ``out``.

    ASCII rows use the JVM ``lower``; only rows with a non-ASCII character
    cross to Python, in Arrow batches.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    non_ascii = F.col(col).rlike(r"[^\x{00}-\x{7F}]")
    ascii_rows = df.where(~non_ascii | F.col(col).isNull()).withColumn(out, F.lower(F.col(col)))
    other_rows = df.where(non_ascii).withColumn(out, _lower_strip_udf(F.col(col)))
    return ascii_rows.unionByName(other_rows)


def with_words(df: DataFrame, text_col: str, out: str, lower: bool = True) -> DataFrame:
    """Add ``out``: the basic tokenizer's words of ``text_col`` (null as empty).

    Drops U+0000, U+FFFD and control characters except tab, CR, LF; maps white
    space to spaces; optionally lower-cases and strips accents; splits at white
    space and makes each punctuation character a word of its own.
    """
    tmp = f"_{out}_clean"
    df = df.withColumn(tmp, clean_for_words(text_col))
    if lower:
        df = lower_strip_accents(df, tmp, tmp)
    return df.withColumn(out, words_and_punct(F.col(tmp))).drop(tmp)


# Sentence cut: a run up to a delimiter, then closing marks that stay with it.
_DELIMS = "。;!?\n"
_CLOSERS = ".。”\"'“‘’?!"
SENTENCE_PATTERN = (
    f"[^{_DELIMS}]*[{_DELIMS}](?:[。?!](?=[{_CLOSERS}]))*[{_CLOSERS}]?|[^{_DELIMS}]+"
)


def sentences(col: Column | str) -> Column:
    """Sentences of a text, delimiters and trailing closers kept with them."""
    return F.regexp_extract_all(nz(col), F.lit(SENTENCE_PATTERN), 0)


def word_boundary_codes(words: Column) -> Column:
    """Per character of each word: 0 single, 1 first, 2 inside, 3 last."""
    return F.flatten(F.transform(words, lambda w: F.when(
        F.length(w) == 1, F.array(F.lit(0))
    ).otherwise(F.concat(
        F.array(F.lit(1)), F.array_repeat(F.lit(2), F.length(w) - 2), F.array(F.lit(3))
    ))))
