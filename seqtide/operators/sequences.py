"""Row-local jobs over per-user token sequences.

A user's text is a space-separated token sequence.  Lengths count pieces
between single spaces (empty pieces included); tokens for vocabularies are the
non-empty white-space pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqtide.functions.labels import composite_encode, valid_train_label
from seqtide.functions.text import nz, single_space_pieces, ws_tokens

# The reserved small-number tokens removed before building vocabularies.
STOP_TOKENS = [str(i) for i in range(1, 257)]
# The click-day separator token, always kept when pruning to a vocabulary.
DAY_SEPARATOR = "隔"


def sequence_len(text: Column | str = "text") -> Column:
    """Number of pieces between single spaces; '' gives 1, 'a  b ' gives 4."""
    return F.size(single_space_pieces(text)).cast("int")


def n_tokens(text: Column | str = "text") -> Column:
    return F.size(ws_tokens(text)).cast("int")


def null_fill_cast(df: DataFrame) -> DataFrame:
    """Missing text becomes '', labels are integers or null."""
    return df.select(
        "user_id",
        nz("text").alias("text"),
        F.col("age").cast("int").alias("age"),
        F.col("gender").cast("int").alias("gender"),
        F.col("text").isNull().alias("was_null"),
    )


def remove_stop_tokens(text: Column | str = "text", stop: list[str] | None = None) -> Column:
    """Delete pieces equal to a stop token, keeping order and repeats of the rest."""
    stop_arr = F.array(*[F.lit(s) for s in (stop or STOP_TOKENS)])
    pieces = single_space_pieces(text)
    return F.array_join(F.filter(pieces, lambda p: ~F.array_contains(stop_arr, p)), " ")


def truncate(tokens: Column, keep_n: int, keep: str = "head") -> Column:
    """Keep the first (head) or last (tail) ``keep_n`` tokens."""
    if keep == "head":
        return F.slice(tokens, 1, keep_n) if keep_n > 0 else F.array().cast("array<string>")
    n = F.size(tokens)
    return F.when(n > keep_n, F.slice(tokens, F.greatest(n - keep_n + 1, F.lit(1)), keep_n)).otherwise(tokens)


def composite_labels(df: DataFrame) -> DataFrame:
    """Add ``valid`` and ``all_label``: the composite class, -1 for test rows."""
    valid_train = (F.col("split") == "train") & valid_train_label()
    return df.withColumns({
        "valid": valid_train | (F.col("split") == "test"),
        "all_label": F.when(valid_train, composite_encode()).when(F.col("split") == "test", F.lit(-1)).cast("int"),
    })


def invalid_reason() -> Column:
    """Why a record fails validation; null when it passes."""
    a, g = F.col("age"), F.col("gender")
    return (
        F.when(F.col("split") == "test", F.lit(None).cast("string"))
        .when(F.col("split") != "train", F.lit("unknown split"))
        .when(a.isNull() | g.isNull(), F.lit("missing label"))
        .when(~a.between(1, 10), F.lit("age out of range"))
        .when(~g.between(1, 2), F.lit("gender out of range"))
    )
