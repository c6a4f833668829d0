"""Label encodings shared by the jobs.

* composite class: ``(gender - 1) * 10 + age - 1`` over 10 ages and 2 genders;
* declared label lists of the review-corpus profiles;
* names of the 13 IOBES tag ids used by the tagger's score tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_AGE = 10
N_GENDER = 2


def valid_train_label(age: Column | str = "age", gender: Column | str = "gender") -> Column:
    a = F.col(age) if isinstance(age, str) else age
    g = F.col(gender) if isinstance(gender, str) else gender
    return a.between(1, N_AGE) & g.between(1, N_GENDER) & a.isNotNull() & g.isNotNull()


def composite_encode(age: Column | str = "age", gender: Column | str = "gender") -> Column:
    """Mixed-radix composite class, 0..19."""
    a = F.col(age) if isinstance(age, str) else age
    g = F.col(gender) if isinstance(gender, str) else gender
    return (g - 1) * N_AGE + (a - 1)


def composite_gender(c: Column) -> Column:
    return F.floor(c / N_AGE).cast("int") + 1


def composite_age(c: Column) -> Column:
    return F.pmod(c, F.lit(N_AGE)).cast("int") + 1


# Declared label lists of the corpus profiles, in declared order.
PROFILE_LABELS: dict[str, list[str]] = {
    "imdb": ["pos", "neg"],
    "yelp-2": [str(i) for i in range(1, 3)],
    "yelp-5": [str(i) for i in range(1, 6)],
    "amazon-2": [str(i) for i in range(1, 3)],
    "amazon-5": [str(i) for i in range(1, 6)],
    "dbpedia": [str(i) for i in range(1, 15)],
}
UNSUP = "unsup"

# File layout of each profile: headed TSV (content, label, id) or bare CSV.
PROFILE_LAYOUT: dict[str, str] = {
    "imdb": "tsv_content_label_id",
    "yelp-2": "csv_label_text",
    "yelp-5": "csv_label_text",
    "amazon-2": "csv_label_title_text",
    "amazon-5": "csv_label_title_text",
    "dbpedia": "csv_label_title_text",
}


def label_id_expr(profile: Column | str, label: Column | str, with_unsup: bool = True) -> Column:
    """0-based position of the label in its profile's declared list, 'unsup' last."""
    p = F.col(profile) if isinstance(profile, str) else profile
    lab = F.col(label) if isinstance(label, str) else label
    expr = None
    for name, labels in PROFILE_LABELS.items():
        lst = labels + ([UNSUP] if with_unsup else [])
        pos = F.array_position(F.array(*[F.lit(x) for x in lst]), lab).cast("int") - 1
        pos = F.when(pos >= 0, pos)
        expr = F.when(p == name, pos) if expr is None else expr.when(p == name, pos)
    return expr


def n_labels_expr(profile: Column | str) -> Column:
    p = F.col(profile) if isinstance(profile, str) else profile
    expr = None
    for name, labels in PROFILE_LABELS.items():
        expr = F.when(p == name, F.lit(len(labels))) if expr is None else expr.when(p == name, F.lit(len(labels)))
    return expr


# Tag ids of the score tables: 0 'O', then B, I, E, S for PER, LOC and ORG.
TAG_TYPES = ["PER", "LOC", "ORG"]
TAG_PREFIXES = ["B", "I", "E", "S"]
TAG_NAMES = ["O"] + [f"{p}-{t}" for t in TAG_TYPES for p in TAG_PREFIXES]
START_TAG = len(TAG_NAMES)  # 13: the start state of the transition table


def tag_name(tag_id: Column | str) -> Column:
    t = F.col(tag_id) if isinstance(tag_id, str) else tag_id
    return F.element_at(F.array(*[F.lit(n) for n in TAG_NAMES]), t + 1)


def tag_prefix(tag: Column) -> Column:
    """Part before the first hyphen ('O' for 'O')."""
    return F.substring_index(tag, "-", 1)


def tag_type_of(col_name: str) -> Column:
    c = F.col(col_name)
    return F.when(F.instr(c, "-") > 0, F.expr(f"substring(`{col_name}`, instr(`{col_name}`, '-') + 1)")).otherwise(F.lit(""))
