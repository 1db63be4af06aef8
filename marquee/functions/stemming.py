"""The plot stemmer.

It is Porter's 1980 suffix-stripping algorithm with the four quirks this project's index
has always had (so stored indexes and new queries keep agreeing):

1. In step 1b the 'ed'/'ing' test runs first, so the 'eed' rule only fires when the stem
   before 'ed' has no vowel: feed -> fe, agreed -> agr.
2. 'y' counts as a vowel when the letter after it is a consonant (crying -> crying).
3. The w/x/y exclusion of the consonant-vowel-consonant test looks at the middle letter:
   snowing -> snowe, boxed -> boxe.
4. A rule whose suffix matches but whose condition fails does not stop the step; shorter
   suffixes of the same step are still tried: element -> elem.

Input is lower-cased by Spark first; there is no minimum length. The stemmer runs as an
Arrow-batched pandas UDF and is meant for a table of *distinct* terms: callers stem the
vocabulary once and join the stems back, so the Python work grows with the vocabulary, not
with the corpus. (The same rules written as SQL expressions plan into a very large tree
whose optimization and code generation cost seconds per query and blow up once joined.)
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Step 2 of the algorithm: suffix -> replacement, applied when the stem has measure > 0.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"),
    ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"),
    ("iviti", "ive"), ("biliti", "ble"),
]

# Step 3: suffix -> replacement, applied when the stem has measure > 0.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]

# Step 4: suffixes removed when the stem has measure > 1 ('ion' also needs a stem ending
# in 's' or 't').
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]

_DROP_LAST = object()


def consonants(s: str) -> list[bool]:
    """True for each consonant of ``s``; a 'y' is a vowel when the letter after it is a consonant."""
    out = [True] * len(s)
    next_is_consonant = False
    for i in range(len(s) - 1, -1, -1):
        ch = s[i]
        if ch in "aeiou":
            c = False
        elif ch == "y":
            c = not next_is_consonant
        else:
            c = True
        out[i] = c
        next_is_consonant = c
    return out


def measure(s: str) -> int:
    """Porter's m: vowel-to-consonant transitions."""
    c = consonants(s)
    return sum(1 for i in range(len(s) - 1) if not c[i] and c[i + 1])


def has_vowel(s: str) -> bool:
    return not all(consonants(s))


def ends_double_consonant(s: str) -> bool:
    return len(s) > 1 and s[-1] == s[-2] and consonants(s)[-1]


def ends_cvc(s: str) -> bool:
    if len(s) <= 2:
        return False
    c = consonants(s)
    return c[-1] and not c[-2] and c[-3] and s[-2] not in "wxy"


Rule = tuple[str, "Callable[[str], bool] | None", object]


def _apply_first(w: str, rules: list[Rule]) -> str:
    """Rewrite ``w`` by the first rule whose suffix matches and whose condition holds on the stem."""
    for suffix, cond, repl in rules:
        if not w.endswith(suffix):
            continue
        stem = w[: len(w) - len(suffix)]
        if cond is not None and not cond(stem):
            continue
        return stem[:-1] if repl is _DROP_LAST else stem + repl
    return w


def _m_above(k: int) -> Callable[[str], bool]:
    return lambda s: measure(s) > k


_STEP1A: list[Rule] = [("sses", None, "ss"), ("ies", None, "i"), ("ss", None, "ss"), ("s", None, "")]
_STEP1B_FIX: list[Rule] = [
    ("at", None, "ate"),
    ("bl", None, "ble"),
    ("iz", None, "ize"),
    ("", lambda s: ends_double_consonant(s) and s[-1] not in "lsz", _DROP_LAST),
    ("", lambda s: measure(s) == 1 and ends_cvc(s), "e"),
]
_STEP1B_EED: list[Rule] = [("eed", _m_above(0), "ee")]
_STEP1C: list[Rule] = [("y", has_vowel, "i")]
_STEP2: list[Rule] = [(s, _m_above(0), r) for s, r in STEP2_RULES]
_STEP3: list[Rule] = [(s, _m_above(0), r) for s, r in STEP3_RULES]
_STEP4: list[Rule] = [
    (s, (lambda x: measure(x) > 1 and x[-1:] in ("s", "t")) if s == "ion" else _m_above(1), "") for s in STEP4_SUFFIXES
]
_STEP5A: list[Rule] = [("e", _m_above(1), ""), ("e", lambda s: measure(s) == 1 and not ends_cvc(s), "")]
_STEP5B: list[Rule] = [("", lambda s: measure(s) > 1 and ends_double_consonant(s) and s.endswith("l"), _DROP_LAST)]


def stem(word: str) -> str:
    """The stem of one lower-case word."""
    w = _apply_first(word, _STEP1A)
    if (w.endswith("ed") and has_vowel(w[:-2])) or (w.endswith("ing") and has_vowel(w[:-3])):
        w = w[:-2] if w.endswith("ed") and has_vowel(w[:-2]) else w[:-3]
        w = _apply_first(w, _STEP1B_FIX)
    else:
        w = _apply_first(w, _STEP1B_EED)
    for rules in (_STEP1C, _STEP2, _STEP3, _STEP4, _STEP5A, _STEP5B):
        w = _apply_first(w, rules)
    return w


@F.pandas_udf(StringType())
def _stem_udf(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else stem(w))


def stem_column(df: DataFrame, token_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the stem of the lower-cased ``token_col``. Apply it to distinct terms."""
    return df.withColumn(out_col, _stem_udf(F.lower(F.col(token_col))))
