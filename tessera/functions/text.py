"""Cleaning, rewriting and extraction expressions over string columns.

Everything here compiles to built-in Spark expressions (regular expressions,
``split``, higher-order array functions), so it runs inside whole-stage code
generation with no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.patterns import (
    ASCII_WS,
    WORD,
    WS,
    escape_regex,
    escape_replacement,
)
from tessera.functions.stopwords import stop_words

# The 32 ASCII punctuation marks, underscore included.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Amounts and percentages such as "$10M", "5%", "2.3B" (deliberately broad).
FINANCIAL_METRIC_PATTERN = r"\$?[0-9]+\.?[0-9]*[" + WS + r"]*[KMBTkmbt%]?"
# The token after "error" or "code", e.g. "Error: E-42"; group 1 is the code.
ERROR_CODE_PATTERN = r"(?i)(?:error|code)[" + WS + r":]+([A-Z0-9-]+)"

# Finance synonyms, rewritten in this order.
FINANCE_TERMS = (
    (("income", "earnings", "proceeds"), "revenue"),
    (("cost", "expenditure", "outlay"), "expense"),
    (("gain", "return", "yield"), "profit"),
    (("deficit", "shortfall"), "loss"),
)
# IT synonyms, rewritten in this order; later rewrites see earlier ones.
IT_TERMS = (
    (("pc", "desktop", "workstation"), "computer"),
    (("notebook", "portable computer"), "laptop"),
    (("host", "mainframe"), "server"),
    (("lan", "wan", "intranet"), "network"),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c) -> Column:
    return F.lower(_col(c))


def remove_punctuation(c, ascii_only: bool = False) -> Column:
    """Delete every character that is not a letter, digit, underscore or whitespace.

    ``ascii_only`` keeps only ASCII letters and digits, as Java's default ``\\w`` does.
    """
    keep = r"A-Za-z0-9_" if ascii_only else WORD
    # Most characters are small letters and spaces, so that quick test comes before the long class.
    return F.regexp_replace(_col(c), f"[[^a-z ]&&[^{keep}{WS}]]", "")


def remove_ascii_punctuation(c) -> Column:
    """Delete the 32 ASCII punctuation marks; everything else stays."""
    return F.regexp_replace(_col(c), r"\p{Punct}", "")


def remove_numbers(c) -> Column:
    """Delete runs of decimal digits (any script)."""
    return F.regexp_replace(_col(c), r"\p{Nd}+", "")


def collapse_whitespace(c) -> Column:
    """Turn each whitespace run into one space, without trimming."""
    # No visible ASCII character is whitespace: that quick test comes before the long class.
    return F.regexp_replace(_col(c), f"[[^!-~]&&[{WS}]]+", " ")


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.btrim(_col(c), F.lit(" "))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), f"^[{WS}]+|[{WS}]+$", "")


def clean_text(c) -> Column:
    """The standard cleaning: lowercase, drop punctuation, collapse and trim whitespace."""
    return trim_spaces(collapse_whitespace(remove_punctuation(lowercase(c))))


CLEANING_STEPS = {
    "lowercase": lowercase,
    "remove_punctuation": remove_punctuation,
    "remove_numbers": remove_numbers,
    "remove_whitespace": collapse_whitespace,
    "collapse_whitespace": collapse_whitespace,
    "trim": trim_spaces,
    "remove_ascii_punctuation": remove_ascii_punctuation,
}


def clean_chain(c, steps: Sequence[str] = (
    "lowercase", "remove_punctuation", "remove_numbers", "remove_whitespace",
)) -> Column:
    """Apply named cleaning steps in order, each reading the previous step's output."""
    out = _col(c)
    for step in steps:
        if step not in CLEANING_STEPS:
            raise ValueError(f"unknown cleaning step {step!r}; known: {sorted(CLEANING_STEPS)}")
        out = CLEANING_STEPS[step](out)
    return out


def split_whitespace(c) -> Column:
    """Tokens between Unicode whitespace runs, empty tokens dropped (null stays null)."""
    return F.filter(F.split(_col(c), f"[{WS}]+"), lambda t: t != "")


def split_ascii_whitespace(c) -> Column:
    """Tokens between single ASCII whitespace characters, empty tokens dropped."""
    return F.filter(F.split(_col(c), f"[{ASCII_WS}]"), lambda t: t != "")


def _null_if_empty(text: Column, value: Column) -> Column:
    return F.when(text.isNull() | (text == ""), F.lit(None)).otherwise(value)


def remove_stopwords(c, language: str = "english", custom: Iterable[str] = ()) -> Column:
    """Drop whitespace tokens whose lowercase form is a stop word; keep case, order, repeats.

    Null or empty text gives null; text of stop words only gives "".
    """
    words = list(stop_words(language, tuple(w.lower() for w in custom)))
    kept = F.filter(split_whitespace(c), lambda t: ~F.lower(t).isin(words))
    return _null_if_empty(_col(c), F.array_join(kept, " "))


def tokenize(c) -> Column:
    """Word tokens (letters, digits, underscore with attached marks) and single symbols.

    Null or empty text gives null; whitespace-only text gives an empty array.
    """
    pattern = rf"[{WORD}][{WORD}\p{{M}}]*|[^{WS}]"
    text = _col(c)
    return _null_if_empty(text, F.regexp_extract_all(text, F.lit(pattern), 0))


def _word_regex(word: str) -> str:
    return rf"(?<![{WORD}]){escape_regex(word)}(?![{WORD}])"


def _alternation_is_safe(synonyms: Sequence[str], term: str) -> bool:
    """One pass equals one pass per synonym when no rewrite can create or hide a match."""
    for s in synonyms:
        if s in term or term in s:
            return False
        if any(s != o and s in o for o in synonyms):
            return False
    return True


def rewrite_terms(c, mapping: Sequence[tuple[Sequence[str], str]]) -> Column:
    """Replace whole-word synonyms by their standard term, case-sensitively, in order.

    ``mapping`` is an ordered list of ``(synonyms, term)`` pairs. Each pair is
    applied to the output of the previous ones. Synonyms of one pair share one
    regular-expression pass when the term cannot create a new match among them.
    """
    out = _col(c)
    for synonyms, term in mapping:
        synonyms = [s for s in synonyms if s]
        if not synonyms:
            continue
        replacement = escape_replacement(term)
        if not _alternation_is_safe(synonyms, term):
            for s in synonyms:
                out = F.regexp_replace(out, _word_regex(s), replacement)
        else:
            alternation = "|".join(escape_regex(s) for s in synonyms)
            out = F.regexp_replace(out, rf"(?<![{WORD}])(?:{alternation})(?![{WORD}])", replacement)
    return out


def extract_all(c, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` (or its ``group``) in order; null or empty gives []."""
    return F.coalesce(
        F.regexp_extract_all(_col(c), F.lit(pattern), group),
        F.array().cast("array<string>"),
    )


def extract_financial_metrics(c, pattern: str = FINANCIAL_METRIC_PATTERN) -> Column:
    return extract_all(c, pattern, 0)


def extract_error_codes(c, pattern: str = ERROR_CODE_PATTERN) -> Column:
    return extract_all(c, pattern, 1)


def count_words(c) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.size(split_whitespace(c))
