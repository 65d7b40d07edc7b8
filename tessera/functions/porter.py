"""The Porter (1980) suffix-stripping stemmer, for one lowercase token.

Vowels are a, e, i, o, u, and y after a consonant; every other character,
punctuation included, counts as a consonant. The rules hold for words of any
length, so "is" becomes "i".
"""

from __future__ import annotations

from tessera.functions.shipping import ship_by_value

ship_by_value(__name__)

VOWELS = frozenset("aeiou")

# Step 2 and step 3 suffix rewrites, applied when the stem's measure is above 0.
STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
)
# Step 4 suffixes removed when the stem's measure is above 1.
STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _consonants(word: str) -> list[bool]:
    """Whether each letter is a consonant; a y is one unless a consonant comes before it."""
    out: list[bool] = []
    for ch in word:
        out.append(not (out and out[-1]) if ch == "y" else ch not in VOWELS)
    return out


def _measure(stem: str) -> int:
    """Number of vowel-consonant sequences VC in [C](VC)^m[V]."""
    m, prev_vowel = 0, False
    for consonant in _consonants(stem):
        vowel = not consonant
        if prev_vowel and not vowel:
            m += 1
        prev_vowel = vowel
    return m


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonants(word)[-1]


def _cvc(word: str) -> bool:
    if len(word) < 3:
        return False
    return _consonants(word)[-3:] == [True, False, True] and word[-1] not in "wxy"


def _step1ab(w: str) -> str:
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
        return w
    for suf in ("ed", "ing"):
        if w.endswith(suf) and _has_vowel(w[: -len(suf)]):
            w = w[: -len(suf)]
            if w.endswith(("at", "bl", "iz")):
                return w + "e"
            if _double_consonant(w) and w[-1] not in "lsz":
                return w[:-1]
            if _measure(w) == 1 and _cvc(w):
                return w + "e"
            return w
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _rewrite(w: str, rules, min_measure: int) -> str:
    for suf, rep in rules:
        if w.endswith(suf):
            if _measure(w[: -len(suf)]) > min_measure:
                return w[: -len(suf)] + rep
            return w
    return w


def _step4(w: str) -> str:
    for suf in sorted(STEP4, key=len, reverse=True):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if suf == "ion" and not (stem.endswith(("s", "t"))):
                return w
            return stem if _measure(stem) > 1 else w
    return w


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """Porter stem of ``word`` (expected lowercase)."""
    w = _step1ab(word)
    w = _step1c(w)
    w = _rewrite(w, STEP2, 0)
    w = _rewrite(w, STEP3, 0)
    w = _step4(w)
    return _step5(w)
