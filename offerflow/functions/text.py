"""Column expressions over offer text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(c: Column) -> Column:
    """An empty string becomes null; any other value is kept."""
    return F.when(c != "", c)


def salary_text(salary: Column) -> Column:
    """The FT salary object as one text: its four parts joined by single
    spaces, each missing part written ``None`` (so a missing object gives
    ``None None None None``)."""
    parts = ["libelle", "commentaire", "complement1", "complement2"]
    return F.concat_ws(" ", *[F.coalesce(salary.getField(p), F.lit("None")) for p in parts])


def description_clean(c: Column) -> Column:
    """Null becomes the empty string and every line feed one space; carriage
    returns are kept."""
    return F.translate(F.coalesce(c, F.lit("")), "\n", " ")


def sector_label(c: Column) -> Column:
    """French sector label of an AZ category: every ``Emplois `` is removed,
    then every ``Unknown`` becomes ``Autres``."""
    return F.replace(F.replace(c, F.lit("Emplois "), F.lit("")), F.lit("Unknown"), F.lit("Autres"))


def contract_recode(c: Column, missing: str) -> Column:
    """AZ contract type to the French code: permanent is CDI, contract is CDD,
    null is ``missing``; other values are kept."""
    return (F.when(c == "permanent", F.lit("CDI"))
            .when(c == "contract", F.lit("CDD"))
            .when(c.isNull(), F.lit(missing))
            .otherwise(c))


def location_head(c: Column) -> Column:
    """Text before the first comma (all of it if there is none), untrimmed."""
    return F.substring_index(c, ",", 1)


# Letters with a stroke or other mark that Unicode does not decompose,
# mapped to their base letter.
_UNDECOMPOSED_LETTERS = {
    "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D",
    "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T", "ı": "i",
}

# Ligatures and letters that fold to two letters.
_MULTI_LETTER_FOLDS = {"œ": "oe", "Œ": "OE", "æ": "ae", "Æ": "AE", "ß": "ss", "ẞ": "SS"}

# Typographic apostrophe folds to the ASCII one.
_PUNCTUATION_FOLDS = {"’": "'"}

# Latin blocks whose accented letters are folded: Latin-1 Supplement,
# Latin Extended-A and -B, Latin Extended Additional.
_LATIN_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


@lru_cache(maxsize=1)
def _single_letter_folds() -> tuple[str, str]:
    """(source, target) strings for ``translate``: each accented Latin letter
    whose canonical decomposition starts with an ASCII letter maps to it."""
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in _MULTI_LETTER_FOLDS:
                continue
            if ch in _UNDECOMPOSED_LETTERS:
                src.append(ch)
                dst.append(_UNDECOMPOSED_LETTERS[ch])
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    for k, v in _PUNCTUATION_FOLDS.items():
        src.append(k)
        dst.append(v)
    return "".join(src), "".join(dst)


def accent_fold(c: Column) -> Column:
    """Latin letters with diacritics become their base letters; œ, æ and ß
    become two letters; the typographic apostrophe becomes an ASCII one.
    Other characters pass through. Null in, null out."""
    src, dst = _single_letter_folds()
    out = F.translate(c, src, dst)
    for k, v in _MULTI_LETTER_FOLDS.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    return out


def place_key(location: Column) -> Column:
    """Key linking an AZ location to gazetteer names.

    In order: text before the first comma, lower-cased; every ``saint``
    becomes ``st`` wherever it occurs (``toussaint`` gives ``tousst``);
    hyphens and ASCII apostrophes become spaces; then accents are folded.
    Nothing is trimmed, and the typographic apostrophe, folded last, stays an
    apostrophe."""
    k = F.lower(location_head(location))
    k = F.replace(k, F.lit("saint"), F.lit("st"))
    k = F.translate(k, "-'", "  ")
    return accent_fold(k)


def normal_form(c: Column) -> Column:
    """Text normalised for matching across sources: lower-cased, accents
    folded, every run of characters that are neither letters nor digits
    turned into one space, trimmed."""
    k = accent_fold(F.lower(c))
    k = F.regexp_replace(k, r"[^\p{L}\p{N}]+", " ")
    return F.trim(k)


def contains_any_ci(c: Column, needles: list[str]) -> Column:
    """True when the lower-cased text contains one of the lower-cased
    needles as a substring; accents matter. Null text gives false."""
    low = F.lower(c)
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.coalesce(F.contains(low, F.lit(n.lower())), F.lit(False))
    return cond
