"""Text column expressions shared by documents, features and dictionaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run that starts with a lower-case letter or digit and goes on
# with letters, digits and the characters + # . - (so c++, c#, next.js stay whole).
TOKEN_PATTERN = r"[a-z0-9][a-z0-9+#.-]*"


def _fold_differences() -> tuple[str, str, dict[str, str]]:
    """Where ``str.casefold`` differs from ``str.lower``: characters with one-letter folds, these folds, and longer ones."""
    single, folds, longer = [], [], {}
    for code in range(0x80, 0x1E944):
        c = chr(code)
        if c.lower() != c or c.casefold() == c:
            continue
        if len(c.casefold()) == 1:
            single.append(c)
            folds.append(c.casefold())
        else:
            longer[c] = c.casefold()
    return "".join(single), "".join(folds), longer


def _character_class(letters: str) -> str:
    """A pattern class of ``letters``, written as ranges: each range costs a test per character of the text."""
    codes, ranges = sorted(map(ord, letters)), []
    for code in codes:
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return "[" + "".join(f"{chr(low)}-{chr(high)}" for low, high in ranges) + "]"


_SINGLE, _FOLDS, _LONGER = _fold_differences()
_SPECIAL = _character_class(_SINGLE + "".join(_LONGER))
# Of these letters, only those that fold to a-z can change a token.
_TOKEN_FOLDS = {c: fold for c, fold in {**dict(zip(_SINGLE, _FOLDS)), **_LONGER}.items() if any("a" <= x <= "z" for x in fold)}
_TOKEN_SPECIAL = _character_class("".join(_TOKEN_FOLDS) + "".join(c.upper() for c in _TOKEN_FOLDS if len(c.upper()) == 1 and not c.upper().isascii()) + "\u1e9e")


def casefold(c: Column) -> Column:
    """Unicode case folding for comparison keys, equal to Python's ``str.casefold``.

    ``lower`` does most of it. The rare characters that fold otherwise (``ß`` to ``ss``, ``ς`` to
    ``σ``, ``µ`` to ``μ``, ligatures) are replaced only in texts that hold one.
    """
    lower = F.lower(c)
    longer = F.array(*[F.array(F.lit(letter), F.lit(fold)) for letter, fold in _LONGER.items()])
    folded = F.aggregate(longer, F.translate(lower, _SINGLE, _FOLDS), lambda text, pair: F.replace(text, F.get(pair, F.lit(0)), F.get(pair, F.lit(1))))
    return F.when(lower.rlike(_SPECIAL), folded).otherwise(lower)


def collapse_whitespace(c: Column) -> Column:
    """Trim and collapse inner runs of white space (spaces, tabs, newlines) to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def tokens(c: Column) -> Column:
    """All token matches of the casefolded text, in order; NULL text gives []."""
    folded = F.lower(c)
    for letter, fold in _TOKEN_FOLDS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(fold))
    text = F.when(c.rlike(_TOKEN_SPECIAL), folded).otherwise(F.lower(c))
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def token_set(c: Column) -> Column:
    """Distinct tokens of the text."""
    return F.array_distinct(tokens(c))


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or empty strings."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(c)
