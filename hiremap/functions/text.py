"""Column expressions that clean identifiers, codes and labels.

Everything here is a native Spark expression (regular expressions, ``translate``,
``upper``), so cleaning runs inside whole-stage code generation on the executors
and never goes through Python rows.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five ASCII white-space characters that identifiers lose everywhere:
# space, tab, line feed, form feed and carriage return.
ASCII_SPACE_CLASS = "[ \\t\\n\\f\\r]"

# Leading or trailing characters with the Unicode White_Space property
# (this includes the no-break spaces U+00A0 and U+202F).
OUTER_UNICODE_SPACE = "^\\p{IsWhite_Space}+|\\p{IsWhite_Space}+$"

# Characters that a label turns into a word separator: the ASCII white space,
# the hyphen, the ASCII apostrophe and the typographic apostrophe U+2019.
LABEL_SEPARATORS = "[ \\t\\n\\f\\r'\\u2019-]+"

# Legal-form words dropped from company names before they are compared.
LEGAL_FORMS = ("SA", "SAS", "SASU", "SARL", "EURL")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), OUTER_UNICODE_SPACE, "")


def clean_identifier(c: Column | str) -> Column:
    """Delete ASCII white space everywhere, then strip outer Unicode white space.

    Case and punctuation are kept, so ``' 001 A\\t'`` becomes ``'001A'``. Null stays null.
    """
    return strip_unicode_space(F.regexp_replace(_col(c), ASCII_SPACE_CLASS, ""))


def clean_label(c: Column | str) -> Column:
    """Label cleaning: separators to one space, outer white space trimmed, upper case.

    Tabs, line breaks, hyphens and both apostrophes become a space, runs collapse to
    one space, the value is trimmed and upper-cased. Accents and inner no-break
    spaces are kept; a blank value becomes ``''``.
    """
    spaced = F.regexp_replace(_col(c), LABEL_SEPARATORS, " ")
    return F.upper(strip_unicode_space(spaced))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Pairs (precomposed character, base character) built from Unicode NFD.

    A character is mapped when its canonical decomposition, once combining marks are
    removed, is a single different character (``é`` -> ``e``, ``Å`` -> ``A``).
    Characters that do not decompose canonically (``Œ``, ``Æ``, ``Ø``, ``Ł``) are
    left alone, as NFD leaves them.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not unicodedata.category(x).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(c: Column | str) -> Column:
    """Unicode NFD followed by removal of combining marks, as a native expression.

    Precomposed letters are mapped to their base letter with one ``translate`` and
    any remaining combining mark is removed with a regular expression.
    """
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), "\\p{M}", "")


def clean_label_folded(c: Column | str) -> Column:
    """``clean_label`` followed by ``fold_accents``."""
    return fold_accents(clean_label(c))


def canonical_code(c: Column | str) -> Column:
    """Canonical five-character postal or commune code, or null.

    White space is deleted and the value upper-cased; exactly four digits get a
    leading zero (a lost leading zero), five digits or a Corsican ``2A``/``2B`` code
    are kept, and anything else is null. Longer values are never truncated.
    """
    v = F.upper(clean_identifier(c))
    # The cleaned value is referenced once, so the cleaning is generated once.
    kept = F.nullif(F.regexp_extract(v, "^([0-9]{4,5}|2[AB][0-9]{3})$", 1), F.lit(""))
    return F.lpad(kept, 5, "0")


def canonical_naf(c: Column | str) -> Column:
    """Industry code in the ``NN.NNL`` form.

    White space is removed and the value upper-cased; a four-digit-plus-letter value
    gets its dot back (``6201z`` -> ``62.01Z``). Other values are kept as cleaned.
    """
    v = F.upper(F.regexp_replace(_col(c), "\\p{IsWhite_Space}+", ""))
    return F.regexp_replace(v, "^([0-9]{2})([0-9]{2}[A-Z])$", "$1.$2")


def trimmed_or_null(c: Column | str) -> Column:
    """Outer white space trimmed; an empty result becomes null."""
    v = strip_unicode_space(c)
    return F.when(v != "", v)


def company_name_key(c: Column | str) -> Column:
    """Comparable company name: ASCII upper case letters and digits, legal forms removed.

    Accents are folded, everything outside ``A-Z0-9`` becomes a space, the words
    SA, SAS, SASU, SARL and EURL are removed and spaces are collapsed and trimmed.
    """
    v = F.upper(fold_accents(c))
    v = F.regexp_replace(v, "[^A-Z0-9]+", " ")
    forms = "|".join(LEGAL_FORMS)
    v = F.regexp_replace(v, f"\\b({forms})\\b", " ")
    return F.trim(F.regexp_replace(v, " +", " "))
