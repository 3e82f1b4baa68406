"""Text folding for matching people across records: case, spacing, accents and Cyrillic script.

Everything is expressed with built-in Spark functions (``translate``, ``regexp_replace``), so it
runs inside whole-stage code generation without Python.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


# Latin letters without a Unicode decomposition, as commonly written in plain letters.
PLAIN_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "ð": "d", "ħ": "h", "ı": "i", "ŧ": "t", "ŋ": "n"}
PLAIN_PAIRS = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters with diacritics and the plain ASCII letter each is built on, derived
    from the Unicode decompositions of all Latin blocks, and letters that have none."""
    src, dst = list(PLAIN_LETTERS), list(PLAIN_LETTERS.values())
    for cp in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(cp)
        if not ch.islower():
            continue
        base = unicodedata.normalize("NFKD", ch)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha() and all(unicodedata.combining(c) for c in base[1:]):
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Lower-case Cyrillic letters and their Latin transliteration (one letter each).
CYRILLIC_SINGLE = "абвгдезийклмнопрстуфыэъь"
LATIN_SINGLE = "abvgdeziiklmnoprstufye"
# Cyrillic letters transliterated by several Latin letters.
CYRILLIC_MULTI = {"ё": "e", "ж": "zh", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ю": "yu", "я": "ya"}


def fold_text(c: Column) -> Column:
    """Lower case; Cyrillic transliterated to Latin; accents removed; runs of white space and
    punctuation collapsed to one space; trimmed. Empty results become NULL."""
    out = F.lower(c)
    for cyr, lat in (CYRILLIC_MULTI | PLAIN_PAIRS).items():
        out = F.regexp_replace(out, cyr, lat)
    # translate() drops characters beyond the replacement string: the hard and soft signs.
    out = F.translate(out, CYRILLIC_SINGLE, LATIN_SINGLE)
    out = F.translate(out, ACCENTED, UNACCENTED)
    out = F.trim(F.regexp_replace(out, r"[\s  -  　\p{Punct}]+", " "))
    return F.when(out != "", out)
