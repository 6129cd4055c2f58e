"""Display labels for snake-case category names.

The label is what Python's ``str.replace('_', ' ').title()`` gives, computed
with built-in column functions so it stays in the JVM: underscores become
spaces, the text is split into runs of letters and runs of anything else, and
each run gets its first character upper-cased and the rest lower-cased.  A
digit, apostrophe or hyphen therefore starts a new word: ``3d_printers`` ->
``3D Printers``, ``men's_wear`` -> ``Men'S Wear``, ``e-books`` -> ``E-Books``
(``initcap`` would give ``3d``, ``Men's`` and ``E-books``).  Nothing is
trimmed; null or empty text gives ``N/A``.

Known limit: Python treats caseless letters (for example CJK) as word breaks
and title-cases ``ß`` as ``Ss``; this rule does neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "N/A"

# A run of letters, or a run of anything that is not a letter.
_RUNS = r"(\p{L}+|\P{L}+)"


def title_runs(text: Column) -> Column:
    """Upper-case the first character of every letter run, lower-case the rest."""
    runs = F.regexp_extract_all(text, F.lit(_RUNS), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ),
        "",
    )


def category_label(english: str | Column) -> Column:
    """``bed_bath_table`` -> ``Bed Bath Table``; null or empty -> ``N/A``."""
    c = F.col(english) if isinstance(english, str) else english
    return F.when(c.isNull() | (c == F.lit("")), F.lit(MISSING_LABEL)).otherwise(
        title_runs(F.replace(c, F.lit("_"), F.lit(" ")))
    )
