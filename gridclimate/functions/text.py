"""String column expressions: codes, names, slugs and file-name years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_code(col: Column | str, width: int = 4) -> Column:
    """Municipality number as text, left-padded with zeros (301 -> '0301')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c.cast("string"), width, "0")


def preferred_name(names: Column | str, languages: Column | str, language: str = "nor") -> Column:
    """The name tagged with ``language`` in position 1 or 2, else the first name.

    Positions are 1-based and a third position is never tried; absent
    elements are NULL rather than errors.
    """
    n = F.col(names) if isinstance(names, str) else names
    lang = F.col(languages) if isinstance(languages, str) else languages
    first, second = F.try_element_at(n, F.lit(1)), F.try_element_at(n, F.lit(2))
    return (
        F.when(F.try_element_at(lang, F.lit(1)) == language, first)
        .when(F.try_element_at(lang, F.lit(2)) == language, second)
        .otherwise(first)
    )


def slugify(col: Column | str) -> Column:
    """Runs of non-word characters become '-', then lower case; Unicode-aware."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)\W+", "-"))


def year_from_name(col: Column | str) -> Column:
    """The four digits right before ``.nc`` as an integer, NULL if absent.

    Evaluated on every grid row, so it uses fixed-position string functions
    instead of a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.substring(c, -7, 4)
    ok = c.endswith(".nc") & (F.length(c) >= 7) & (F.translate(digits, "0123456789", "") == "")
    return F.when(ok, digits.cast("int"))


def year_after_underscore(col: Column | str) -> Column:
    """The four digits right after the first underscore of a file name."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^[^_]*_(\d{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def base_name(col: Column | str) -> Column:
    """Last path component of a path or URL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([^/]*)$", 1)
