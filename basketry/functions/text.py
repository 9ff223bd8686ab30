"""Text rules: product-name title case and email shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that have case (upper, lower or title case, Unicode rules).
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# local@domain.suffix, where local and domain are word characters (Unicode
# letters, digits, underscore), dots or hyphens, and the suffix is word
# characters. The whole text must match: outer spaces fail.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.\-]+@[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+\z"


def normalize_name(name: Column) -> Column:
    """Trim outer white space and title-case every run of cased letters.

    In each maximal run of cased letters the first letter takes its title-case
    form and the rest their lower-case form; digits, hyphens, apostrophes and
    inner spacing stay. So 't-shirt' gives 'T-Shirt' and '3d' gives '3D'.
    """
    trimmed = F.regexp_replace(name, _OUTER_SPACE, "")
    runs = F.regexp_extract_all(trimmed, F.lit(_RUNS), 0)
    return F.when(trimmed == F.lit(""), trimmed).otherwise(
        F.array_join(F.transform(runs, lambda run: F.initcap(run)), ""))


def is_valid_email(email: Column) -> Column:
    """True when the email is shaped local@domain.suffix; False when null."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))
