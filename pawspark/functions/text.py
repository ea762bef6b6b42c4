"""Text helpers: empty-as-NULL, lengths, identity keys and form-field parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: ColumnOrName) -> Column:
    """NULL for NULL or the empty string, else the value (falsy text is NULL)."""
    return F.nullif(_c(c), F.lit(""))


def rtrim_len(c: ColumnOrName) -> Column:
    """Character length after dropping trailing spaces (the VARCHAR check)."""
    return F.char_length(F.rtrim(_c(c)))


def over_limit(c: ColumnOrName, limit: int) -> Column:
    """True when text is too long for a VARCHAR(limit); NULL text is not."""
    return F.coalesce(rtrim_len(c) > F.lit(limit), F.lit(False))


def email_key(c: ColumnOrName) -> Column:
    """Adopter identity: the e-mail without outer white space, lower-cased."""
    return F.lower(F.regexp_replace(_c(c), r"^\s+|\s+$", ""))


def phone_key(c: ColumnOrName, min_digits: int = 8) -> Column:
    """The ASCII digits of a phone number, or NULL with fewer than min_digits."""
    digits = F.regexp_replace(_c(c), r"[^0-9]", "")
    return F.when(F.char_length(digits) >= min_digits, digits)


# A form's age field: optional leading white space and sign, then base-10
# digits; whatever follows is ignored ('12abc' is 12, '1.9' and '1e2' are 1).
_LEADING_INT = r"^\s*([+-]?[0-9]+)"


def parse_age(c: ColumnOrName) -> Column:
    """Typed age in months: NULL for NULL, '' or text without a 32-bit integer."""
    digits = F.regexp_extract(nz(c), _LEADING_INT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def age_invalid(c: ColumnOrName) -> Column:
    """True when a non-empty age has no leading integer that fits 32 bits."""
    return nz(c).isNotNull() & parse_age(c).isNull()


def checkbox(c: ColumnOrName) -> Column:
    """A form checkbox: true exactly for 'on', never NULL."""
    return _c(c).eqNullSafe("on")
