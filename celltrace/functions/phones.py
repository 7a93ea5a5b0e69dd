"""Column expressions for phone numbers and the call's subscriber."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subscriber_key(call_type: str | Column = "call_type", to_phone: str | Column = "to_phone_enc",
                   from_phone: str | Column = "from_phone_enc") -> Column:
    """Phone of the subscriber whose network events belong to a call.

    The callee for a call of type exactly ``MT``; the caller for every other
    type, including ``MO``, lower case ``mt``, unknown values and NULL.
    """
    return F.when(_col(call_type) == F.lit("MT"), _col(to_phone)).otherwise(_col(from_phone))


def normalize_phone(c: str | Column) -> Column:
    """One comparable spelling of a phone number.

    Trims white space at both ends, drops one leading ``+`` and then every
    leading ``0``; an empty result becomes NULL.  Inner blanks and other
    characters are kept, so normalising twice changes nothing.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+\z", "")
    stripped = F.regexp_replace(F.regexp_replace(trimmed, r"^\+", ""), r"^0+", "")
    return F.when(stripped == F.lit(""), F.lit(None).cast("string")).otherwise(stripped)


def phone_format(c: str | Column) -> Column:
    """Spelling class of a phone value: null, canonical, no_plus, no_zero, padded or other."""
    v = _col(c)
    trimmed = F.regexp_replace(v, r"^\s+|\s+\z", "")

    def shape(x: Column) -> Column:
        return (x.rlike(r"^\+0[0-9]{10}\z") | x.rlike(r"^0[0-9]{10}\z") | x.rlike(r"^[1-9][0-9]{9}\z"))

    return (F.when(v.isNull(), "null")
            .when(v.rlike(r"^\+0[0-9]{10}\z"), "canonical")
            .when(v.rlike(r"^0[0-9]{10}\z"), "no_plus")
            .when(v.rlike(r"^[1-9][0-9]{9}\z"), "no_zero")
            .when((v != trimmed) & shape(trimmed), "padded")
            .otherwise("other"))


def is_canonical_phone(c: str | Column) -> Column:
    """True for ``+0`` followed by exactly ten ASCII digits."""
    return _col(c).rlike(r"^\+0[0-9]{10}\z")
