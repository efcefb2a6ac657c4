"""Column-level cleansing rules.

Each rule maps input columns to one output ``Column`` built only from Spark built-ins,
so the rules stay inside whole-stage code generation and compose into one projection.
"Blank" throughout means NULL, or empty once leading and trailing U+0020 spaces are
removed; Spark's ``trim`` removes exactly those spaces and keeps tabs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# CRM gender codes, matched by the first letter of the upper-cased, untrimmed value.
CRM_GENDER_PREFIXES = {"M": "Male", "F": "Female"}
# CRM marital status codes, matched by the first letter of the upper-cased, untrimmed value.
CRM_MARITAL_PREFIXES = {"M": "Married", "S": "Single"}
# ERP gender spellings after trimming and upper-casing.
ERP_GENDER_SYNONYMS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# CRM product line codes after trimming and upper-casing.
PRODUCT_LINES = {"R": "Road", "M": "Mountain", "S": "Other Sales", "T": "Touring"}
# ERP country spellings after trimming and upper-casing; unlisted values keep their case.
COUNTRY_SYNONYMS = {"US": "USA", "UNITED STATES": "USA", "DE": "Germany"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL or for text that is empty after trimming U+0020 spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def decode_prefix(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN,
                  trim: bool = False) -> Column:
    """Decode by the leading characters of the upper-cased value.

    The value is matched untrimmed by default, so ``' M'`` is not ``'M'``; ``trim=True``
    removes surrounding spaces first.
    """
    c = _col(c)
    key = F.upper(F.trim(c)) if trim else F.upper(c)
    expr = F.when(is_blank(c), F.lit(default))
    for prefix, value in mapping.items():
        expr = expr.when(key.startswith(prefix), F.lit(value))
    return expr.otherwise(F.lit(default))


def decode(c: Column | str, mapping: Mapping[str, str], default: str | None = UNKNOWN,
           keep_unmapped: bool = False) -> Column:
    """Decode the trimmed, upper-cased value through ``mapping``.

    Blank input gives ``default``. Unmapped input gives ``default``, or the trimmed
    value with its case kept when ``keep_unmapped`` is set.
    """
    c = _col(c)
    key = F.upper(F.trim(c))
    expr = F.when(is_blank(c), F.lit(default))
    for code, value in mapping.items():
        expr = expr.when(key == F.lit(code), F.lit(value))
    return expr.otherwise(F.trim(c) if keep_unmapped else F.lit(default))


def clean_name(c: Column | str, default: str = UNKNOWN) -> Column:
    """Blank gives ``default``; otherwise trimmed, each space-separated word capitalised."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(F.initcap(F.trim(c)))


def key_segment(c: Column | str, start: int, length: int | None = None,
                replace: tuple[str, str] | None = None) -> Column:
    """Characters ``start``.. (1-based) of a key, optionally translating one character."""
    c = _col(c)
    seg = F.substring(c, start, length) if length is not None else c.substr(F.lit(start), F.lit(2**31 - 1))
    if replace is not None:
        seg = F.translate(seg, replace[0], replace[1])
    return seg


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``; case-sensitive and untrimmed."""
    c = _col(c)
    return F.when(c.startswith(prefix), c.substr(F.lit(len(prefix) + 1), F.lit(2**31 - 1))).otherwise(c)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def in_order(*cols: Column | str, open_ended_ok: bool = False) -> Column:
    """True when every column is non-NULL and each is <= the next; otherwise false.

    With ``open_ended_ok`` a NULL last column counts as an open end, so an open
    version range is valid.
    """
    cs = [_col(c) for c in cols]
    if open_ended_ok:
        *head, last = cs
        return F.when(last.isNull(), in_order(*head) if len(head) > 1 else head[0].isNotNull()) \
            .otherwise(in_order(*cs))
    cond = cs[0] <= cs[1]
    for a, b in zip(cs[1:], cs[2:]):
        cond = cond & (a <= b)
    return F.coalesce(cond, F.lit(False))


def fill_null(c: Column | str, value) -> Column:
    """``value`` where the column is NULL; other values, negatives included, pass."""
    return F.coalesce(_col(c), F.lit(value))


def as_date(c: Column | str, strict: bool = True) -> Column:
    """Cast to a date; ``strict=False`` turns malformed text into NULL instead of an error."""
    c = _col(c)
    return c.cast("date") if strict else c.try_cast("date")


def is_open(end: Column | str) -> Column:
    """True when a version's end date is NULL."""
    return _col(end).isNull()


def compact_date(c: Column | str) -> Column:
    """Parse an integer ``yyyyMMdd``; anything but 8 digits naming a real day is NULL.

    The range check keeps 0, 7-digit and negative values away from the parser, which
    would otherwise read a sign or a short year.
    """
    c = _col(c).cast("long")
    return F.when(c.between(10000101, 99991231), F.try_to_date(c.cast("string"), "yyyyMMdd"))


def repair_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Line amount: |price| * quantity when both are known, else a positive raw amount.

    64-bit arithmetic, so large quantities cannot overflow.
    """
    amount, qty, price = _col(amount).cast("long"), _col(qty).cast("long"), _col(price).cast("long")
    return F.coalesce(F.abs(price) * qty, F.when(amount > 0, amount))


def repair_price(repaired_amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price: a positive raw price, else |repaired amount| / quantity when quantity > 0."""
    repaired_amount, qty, price = _col(repaired_amount), _col(qty), _col(price)
    return (F.when(price > 0, price.cast("double"))
            .when(qty > 0, F.abs(repaired_amount).cast("double") / qty.cast("double")))


def age_years(birth: Column | str, as_of: _dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``; a birthday on ``as_of`` counts."""
    b = _col(birth)
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) * 100 + F.dayofmonth(ref)) < (F.month(b) * 100 + F.dayofmonth(b))
    return F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def plausible_age(birth: Column | str, as_of: _dt.date, lo: int = 18, hi: int = 100) -> Column:
    """True when the birth date is known, not after ``as_of`` and the age is in [lo, hi]."""
    b = _col(birth)
    return F.coalesce((b <= F.lit(as_of)) & age_years(b, as_of).between(lo, hi), F.lit(False))


def only_before(c: Column | str, as_of: _dt.date) -> Column:
    """The date when it is strictly before ``as_of``, else NULL."""
    c = _col(c)
    return F.when(c < F.lit(as_of), c)


def first_known(cols: Sequence[Column | str], unknown: str = UNKNOWN) -> Column:
    """The first value that is neither NULL nor ``unknown``; ``unknown`` when none is."""
    return F.coalesce(*[F.nullif(_col(c), F.lit(unknown)) for c in cols], F.lit(unknown))


def normalise_customer_number(c: Column | str) -> Column:
    """Conform a customer number across systems: trim, upper-case, drop one NAS, drop dashes."""
    return strip_chars(strip_prefix(F.upper(F.trim(_col(c))), "NAS"), "-")
