"""Price cleaning as native column expressions.

Raw prices are page texts such as ``£1,234.50``.  The lenient cleaner
removes every pound sign and comma, trims Unicode white space and accepts
only an ASCII decimal number that is finite.  The strict cleaner removes
only the pound sign and fails the job on anything it cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.values import col_of, is_finite, strip_unicode

# An ASCII decimal number with optional sign, fraction and exponent.
PRICE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
POUND = "£"


def _read_number(text: Column) -> Column:
    number = F.when(text.rlike(PRICE_PATTERN), text.try_cast("double"))
    return F.when(is_finite(number), number)


def parse_price(raw: Column | str, drop: str = POUND + ",") -> Column:
    """Lenient price: remove ``drop`` characters, trim, read; else null.

    ``$5``, ``Â£5.00``, ``N/A``, ``nan``, ``inf``, ``1d`` and ``0x1p3`` are
    rejected, and so is a null price.
    """
    return _read_number(strip_unicode(F.translate(col_of(raw), drop, "")))


def parse_price_strict(raw: Column | str, symbol: str = POUND) -> Column:
    """Strict price: remove ``symbol`` only; any unreadable value fails the job."""
    raw = col_of(raw)
    number = _read_number(strip_unicode(F.replace(raw, F.lit(symbol), F.lit(""))))
    return F.when(number.isNotNull(), number).otherwise(
        F.raise_error(F.concat(F.lit("price does not convert: "),
                               F.coalesce(raw, F.lit("<null>")))))


def default_price(raw: Column | str, default: str = "0") -> Column:
    """Count an absent price as the text ``default`` before cleaning."""
    return F.coalesce(col_of(raw), F.lit(default))


def digits_only(raw: Column | str) -> Column:
    """Keep the Unicode decimal digits of a text, in order, as a string."""
    return F.regexp_replace(col_of(raw), r"\P{Nd}", "")


def reject_reason(raw: Column | str, value: Column | str) -> Column:
    """Why a lenient parse failed: 'null_price' or 'unreadable_price'."""
    raw, value = col_of(raw), col_of(value)
    return F.when(raw.isNull(), F.lit("null_price")) \
        .when(value.isNull(), F.lit("unreadable_price"))
