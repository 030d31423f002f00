"""Column expressions whose missing-value rules differ from Spark's defaults.

The analysis was first written for a data-frame language in which a test on a
missing value is missing, set membership is never missing, sums are missing
when any input is, and text keys spell a missing part as ``NA``.  Each helper
states one of those rules as a plain Spark expression, so every stage can use
it without row-at-a-time Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotshift.config import BOROUGH_DIGITS, NON_RESIDENTIAL_R_CLASSES, OFFICE_CLASSES_OUTSIDE_O, RESIDENTIAL_GROUPS


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_of(c: Column | str, values: Iterable) -> Column:
    """Set membership that is never NULL: a NULL value belongs to no set."""
    return F.coalesce(as_col(c).isin(list(values)), F.lit(False))


def if_else(test: Column, yes, no) -> Column:
    """Conditional whose result is NULL when the test is NULL."""
    return F.when(test, yes).when(~test, no)


def zero_to_null(c: Column | str) -> Column:
    """The 0 sentinel becomes NULL; other values, NULL included, stay."""
    return F.nullif(as_col(c), F.lit(0))


def replace_zero(c: Column | str, other: Column | str) -> Column:
    """``other`` where ``c`` is exactly 0; NULL stays NULL."""
    c = as_col(c)
    return F.when(c == 0, as_col(other)).otherwise(c)


def first_char(c: Column | str) -> Column:
    """First character; NULL for NULL, empty for empty text."""
    return F.substring(as_col(c), 1, 1)


def borough_digit(borough: Column | str = "borough", bbl: Column | str = "bbl") -> Column:
    """Borough digit: 1-5 for the exact codes, else the raw key's first character.

    A NULL borough gives NULL; an unknown code falls back to ``bbl`` (NULL when
    ``bbl`` is NULL or empty).
    """
    b = as_col(borough)
    expr = None
    for code, digit in BOROUGH_DIGITS:
        expr = F.when(b == code, F.lit(digit)) if expr is None else expr.when(b == code, F.lit(digit))
    return expr.when(b.isNotNull(), F.nullif(first_char(bbl), F.lit("")))


def number_text(c: Column | str) -> Column:
    """Text read as a number and written back without leading zeros or a
    needless decimal point; NULL when it cannot be read."""
    d = as_col(c).try_cast("double")
    whole = F.when(F.round(d, 0) == d, d.try_cast("decimal(38,0)").cast("string"))
    return whole.otherwise(d.cast("string"))


def compose_key(*parts: Column | str, whole: tuple[Column | str, ...] = ()) -> Column:
    """Join numeric parts with ``_``; a NULL or unreadable part is spelled ``NA``.

    ``parts`` are read as numbers first; ``whole`` parts are integer columns
    that are already written without leading zeros and are only cast.
    """
    texts = [F.coalesce(number_text(p), F.lit("NA")) for p in parts]
    texts += [F.coalesce(as_col(p).cast("string"), F.lit("NA")) for p in whole]
    return F.concat_ws("_", *texts)


def unpack_key(packed: Column | str) -> Column:
    """Decode a packed lot key (digit, block, four-digit lot) into ``d_block_lot``.

    ``packed`` is a whole number.  Its decimal text splits into its first
    character, the middle up to the fifth-last character and the last four
    characters, each read as a number.  0 and NULL mean "no key" and give NULL,
    so ``1000160100`` becomes ``1_16_100``.
    """
    p = as_col(packed)
    text = p.cast("string")
    head = text.substr(F.lit(1), F.lit(1))
    middle = text.substr(F.lit(2), F.length(text) - F.lit(5))
    tail = F.substring(text, -4, 4)
    # Pieces of a whole number are whole: every row has a key, and reading them as decimals costs several times as much.
    parts = tuple(part.try_cast("long") for part in (head, middle, tail))
    return F.when(p.isNull() | (p == 0), F.lit(None).cast("string")).otherwise(compose_key(whole=parts))


def lenient_long(c: Column | str) -> Column:
    """Text read as a whole number: digits with an optional sign, decimal part
    and exponent; NULL when empty, padded, unreadable or not whole."""
    c = as_col(c)
    shaped = c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    d = c.try_cast("decimal(38,10)")
    return F.when(shaped & (F.round(d, 0) == d), d.try_cast("long"))


DATE_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"


def parse_mdy(c: Column | str, pivot: int = 69) -> Column:
    """Month/day/year text as a date.

    Month and day take one or two digits, the year two or four; two-digit
    years from ``pivot`` up are 19xx, below it 20xx.  Text of another shape
    and dates that do not exist give NULL.
    """
    c = as_col(c)
    # Java compiles no long methods, and a panel row has many expressions: this one is kept short.
    century = F.when(c.rlike("/[0-9]{4}$"), "").when(F.substring(c, -2, 2) >= f"{pivot:02d}", "19").otherwise("20")
    text = F.concat(century, F.regexp_replace(c, DATE_SHAPE, "$3-$1-$2"))
    return F.when(c.rlike(DATE_SHAPE), text.try_cast("date"))


def class_group(bldg_class: Column | str = "bldg_class") -> Column:
    return first_char(bldg_class)


def is_office_class(bldg_class: Column | str = "bldg_class") -> Column:
    """Group O or one of the office codes of group R; never NULL."""
    return member_of(class_group(bldg_class), ["O"]) | member_of(bldg_class, OFFICE_CLASSES_OUTSIDE_O)


def is_residential_class(bldg_class: Column | str = "bldg_class") -> Column:
    """Groups C and D, and group R except its non-residential codes; never NULL."""
    group = class_group(bldg_class)
    return member_of(group, RESIDENTIAL_GROUPS) | (
        member_of(group, ["R"]) & ~member_of(bldg_class, NON_RESIDENTIAL_R_CLASSES)
    )


def strict_add(*cols: Column | str) -> Column:
    """Row sum that is NULL when any term is NULL."""
    total = as_col(cols[0])
    for c in cols[1:]:
        total = total + as_col(c)
    return total
