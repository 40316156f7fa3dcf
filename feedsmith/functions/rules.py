"""Validation rules as named Column predicates.

A rule is a ``(name, failed)`` pair where ``failed`` is a boolean Column that is
true when the row breaks the rule. ``failed`` never evaluates to NULL: an unknown
outcome counts as a failure. ``reasons`` folds a rule list into the sorted array
of failed rule names, which is empty exactly when the row is valid.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, ASCII digits with an optional fraction, an
# optional exponent. Text such as 'NaN', 'Infinity', '12,50' or non-ASCII digits
# is not numeric.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Numbers are held as decimal(38,6); the cast rounds half-up to six places and
# yields NULL when the value does not fit.
NUMERIC_TYPE = "decimal(38,6)"

Rule = tuple[str, Column]


# Unicode White_Space characters, the set trimmed around values (``trim`` alone
# removes only spaces): tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad .. hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _shifted(s: Column) -> Column:
    """The number of a literal with a long exponent: its significant digits with the decimal point moved, without a cast
    of the exponent's power. More than 17 exponent digits outweigh any text, so the sign decides."""
    low = F.lower(s)
    mantissa, exponent = F.substring_index(low, "e", 1), F.substring_index(low, "e", -1)
    unsigned = F.ltrim(mantissa, F.lit("+-"))
    digits = F.replace(unsigned, F.lit("."), F.lit(""))
    significant = F.ltrim(digits, F.lit("0"))
    power = exponent.try_cast("bigint")
    # the value is 0.<significant> times ten to this power
    place = F.length(F.substring_index(unsigned, ".", 1)) - F.length(digits) + F.length(significant) + power
    # 32 whole places, six decimals and the digit that rounds them
    plain = F.concat(F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit("")), F.lit("0."), F.substring(significant, 1, 39), F.lit("e"),
                     place.cast("string"))
    far = power.isNull() | (F.abs(power) >= 10 ** 17)
    nothing = F.lit(None).cast(NUMERIC_TYPE)
    return (F.when(far, F.when(exponent.startswith("-"), F.lit(0).cast(NUMERIC_TYPE)).otherwise(nothing))
             .when(place > 32, nothing).when(place < -6, F.lit(0).cast(NUMERIC_TYPE)).otherwise(plain.try_cast(NUMERIC_TYPE)))


def to_number(c: Column) -> Column:
    """The numeric value of a text field, or NULL when it is not numeric.

    Literals without an exponent, or with one of at most 9999 in magnitude, are
    cast directly (half-up to six places, NULL when they do not fit). Zero is 0
    whatever its exponent (the cast rejects '0E40'). For larger exponents, at which a
    cast fails outright, the decimal point is moved in the text.
    """
    s = strip_ws(c)
    no_exponent = (F.instr(s, "e") == 0) & (F.instr(s, "E") == 0)
    low = F.lower(s)
    zero_mantissa = F.translate(F.substring_index(low, "e", 1), "+-0.", "") == ""
    moderate = F.abs(F.substring_index(low, "e", -1).try_cast("bigint")) <= 9999
    # inside a lambda the rare case stays out of the generated code of the common ones
    rare = F.element_at(F.transform(F.array(s), _shifted), 1)
    return (F.when(~s.rlike(DECIMAL_LITERAL), F.lit(None).cast(NUMERIC_TYPE))
             .when(no_exponent, s.try_cast(NUMERIC_TYPE))
             .when(zero_mantissa, F.lit(0).cast(NUMERIC_TYPE))
             .when(moderate, s.try_cast(NUMERIC_TYPE))
             .otherwise(rare))


def missing(name: str, c: Column) -> Rule:
    """The field is absent or NULL (empty text passes)."""
    return (f"{name}_missing", c.isNull())


def not_numeric(name: str, c: Column, number: Column) -> Rule:
    """A present field whose text is not a decimal literal fitting decimal(38,6)."""
    return (f"{name}_not_numeric", c.isNotNull() & number.isNull())


def not_positive(name: str, number: Column) -> Rule:
    """A numeric field whose rounded value is zero or below."""
    return (f"{name}_not_positive", number.isNotNull() & (number <= F.lit(0)))


def not_at_most(name: str, smaller: Column, larger: Column) -> Rule:
    """Fails unless both numbers exist and ``smaller <= larger`` (compared as numbers)."""
    ok = smaller.isNotNull() & larger.isNotNull() & (smaller <= larger)
    return (name, ~F.coalesce(ok, F.lit(False)))


def reasons(rules: Iterable[Rule]) -> Column:
    """Sorted array of the names of failed rules; NULL outcomes count as failures."""
    flags = [F.when(F.coalesce(failed, F.lit(True)), F.lit(name)) for name, failed in rules]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*flags)))
