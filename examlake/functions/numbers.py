"""Parse the numeric formats used in the microdata.

A field may be padded with Unicode whitespace and may use a comma or a dot as the decimal separator.
An exponent is valid only after a decimal separator. Anything else, including `NaN`, `Infinity` and
`1e3`, is invalid and parses to null. Invalid values never fail a job, even in ANSI mode.

Parsing uses a fast path for the common format and falls back to the full grammar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from examlake.functions.text import quoted

_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = r"[+-]?(?:[0-9]+|(?:[0-9]+[.,][0-9]*|[.,][0-9]+)(?:[eE][+-]?[0-9]+)?)"
_NUMBER = rf"r'\A{_PADDING}({_DIGITS}){_PADDING}\z'"

# Convert a valid numeric string to a bigint if it is an integer, i.e. if rounding leaves its
# significant digits unchanged. This check stays exact beyond double precision.
_TO_INTEGER_LAMBDA = r"""number -> CASE
    WHEN NOT number RLIKE r'\A[^eE]*[1-9]' THEN 0L
    WHEN abs(double(number)) < 1 THEN NULL
    WHEN btrim(regexp_replace(number, '[eE].*|[^0-9]', ''), '0')
        = btrim(string(try_cast(number AS DECIMAL(38, 0))), '-0')
        THEN try_cast(try_cast(number AS DECIMAL(38, 0)) AS BIGINT)
END"""


def _normalize_number(field: str) -> str:
    return f"replace(regexp_extract({field}, {_NUMBER}, 1), ',', '.')"


def raw_real(name: str) -> Column:
    """Parse string column `name` as a double; invalid and out-of-range values become null."""
    field = quoted(name)
    value = f"try_cast({_normalize_number(field)} AS DOUBLE)"
    return F.expr(rf"""CASE
            WHEN {field} RLIKE r'\A-?[0-9]{{1,18}}[.,][0-9]*\z'
                THEN CAST(replace({field}, ',', '.') AS DOUBLE)
            WHEN {field} RLIKE {_NUMBER} AND abs({value}) < double('Infinity') THEN {value}
        END""")


def raw_integer(name: str) -> Column:
    """Parse string column `name` as a bigint, or null if invalid, fractional or out of range.

    Values such as `3,0` and `1.5e3` count as integers.
    """
    field = quoted(name)
    # Uncommon formats use a lambda, which Spark interprets. With codegen, a dozen columns would
    # produce a method too large for the JVM to compile, making the query three times slower.
    return F.expr(rf"""CASE
            WHEN {field} RLIKE r'\A[0-9]{{1,18}}\z' THEN CAST({field} AS BIGINT)
            WHEN {field} RLIKE {_NUMBER} THEN transform(array({_normalize_number(field)}), {_TO_INTEGER_LAMBDA})[0]
        END""")


def parse_plain_integer(name: str) -> Column:
    """Parse column `name` as a bigint if it is digits with optional sign and padding, else null."""
    digits = F.regexp_extract(
        quoted(name), rf"\A{_PADDING}([+-]?[0-9]+){_PADDING}\z", 1
    )
    return F.when(digits != "", digits).try_cast("bigint")


def is_missing(name: str) -> Column:
    """Check whether a numeric field was omitted: null, blank or only a decimal separator."""
    field = quoted(name)
    return F.expr(rf"{field} IS NULL OR {field} RLIKE r'\A{_PADDING}[.,]?{_PADDING}\z'")
