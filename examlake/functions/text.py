"""Clean text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)

# Default label for codes missing from a lookup table ("não disponível").
UNKNOWN = "N/D"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(strip_whitespace(text), F.lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of letters, so that `D'OESTE` becomes `D'Oeste`.

    Any non-letter is a word boundary, whereas Spark's `initcap` only splits on spaces.
    """

    def capitalize(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")
