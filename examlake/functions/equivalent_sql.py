"""DuckDB SQL equivalents of the column functions, used by the other `equivalent_sql` modules."""

from __future__ import annotations

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_NUMBER = r"[+-]?([0-9]+|([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def blank_to_null(text: str) -> str:
    return f"nullif({strip_whitespace(text)}, '')"


def _extract_number_text(text: str) -> str:
    return f"nullif(regexp_extract(replace({strip_whitespace(text)}, ',', '.'), '^{_NUMBER}$'), '')"


def raw_real(text: str) -> str:
    value = f"try_cast({_extract_number_text(text)} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def raw_integer(text: str) -> str:
    number = _extract_number_text(text)
    return f"CASE WHEN try_cast({number} AS DOUBLE) % 1 = 0 THEN try_cast({number} AS BIGINT) END"


def title_case(text: str) -> str:
    return rf"""array_to_string([
        CASE WHEN NOT regexp_matches({text}[i], '\pL') THEN {text}[i]
             WHEN i > 1 AND regexp_matches({text}[i - 1], '\pL') THEN lower({text}[i])
             ELSE upper({text}[i]) END
        FOR i IN range(1, length({text}) + 1)], '')"""
