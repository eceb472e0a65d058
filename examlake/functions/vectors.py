"""Column functions for answer vectors: strings with one character per question, indexed from 1."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from examlake.functions.text import quoted

_MAX_STRING_LENGTH = 2**31 - 1


def to_char_array(vector: Column | str) -> Column:
    """Split the vector into an array of characters; an empty vector becomes null."""
    return F.when(F.octet_length(vector) > 0, F.split(vector, ""))


def is_option(character: Column) -> Column:
    """Check whether a single character is a valid answer option (A to E)."""
    return character.between("A", "E")


def parse_correctness(character: Column) -> Column:
    """Parse a correctness flag as 1 or 0; any other character becomes null."""
    return F.when(character == "1", 1).when(character == "0", 0).cast("bigint")


def count_occurrences(vector: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in the vector."""
    remaining_chars = F.replace(vector, F.lit(character))
    return (F.octet_length(vector) - F.octet_length(remaining_chars)).cast("bigint")


def extract_positions(name: str, positions: Sequence[int]) -> Column:
    """Extract the characters of column `name` at ascending `positions`, skipping any past the end.

    Consecutive positions are merged into ranges, so a complete booklet needs only one `substring`.
    """
    valid_positions = [
        position for position in positions if position <= _MAX_STRING_LENGTH
    ]
    spans = [
        [position for _, position in group]
        for _, group in groupby(
            enumerate(valid_positions), key=lambda pair: pair[1] - pair[0]
        )
    ]
    substring_exprs = [
        f"substring({quoted(name)}, {span[0]}, {len(span)})" for span in spans
    ]
    return F.expr(f"coalesce(concat({', '.join(substring_exprs)}), '')")
