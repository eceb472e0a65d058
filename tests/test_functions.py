"""Test column functions against known values and Python reference implementations."""

import math
import random
import re
import sys
from fractions import Fraction

from examlake.functions.draws import UniformSampler
from examlake.functions.geography import decode_region, decode_state
from examlake.functions.numbers import (
    is_missing,
    parse_plain_integer,
    raw_integer,
    raw_real,
)
from examlake.functions.text import WHITE_SPACE, blank_to_null, title_case
from examlake.functions.vectors import (
    to_char_array,
    count_occurrences,
    extract_positions,
)
from examlake.ingest.parsing import default_booklet
from examlake.operators.summaries import create_inline_table

NUMBER_PATTERN = re.compile(
    r"[+-]?([0-9]+|([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
)


def evaluate(spark, column, values, data_type="string"):
    df = create_inline_table(
        spark, [(value,) for value in values], f"v {data_type}"
    ).select("v", column)
    return dict(df.collect())


def assert_evaluates_to(spark, column, expected, data_type="string"):
    assert evaluate(spark, column, expected, data_type) == expected


def normalize_number_text(text):
    cleaned = text.strip(WHITE_SPACE).replace(",", ".")
    return cleaned if NUMBER_PATTERN.fullmatch(cleaned) else None


def generate_numeric_strings():
    rng = random.Random(5)
    tokens = ["00", "37", *"0015..,eE-+ \xa0\nd"]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)}
    return [text for text in texts if not re.search(r"[eE][+-]?[0-9]{4}", text)]


def test_raw_real_parses_numbers_and_returns_null_for_invalid_input(spark):
    expected = {
        " 12 ": 12.0,
        "-3,655": -3.655,
        ".5": 0.5,
        "007": 7.0,
        "1.5e3": 1500.0,
        "5,": 5.0,
    }
    invalid = (
        None,
        "",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1e3",
        "1.5d",
        "1.234,5",
        "0x1F",
        "٣",
    )
    invalid += ("1.0e999", "9" * 400, "9" * 400 + ",0")
    assert_evaluates_to(spark, raw_real("v"), expected | dict.fromkeys(invalid))


def test_raw_integer_parses_without_precision_loss(spark):
    expected = {
        "3.0": 3,
        "1,5e3": 1500,
        "250.0e-1": 25,
        "-0,0": 0,
        "0.0e99999999999": 0,
        "0" * 40 + "7": 7,
        "9007199254740993.0": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808,00": -(2**63),
        "9223372036854775808": None,
        "2,5": None,
        "3." + "0" * 50 + "1": None,
        "1.0e-999999999": None,
        "1.0e999999999": None,
        None: None,
    }
    assert_evaluates_to(spark, raw_integer("v"), expected)


def test_numeric_parsers_match_exact_arithmetic(spark):
    texts = generate_numeric_strings()
    normalized = {
        text: normalize_number_text(text)
        for text in texts
        if normalize_number_text(text)
    }
    reals = {
        text: float(n) for text, n in normalized.items() if math.isfinite(float(n))
    }
    fractions = {text: Fraction(n) for text, n in normalized.items()}
    integers = {
        text: int(n)
        for text, n in fractions.items()
        if n.denominator == 1 and abs(n) < 2**63
    }
    assert len(integers) > 500
    assert_evaluates_to(spark, raw_real("v"), dict.fromkeys(texts) | reals)
    assert_evaluates_to(spark, raw_integer("v"), dict.fromkeys(texts) | integers)


def test_parse_plain_integer_rejects_decimal_separator(spark):
    assert_evaluates_to(
        spark,
        parse_plain_integer("v"),
        {"012": 12, " -3\t": -3, "12.0": None, "9" * 20: None},
    )


def test_is_missing_distinguishes_missing_from_invalid_values(spark):
    missing = dict.fromkeys((None, "", " \xa0", ".", " , "), True)
    assert_evaluates_to(
        spark,
        is_missing("v"),
        missing | dict.fromkeys(("NA", "..", "0", ".5", "-"), False),
    )


def test_whitespace_matches_unicode_definition():
    # Python also strips four control characters that Unicode doesn't count as whitespace.
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_blank_text_becomes_null(spark):
    padded = f"{WHITE_SPACE}5 5{WHITE_SPACE}"
    assert_evaluates_to(
        spark,
        blank_to_null("v"),
        {padded: "5 5", WHITE_SPACE: None, "": None, "à": "à"},
    )


def test_title_case_starts_a_word_after_any_non_letter(spark):
    names = (
        "JI-PARANÁ",
        "SANTA BÁRBARA D'OESTE",
        "rio  de",
        "2A",
        "A\N{COMBINING TILDE}O",
        "",
    )
    assert_evaluates_to(
        spark, title_case("v"), {name: name.title() for name in names} | {None: None}
    )


def test_unknown_state_and_region_codes_use_fallback_names(spark):
    assert_evaluates_to(
        spark, decode_state("v"), {35: "São Paulo", 99: "UF 99", None: None}, "bigint"
    )
    regions = {1: "Norte", 9: "Centro-Oeste", None: "Centro-Oeste"}
    assert_evaluates_to(spark, decode_region("v"), regions, "bigint")


def test_missing_booklet_defaults_to_one(spark):
    assert_evaluates_to(
        spark, default_booklet("v"), {None: 1, 0: 1, 2: 2, -1: -1}, "bigint"
    )


def test_vector_functions_operate_on_code_points(spark):
    assert_evaluates_to(
        spark, to_char_array("v"), {"A😀 ": ["A", "😀", " "], "": None, None: None}
    )
    assert_evaluates_to(spark, count_occurrences("v", "1"), {"1Ç01": 2, "": 0})
    assert_evaluates_to(
        spark,
        extract_positions("v", [1, 2, 4, 2**40]),
        {"😀BCDE": "😀BD", "ABC": "AB", None: ""},
    )
    assert_evaluates_to(spark, extract_positions("v", []), {"ABC": ""})


def test_sampler_covers_range_and_is_independent_of_partitioning(spark):
    def sample_ages(num_partitions, seed):
        ids = spark.range(0, 2000, 1, num_partitions)
        return dict(
            ids.select("id", UniformSampler(seed).integer("age", 22, 42)).collect()
        )

    assert sample_ages(1, 42) == sample_ages(7, 42) != sample_ages(1, 43)
    assert set(sample_ages(1, 42).values()) == set(range(22, 43))
