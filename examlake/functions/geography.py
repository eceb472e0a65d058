"""Decode Brazil's official state and region codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from examlake.functions.text import quoted

# The 27 federative units, keyed by two-digit IBGE code.
STATE_NAMES = {
    11: "Rondônia",
    12: "Acre",
    13: "Amazonas",
    14: "Roraima",
    15: "Pará",
    16: "Amapá",
    17: "Tocantins",
    21: "Maranhão",
    22: "Piauí",
    23: "Ceará",
    24: "Rio Grande do Norte",
    25: "Paraíba",
    26: "Pernambuco",
    27: "Alagoas",
    28: "Sergipe",
    29: "Bahia",
    31: "Minas Gerais",
    32: "Espírito Santo",
    33: "Rio de Janeiro",
    35: "São Paulo",
    41: "Paraná",
    42: "Santa Catarina",
    43: "Rio Grande do Sul",
    50: "Mato Grosso do Sul",
    51: "Mato Grosso",
    52: "Goiás",
    53: "Distrito Federal",
}

# The five macro-regions, keyed by IBGE code, which is also the first digit of their state codes.
REGION_NAMES = {1: "Norte", 2: "Nordeste", 3: "Sudeste", 4: "Sul", 5: "Centro-Oeste"}


def _decode(name: str, labels: Mapping[int, str]) -> Column:
    branches = " ".join(f"WHEN {code} THEN '{label}'" for code, label in labels.items())
    return F.expr(f"CASE {quoted(name)} {branches} END")


def decode_state(name: str) -> Column:
    """Map the state code in column `name` to its name, or to `UF <code>` if unknown."""
    return F.coalesce(
        _decode(name, STATE_NAMES), F.expr(f"'UF ' || string({quoted(name)})")
    )


def decode_region(name: str, default: str = "Centro-Oeste") -> Column:
    """Map the region code in column `name` to its name.

    The model requires a region for every state, so null and unknown codes fall back to `default`.
    """
    return F.coalesce(_decode(name, REGION_NAMES), F.lit(default))
