"""Validate model tables against the rules declared in `examlake.schema`."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.summaries import (
    prepend_literal_columns,
    aggregate_reports,
    union_all,
    sum_or_zero,
)
from examlake.schema import ITEM, MODEL, Table
from examlake.sources.tables import LazyTables, Tables


@dataclass(frozen=True)
class RowRule:
    """A row-level validation rule, with SQL predicates for when it applies and when it fails."""

    table: str
    column: str
    kind: str
    applies: str
    broken: str

    @property
    def violated(self) -> str:
        return f"(({self.applies}) AND ({self.broken}))"


def not_null_rule(table: str, column: str, applies: str = "true") -> RowRule:
    """Build a rule that requires the column to be non-null. Blank strings pass."""
    return RowRule(table, column, "not_null", applies, f"{column} IS NULL")


def domain_rule(table: Table, column: str) -> RowRule:
    """Build a rule that requires the column to be null or one of its allowed values."""
    allowed = ", ".join(map(repr, table.domains[column]))
    return RowRule(
        table.name,
        column,
        "domain",
        f"{column} IS NOT NULL",
        f"{column} NOT IN ({allowed})",
    )


# The rules that release data can violate. All others hold by construction.
LOAD_VALIDATION_RULES = {
    "municipio": [not_null_rule("municipio", "co_uf")],
    "curso": [not_null_rule("curso", "co_ies"), not_null_rule("curso", "co_municipio")],
    "item_prova": [domain_rule(ITEM, "item_mantido")],
    "estudante": [not_null_rule("estudante", "co_curso")],
}


def row_rules(table: Table) -> list[RowRule]:
    """Return all not-null and domain rules for a table."""
    return [
        *(not_null_rule(table.name, column) for column in table.not_null),
        *(domain_rule(table, column) for column in table.domains),
    ]


def count_violations(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Count the rows `checked` and the `violations` for each rule in a single pass."""
    reports = (
        {
            "tabela": f"'{rule.table}'",
            "regra": f"'{rule.kind}'",
            "coluna": f"'{rule.column}'",
            "checked": f"count_if({rule.applies})",
            "violations": f"count_if({rule.violated})",
        }
        for rule in rules
    )
    return aggregate_reports(rows, reports)


def passing_rows(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return (
        rows.where(" AND ".join(f"NOT {rule.violated}" for rule in rules))
        if rules
        else rows
    )


def violated_rules_sql(rules: Sequence[RowRule]) -> str:
    """Build a SQL expression that lists the rules a row violates, or is null if there are none."""
    label_exprs = (
        f"IF({rule.violated}, '{rule.kind}({rule.column})', NULL)" for rule in rules
    )
    return f"nullif(concat_ws(', ', array({', '.join(label_exprs)})), '')"


def failing_rows(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return the rows that violate any rule, with all their violations listed in `reason`."""
    return rows.where(" OR ".join(rule.violated for rule in rules)).selectExpr(
        "*", f"{violated_rules_sql(rules)} AS reason"
    )


def quarantine_name(table: str) -> str:
    """Return the name of the table that holds the rejected rows of `table` and their `reason`."""
    return f"rejected_{table}"


def quarantine_invalid_rows(candidates: Tables, names: Iterable[str]) -> Tables:
    """Split the named tables of a release into valid rows and quarantine tables of invalid rows."""

    def apply_rules(row_filter: Callable[..., DataFrame], name: str) -> DataFrame:
        return row_filter(candidates[name], LOAD_VALIDATION_RULES.get(name, []))

    outputs = {name: partial(apply_rules, passing_rows, name) for name in names}
    for name in LOAD_VALIDATION_RULES.keys() & outputs.keys():
        outputs[quarantine_name(name)] = partial(apply_rules, failing_rows, name)
    return LazyTables(outputs)


def count_duplicate_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row counting `distinct_keys`, duplicate keys (`violations`) and `surplus_rows`.

    Rows with a null key column are skipped, since the not-null rules cover them.
    """
    return (
        rows.where(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
        .groupBy(*key_columns)
        .agg(F.expr("count(*) AS holders"))
        .agg(
            F.expr("count(*) AS distinct_keys"),
            F.expr("count_if(holders > 1) AS violations"),
            sum_or_zero("holders - 1").alias("surplus_rows"),
        )
    )


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting child rows `checked`, orphans (`violations`) and `missing_keys`.

    Both sides are counted per key in one aggregation, which avoids join skew on hot keys.
    """
    tagged_keys_df = child_df.selectExpr(key, "true AS is_child").union(
        parent_df.selectExpr(key, "false")
    )
    return (
        tagged_keys_df.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            F.expr("count_if(is_child) AS uses"),
            F.expr("every(is_child) AS is_missing"),
        )
        .agg(
            sum_or_zero("uses").alias("checked"),
            sum_or_zero("IF(is_missing, uses, 0)").alias("violations"),
            F.expr("count_if(is_missing) AS missing_keys"),
        )
    )


def _iter_model_tables(model: Tables) -> Iterator[tuple[Table, DataFrame]]:
    return ((table, model[name]) for name, table in MODEL.items() if name in model)


def check_row_rules(model: Tables) -> DataFrame:
    """Check the not-null and domain rules of every table present, in one pass per table."""
    return union_all(
        count_violations(rows, row_rules(table))
        for table, rows in _iter_model_tables(model)
    )


def check_unique_keys(model: Tables) -> DataFrame:
    """Check that primary keys and one-to-one foreign keys are unique in every table present."""
    return union_all(
        prepend_literal_columns(
            count_duplicate_keys(rows, key), tabela=table.name, coluna=",".join(key)
        )
        for table, rows in _iter_model_tables(model)
        for key in (table.key, *((name,) for name in table.unique))
    )


def check_foreign_keys(model: Tables) -> DataFrame:
    """Check each foreign key whose tables are both present. An orphaned parent row still matches."""
    return union_all(
        prepend_literal_columns(
            count_orphans(rows, model[parent], key),
            tabela=table.name,
            coluna=key,
            parent=parent,
        )
        for table, rows in _iter_model_tables(model)
        for key, parent in table.parents.items()
        if parent in model
    )


def audit(model: Tables) -> DataFrame:
    """Check all model rules and report `tabela`, `regra`, `coluna` and `violations` for each."""
    reports = (
        check_row_rules(model),
        prepend_literal_columns(check_unique_keys(model), regra="unique"),
        prepend_literal_columns(check_foreign_keys(model), regra="foreign_key"),
    )
    return union_all(
        report.select("tabela", "regra", "coluna", "violations") for report in reports
    )
