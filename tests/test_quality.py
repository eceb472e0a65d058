"""Tests that the audit reports each type of injected violation with no false positives."""

from collections import Counter

from examlake.operators.summaries import create_inline_table
from examlake.quality.rules import audit
from examlake.schema import MODEL

STUDENT = {"co_curso": 1, "co_caderno": 1, "co_nota": 1, "co_vetor": 1}
ROWS = {
    "uf": [{"co_uf": 1, "nome": "", "regiao": "Sul"}, {"co_uf": 2, "regiao": "sul"}],
    "municipio": [{"co_municipio": 1, "nome": "A", "co_uf": 1}] * 3,
    "ies": [{"co_ies": 1}, {}, {}],
    "curso": [{"co_curso": 1, "co_ies": 1, "co_municipio": 1}],
    "caderno": [{"co_caderno": 1}],
    "item_prova": [{"co_item": 1}, {"co_item": 2, "item_mantido": 2}],
    "notas": [{"co_nota": 1}],
    "vetores": [{"co_vetor": 1}, {"co_vetor": 2}],
    "estudante": [
        {**STUDENT, "co_estudante": 1},
        {**STUDENT, "co_estudante": 2, "co_vetor": 2},
    ],
    "composicao": [{"co_caderno": 1, "co_item": item} for item in (1, 2, 2)],
    "resposta": [
        {"co_vetor": vector, "co_item": 9, "acerto": vector} for vector in (1, 2)
    ],
}


def test_audit_reports_all_rules_with_violation_counts(spark):
    model = {
        name: create_inline_table(
            spark, [map(row.get, table.columns) for row in ROWS[name]], table.ddl
        )
        for name, table in MODEL.items()
    }
    audit_rows = audit(model).collect()
    rule_counts = Counter(row.regra for row in audit_rows)
    assert rule_counts == {"unique": 13, "not_null": 23, "domain": 3, "foreign_key": 11}
    assert sorted(row for row in audit_rows if row.violations) == [
        ("composicao", "unique", "co_caderno,co_item", 1),
        ("estudante", "unique", "co_nota", 1),
        ("ies", "not_null", "co_ies", 2),
        ("item_prova", "domain", "item_mantido", 1),
        ("municipio", "unique", "co_municipio", 1),
        ("resposta", "domain", "acerto", 1),
        ("resposta", "foreign_key", "co_item", 2),
        ("uf", "domain", "regiao", 1),
        ("uf", "not_null", "nome", 1),
    ]
