"""Test appending releases to a stored model. The stored rows and their defects are synthetic."""

import pytest

from examlake.operators.summaries import create_inline_table
from examlake.plans.editions import (
    Edition,
    UnknownEditionError,
    append_edition,
    append_release,
    compare_editions,
    linked_students,
    withdraw_edition,
)
from examlake.schema import MODEL
from examlake.sources.store import ConflictError, Draft, TableStore
from tests.comparison import collect_sorted_rows
from tests.releases import ITEMS, RESULTS, write_release

STORED_TABLES = {
    "curso": [(10, "EAD", 40, 7, 3100)],
    "estudante": [(5, *[None] * 7, 10, 8, 6, 7)],
    "vetores": [(7, 2020, "A", "1", "A")] * 2,
    "composicao": [(8, 30, 1), (None, None, None)],
    # The highest vector and item IDs appear only as foreign keys in this orphaned row.
    "resposta": [(100, 40, "A", 1, "OK")],
}
INCOMING_RELEASE = {
    "results": [
        {"co_curso": "NA"},
        *RESULTS[:3],
        {"co_curso": "20", "co_caderno": "-4"},
    ],
    "items": [*ITEMS, {"item_mantido": "2"}],
}


def publish_test_model(spark, folder, tables=STORED_TABLES):
    store = TableStore(spark, folder)
    store.replace(
        {
            name: create_inline_table(spark, tables[name], MODEL[name].ddl)
            for name in tables
        }
    )
    return store


@pytest.fixture(scope="module")
def appended(spark, tmp_path_factory):
    """Append one release and return the store, its original files, the model and the edition."""
    folder = tmp_path_factory.mktemp("editions")
    store = publish_test_model(spark, folder / "model")
    original_files = {name: set(df.inputFiles()) for name, df in store.read().items()}
    release = write_release(folder / "in", **INCOMING_RELEASE)
    return store, original_files, *append_edition(store, release, with_responses=True)


def test_new_ids_are_offset_past_existing_primary_and_foreign_keys(appended):
    _, _, model, edition = appended
    assert edition == Edition(1, edition.digest, 5, 100, 40, 8)
    assert collect_sorted_rows(linked_students(model, edition).drop("nt_ger")) == [
        (5, 10, 8, 6, 7, False, None, "Sudeste", 2, 30),
        (102, 10, 10, 102, 102, True, None, "Sudeste", 1, 42),
        (103, 10, 10, 103, 103, True, None, "Sudeste", 1, 42),
        (104, 20, 10, 104, 104, True, None, "Nordeste", 1, 42),
        (105, 20, 9, 105, 105, True, None, "Nordeste", 1, None),
    ]
    response_keys = collect_sorted_rows(model["resposta"].select("co_vetor", "co_item"))
    assert response_keys == [(100, 40), (102, 41), (102, 42), (103, 42)]


def test_append_preserves_existing_files_and_dimension_values(appended):
    _, original_files, model, _ = appended
    assert all(
        files <= set(model[name].inputFiles()) for name, files in original_files.items()
    )
    assert collect_sorted_rows(model["curso"]) == [
        *STORED_TABLES["curso"],
        (20, None, None, 1, 2900),
    ]


def test_rejected_rows_are_quarantined_with_new_ids(appended):
    _, _, model, _ = appended
    rejected_rows = [
        collect_sorted_rows(
            model[f"rejected_{name}"].select(*MODEL[name].key, "reason", "edition")
        )
        for name in ("estudante", "item_prova")
    ]
    assert rejected_rows == [
        [(101, "not_null(co_curso)", 1)],
        [(43, "domain(item_mantido)", 1)],
    ]


def test_append_is_idempotent_and_new_records_create_next_edition(appended, tmp_path):
    store, _, _, edition = appended
    version = store.current()
    assert (
        append_edition(store, write_release(tmp_path / "again", **INCOMING_RELEASE))[1]
        == edition
    )
    assert store.current() == version and store.unfinished() == []
    model, next_edition = append_edition(store, write_release(tmp_path / "next"))
    assert next_edition == Edition(2, next_edition.digest, 4, 105, 42, 10)
    assert [model[name].count() for name in ("estudante", "curso", "editions")] == [
        9,
        2,
        2,
    ]


def test_append_commits_nothing_on_concurrent_write_conflict(
    spark, tmp_path, monkeypatch
):
    store = publish_test_model(spark, tmp_path / "model")
    monkeypatch.setattr(
        Draft, "append_all", lambda *_: store.replace({"newer": spark.range(1)})
    )
    with pytest.raises(ConflictError):
        append_edition(store, write_release(tmp_path / "in"))
    assert list(store.read()) == ["newer"]


def test_append_to_empty_store_creates_first_edition(spark, tmp_path):
    students = append_release(
        spark, write_release(tmp_path / "in"), str(tmp_path / "model")
    )
    assert collect_sorted_rows(students.select("co_estudante", "appended")) == [
        (n, True) for n in (1, 2, 3, 4)
    ]


def test_compares_editions_and_withdraws_one_without_rewriting_others(spark, tmp_path):
    store = publish_test_model(spark, tmp_path / "model")
    for scores in (["50", "60", ""], ["70"]):
        results = [
            {"co_curso": "NA"},
            *({"co_curso": "10", "nt_ger": score} for score in scores),
        ]
        model, _ = append_edition(
            store, write_release(tmp_path / scores[0], results=results)
        )
    folder = store.root.path
    assert compare_editions(spark, folder).collect() == [
        ("Sudeste", 1, 3, 55.0, None),
        ("Sudeste", 2, 1, 70.0, 15.0),
    ]

    counts = collect_sorted_rows(withdraw_edition(spark, folder, 1))
    remaining = store.read()
    assert {("estudante", 2, 3), ("resposta", 1, 0)} < set(counts)
    assert compare_editions(spark, folder).collect() == [("Sudeste", 2, 1, 70.0, None)]
    assert collect_sorted_rows(remaining["rejected_estudante"].select("edition")) == [
        (2,)
    ]
    assert collect_sorted_rows(remaining["composicao"].select("co_caderno")) == [
        (None,),
        (8,),
        (10,),
        (10,),
    ]
    assert all(
        set(remaining[name].inputFiles()) <= set(model[name].inputFiles())
        for name in remaining
    )
    with pytest.raises(UnknownEditionError):
        withdraw_edition(spark, folder, 1)


def test_append_raises_on_id_overflow(spark, tmp_path):
    store = publish_test_model(
        spark, tmp_path / "model", {"composicao": [(1, 2**63 - 2, 1)]}
    )
    with pytest.raises(OverflowError):
        append_edition(store, write_release(tmp_path / "in"))
