"""End-to-end tests for loading a release of delimited files."""

import pytest

from examlake.analytics.queries import easy_items, proficiency_by_region
from examlake.plans import load
from examlake.plans.releases import import_release
from examlake.quality.queries import audit_model, missing_courses, release_changes
from examlake.quality.release import diff_dimensions
from examlake.schema import MODEL
from examlake.sources.store import NothingPublishedError, TableStore, open_tables
from tests.comparison import collect_sorted_rows
from tests.releases import COURSES, ITEMS, RESULTS, write_release

INVALID_RELEASE = {
    "courses": [*COURSES, {"co_curso": "30", "co_munic_curso": "5000"}],
    "results": [{"co_curso": "NA", "nt_ger": "1"}, *RESULTS],
    "items": [*ITEMS, {"item_mantido": "2"}],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load an invalid release with responses and return the model directory and load summary."""
    base_dir = tmp_path_factory.mktemp("load") / "release [final] {2}"
    release = write_release(base_dir / "in", **INVALID_RELEASE)
    (base_dir / "in/municipios.csv").write_text(
        ";CÓDIGO;NOME\n;3100;OLD\n;3100;JI-PARANÁ\n", "utf-8"
    )
    summary_df = load.load_release(
        spark, release, str(base_dir / "model"), with_responses=True
    )
    return str(base_dir / "model"), collect_sorted_rows(summary_df)


def test_loaded_tables_match_declared_schemas(spark, loaded):
    model = open_tables(spark, loaded[0])
    assert {name: model[name].dtypes for name in MODEL} == {
        name: list(table.types.items()) for name, table in MODEL.items()
    }
    assert loaded[1] == [
        ("caderno", 1, 0),
        ("composicao", 2, 0),
        ("curso", 2, 1),
        ("estudante", 4, 1),
        ("ies", 2, 0),
        ("item_prova", 2, 1),
        ("municipio", 2, 1),
        ("notas", 5, 0),
        ("resposta", 3, 0),
        ("uf", 2, 0),
        ("vetores", 5, 0),
    ]


def test_deduplication_keeps_first_record_per_key(spark, loaded):
    model = open_tables(spark, loaded[0])
    assert collect_sorted_rows(model["curso"]) == [
        (10, None, None, 1, 3100),
        (20, None, None, 1, 2900),
    ]
    assert collect_sorted_rows(model["ies"]) == [(1, None, 2), (2, 4, 3)]
    assert collect_sorted_rows(model["municipio"]) == [
        (2900, "N/D", None, 29),
        (3100, "Ji-Paraná", None, 31),
    ]
    assert collect_sorted_rows(model["uf"]) == [
        (29, "Bahia", "Nordeste"),
        (31, "Minas Gerais", "Sudeste"),
    ]


def test_rejected_rows_are_quarantined_with_reason(spark, loaded):
    model = open_tables(spark, loaded[0])
    rejected = {
        name: collect_sorted_rows(
            model[load.quarantine_name(name)].select(*MODEL[name].key, "reason")
        )
        for name in load.LOAD_VALIDATION_RULES
    }
    assert rejected == {
        "municipio": [(5000, "not_null(co_uf)")],
        "curso": [(30, "not_null(co_ies)")],
        "item_prova": [(3, "domain(item_mantido)")],
        "estudante": [(1, "not_null(co_curso)")],
    }


def test_responses_reference_vector_and_item_ids(spark, loaded):
    assert collect_sorted_rows(open_tables(spark, loaded[0])["resposta"]) == [
        (2, 1, "B", 1, "OK"),
        (2, 2, "A", 0, "OK"),
        (3, 2, "*", None, "INVALID"),
    ]


def test_audit_reports_only_course_foreign_key_violation(spark, loaded):
    findings = [
        row for row in audit_model(spark, loaded[0]).collect() if row.violations
    ]
    assert findings == [("estudante", "foreign_key", "co_curso", 1)]


def test_queries_read_loaded_model(spark, loaded):
    regions = proficiency_by_region(spark, loaded[0]).collect()
    assert regions == [("Sudeste", 2, 1.5), ("Nordeste", 1, None)]
    assert easy_items(spark, loaded[0], 2.0, kept_only=False).collect() == [
        (1, -0.5, 1),
        (2, 1, 0),
    ]


def test_strict_load_publishes_only_valid_releases(spark, tmp_path):
    store = TableStore(spark, tmp_path / "model")
    validation_df = load.load_release_strict(
        spark, write_release(tmp_path / "clean"), store.root.path
    )
    assert {(row.violations, row.published) for row in validation_df.collect()} == {
        (0, True)
    }
    model, version = store.read(), store.current()
    assert set(MODEL) <= set(model) and model["resposta"].isEmpty()
    assert {row.nome for row in model["municipio"].collect()} == {"N/D"}

    invalid_release = write_release(tmp_path / "flawed", **INVALID_RELEASE)
    assert collect_sorted_rows(
        load.load_release_strict(spark, invalid_release, store.root.path)
    ) == [
        ("curso", "co_ies", 1, False),
        ("curso", "co_municipio", 0, False),
        ("estudante", "co_curso", 1, False),
        ("item_prova", "item_mantido", 1, False),
        ("municipio", "co_uf", 1, False),
    ]
    assert store.current() == version and store.read()["notas"].count() == len(RESULTS)


def test_resumed_load_matches_uninterrupted_load(spark, tmp_path):
    release = write_release(tmp_path / "in", **INVALID_RELEASE)
    store = TableStore(spark, tmp_path / "model")
    load.ReleaseLoad(store, release).write(["uf", "notas"])
    (unfinished_version,) = store.unfinished()
    with pytest.raises(NothingPublishedError):
        store.read()

    assert collect_sorted_rows(
        load.resume_release_load(spark, release, store.root.path)
    ) == [
        (2, 10, None, None, "01"),
        (3, 10, None, None, ""),
        (4, 20, None, None, ""),
        (5, 99, None, 70.0, ""),
    ]
    resumed = store.read()
    assert all(unfinished_version in path for path in resumed["notas"].inputFiles())
    with pytest.raises(ValueError, match="no unfinished load"):
        load.resume_release_load(spark, release, store.root.path)

    load.load_release(spark, release, store.root.path)
    expected = store.read()
    assert all(
        collect_sorted_rows(resumed[name]) == collect_sorted_rows(expected[name])
        for name in expected
    )


def test_changed_release_does_not_reuse_interrupted_load(spark, tmp_path):
    store = TableStore(spark, tmp_path / "model")
    load.ReleaseLoad(store, write_release(tmp_path / "in")).write(["notas"])
    second_load = load.ReleaseLoad(
        store, write_release(tmp_path / "in", results=RESULTS * 2)
    )
    second_load.write(["notas"])
    assert second_load.publish()["notas"].count() == 2 * len(RESULTS)


def test_imported_release_can_be_audited(spark, tmp_path):
    counts_df = import_release(
        spark, write_release(tmp_path / "in"), str(tmp_path / "raw")
    )
    assert collect_sorted_rows(counts_df) == [
        ("courses_raw", 4),
        ("items_raw", 2),
        ("results_raw", 4),
    ]
    assert missing_courses(spark, str(tmp_path / "raw")).collect() == [(99, 1, 4)]


def test_duplicate_ids_fail_load_before_any_write(spark, awkward_dir, tmp_path):
    results_df = open_tables(spark, awkward_dir)["results_raw"].selectExpr(
        "*", "1L AS record_id"
    )
    TableStore(spark, tmp_path / "raw").replace({"results_raw": results_df})
    release_load = load.ReleaseLoad(
        TableStore(spark, tmp_path / "model"), tmp_path / "raw"
    )
    with pytest.raises(load.DuplicateKeyError, match="estudante"):
        release_load.write(["notas", "estudante"])
    assert not list((tmp_path / "model").rglob("*.parquet"))


def test_rejected_load_is_not_resumable_and_leaves_draft_unused(
    spark, awkward_dir, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.replace({"uf": spark.range(1)})
    assert (
        not load.load_release_strict(spark, awkward_dir, store.root.path)
        .first()
        .published
    )
    rejected_version, published_version = store.versions()
    with pytest.raises(load.NothingToResumeError, match="refused"):
        load.resume_release_load(spark, awkward_dir, store.root.path)
    assert store.unused_folders() == [(store.root / rejected_version).path]

    load.ReleaseLoad(store, awkward_dir, strict=True)
    with pytest.raises(load.NothingToResumeError, match="refused"):
        load.resume_release_load(spark, awkward_dir, store.root.path)
    assert store.current() == published_version and store.unfinished() == []


def test_resumed_load_preserves_options_and_assigns_record_ids_once(
    spark, awkward_dir, tmp_path, written_plans
):
    store = TableStore(spark, tmp_path)
    load.ReleaseLoad(store, awkward_dir, with_responses=True).write(["notas"])
    load.resume_release_load(spark, awkward_dir, store.root.path)
    assert not store.read()["resposta"].isEmpty()
    assert [name for name, plan in written_plans if "_in_block" in plan] == [
        "staged-results"
    ]


def test_multiline_field_does_not_shift_ids(spark, tmp_path):
    release = write_release(
        tmp_path / "in", results=[{"co_curso": "10", "tp_pr_ger": "5\n5"}] * 2
    )
    release_load = load.ReleaseLoad(TableStore(spark, tmp_path / "model"), release)
    release_load.write(["estudante"])
    students_df = release_load.publish()["estudante"].select(
        "co_estudante", "tp_pr_ger"
    )
    assert collect_sorted_rows(students_df) == [(1, "5\n5"), (2, "5\n5")]


def test_load_applies_exactly_the_predicted_changes(spark, awkward_dir, tmp_path):
    predicted = release_changes(spark, awkward_dir).collect()
    assert any(row.change == "removed" and row.reason for row in predicted)
    release_load = load.ReleaseLoad(TableStore(spark, tmp_path), awkward_dir)
    release_load.write(["uf", "municipio", "ies", "curso"])
    actual = diff_dimensions(
        open_tables(spark, awkward_dir), release_load.publish()
    ).collect()
    assert {row[:4] for row in actual} == {
        row[:4] for row in predicted if row.change != "refused"
    }
