"""Build a training data mix from raw documents in five stages.

Each stage reads the full output of the previous stage and is written to Parquet before the next
starts. Losing an executor therefore only reruns tasks of the current stage, and every stage's
output can be inspected.

Every stage accepts nulls in any column, duplicate rows and texts of any length, and returns empty
output for empty input. Extra columns are preserved regardless of name, except that the last stage
overwrites `copy`.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.text import quoted
from examlake.llm import decontamination, language, lines, mixing, simhash
from examlake.llm.queries import SOURCE_WEIGHTS
from examlake.operators.sizing import ensure_parallelism
from examlake.session import build_session, make_scratch_path
from examlake.sources.files import (
    Location,
    fingerprint,
    compute_listing_digest,
    escape_glob,
)
from examlake.sources.store import TableStore, open_tables

# The model is broadcast and takes 1 MiB per language, so input with more distinct `lang` values
# than this limit is rejected.
MAX_LANGUAGES_CONFIG_KEY = "spark.examlake.maxLanguages"

_INPUT_FINGERPRINT_FILE = "_INPUT"


class ChangedInputError(ValueError):
    """Raised when the run being resumed was not built from the current input."""


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the `lang` labels and keep documents mostly in a known language.

    Texts that are null, empty or contain no letters are dropped. If no document has a `lang`, all
    other documents are kept.
    """
    docs = ensure_parallelism(docs, "doc_id")
    max_languages = int(
        spark.conf.get(MAX_LANGUAGES_CONFIG_KEY, str(language.MAX_LANGUAGES))
    )
    return language.keep_languages(
        docs, language.fit_language_model(docs, max_languages)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a `source` and recompute `n_chars`.

    No rows are dropped, and null texts stay null. Duplicate documents count as one page, so they
    reach the next stage intact. Texts that become empty form a single duplicate group there.
    """
    cleaned_df = lines.remove_boilerplate_lines(docs, counts=False)
    with_length_df = cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
    return with_length_df.select(*map(quoted, docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to one row with the smallest id, even if that row repeats."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from `benchmark` in `sf_dir`. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, open_tables(spark, sf_dir)["benchmark"]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, numbered by `copy`, to match the source weights.

    Documents with no words are excluded. A null source is treated as a separate source.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint that changes when any `documents` or `benchmark` file changes."""
    store = TableStore(spark, sf_dir)
    table_paths = (
        store.root / f"{name}.parquet" for name in ("documents", "benchmark")
    )
    return fingerprint(
        store.root.path, store.current() or compute_listing_digest(spark, table_paths)
    )


def _get_resume_point(
    spark: SparkSession, sf_dir: str, earlier_dir: str | None
) -> tuple[int, DataFrame]:
    """Return the number of stages a previous run completed and the input for the next stage."""
    if earlier_dir:
        for stage_num, (name, _) in reversed(list(enumerate(STAGES, 1))):
            stage_dir = Location(spark, earlier_dir) / f"{stage_num}_{name}"
            if (stage_dir / "_SUCCESS").exists():
                return stage_num, spark.read.parquet(escape_glob(stage_dir.path))
    return 0, open_tables(spark, sf_dir)["documents"]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the training mix.

    Each stage writes to a new subdirectory (`1_language_id`, ...) of `output_dir`, which must be
    new or empty and defaults to a path in the shared checkpoint directory. An empty corpus produces
    an empty mix.

    To resume an interrupted run, pass its output directory as `resume_from` along with a new
    `output_dir`. Only the stages after its last completed stage are run. Raises
    `ChangedInputError` if the input differs from the one that run read.
    """
    input_fingerprint = _input_fingerprint(spark, sf_dir)
    if resume_from:
        fingerprint_file = Location(spark, resume_from) / _INPUT_FINGERPRINT_FILE
        if (
            not fingerprint_file.exists()
            or fingerprint_file.read_text() != input_fingerprint
        ):
            raise ChangedInputError(
                f"{resume_from} wasn't made from what is now in {sf_dir}."
            )
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    output = Location(spark, output_dir)
    if output.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    (output / _INPUT_FINGERPRINT_FILE).write_text(input_fingerprint)
    num_completed, docs = _get_resume_point(spark, sf_dir, resume_from)
    for stage_num, (name, stage) in enumerate(
        STAGES[num_completed:], num_completed + 1
    ):
        result_df = stage(spark, docs, sf_dir)
        path = f"{output_dir}/{stage_num}_{name}"
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(escape_glob(path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one folder per stage")
    parser.add_argument("--resume-from", help="the output folder of a run that stopped")
    arguments = parser.parse_args()
    mix = run(
        build_session(), arguments.data_dir, arguments.output_dir, arguments.resume_from
    )
    mix.groupBy("source").count().orderBy("source").show()
