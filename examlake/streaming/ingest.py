"""Streaming ingestion of result and course records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.ingest.dimensions import course_records
from examlake.ingest.parsing import parse_results
from examlake.operators.dedupe import first_per_key
from examlake.operators.sizing import is_small
from examlake.schema import RAW_COURSES, RAW_RESULTS, Table
from examlake.session import materialize
from examlake.sources.store import Draft, SingleWriterStore
from examlake.streaming.feed import Feed

TYPED_RESULTS = Table(
    "results",
    "file_pos bigint, nu_ano bigint, co_curso bigint, co_caderno bigint, tp_pr_ger string, "
    "proficiencia double, nt_ger double",
)


def start_results_ingest(
    spark: SparkSession, feed: Feed, output_dir: str
) -> StreamingQuery:
    """Parse and append incoming result records, quarantining those without a course.

    Accepted and quarantined records are partitions of one file sink, so a single commit per batch
    covers both and a restart can neither lose nor duplicate a record.
    """
    parsed_results = TYPED_RESULTS.conform(
        parse_results(feed.read(spark, RAW_RESULTS.ddl))
    )
    validated_results = parsed_results.selectExpr(
        "*", "IF(co_curso IS NULL, 'no_course', 'accepted') AS verdict"
    )
    writer = validated_results.writeStream.format("parquet").partitionBy("verdict")
    return feed.start(writer.option("path", f"{output_dir}/results"), output_dir)


def _read_results_sink(spark: SparkSession, output_dir: str) -> DataFrame:
    reader = spark.read.schema(f"{TYPED_RESULTS.ddl}, verdict string")
    return reader.parquet(f"{output_dir}/results")


def read_ingested_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the result records accepted so far."""
    return (
        _read_results_sink(spark, output_dir)
        .where("verdict = 'accepted'")
        .drop("verdict")
    )


def read_quarantined_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the result records quarantined so far, with the rejection reason in `verdict`."""
    return _read_results_sink(spark, output_dir).where("verdict <> 'accepted'")


def _find_courses_to_upsert(courses: DataFrame, stored_courses: DataFrame) -> DataFrame:
    """Return courses that are new or precede their stored row. Only matching stored rows are shuffled."""
    incoming = materialize(courses, "offered-courses")
    keys = incoming.select("co_curso")
    existing = stored_courses.join(
        F.broadcast(keys) if is_small(keys) else keys, "co_curso", "left_semi"
    )
    return materialize(
        incoming.join(
            existing.selectExpr("co_curso", "first_file_pos AS held_pos"),
            "co_curso",
            "left",
        )
        .where("held_pos IS NULL OR first_file_pos < held_pos")
        .drop("held_pos"),
        "changed-courses",
    )


def start_course_dimension(
    spark: SparkSession, feed: Feed, output_dir: str
) -> StreamingQuery:
    """Upsert incoming records into `curso`, keeping the one with the lowest `file_pos` per course.

    Each batch writes only courses that are new or have a lower `file_pos` than the stored row. A
    batch with no changes, such as one replayed after a failure, publishes nothing.
    """
    course_stream = course_records(feed.read(spark, RAW_COURSES.ddl)).selectExpr(
        "co_curso",
        "co_ies",
        "co_munic_curso AS co_municipio",
        "file_pos AS first_file_pos",
    )
    (key, *attributes), store = course_stream.columns, SingleWriterStore(
        spark, output_dir
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        courses = first_per_key(batch_df, key, attributes, "first_file_pos")
        if store.current() is None:
            store.replace({"curso": courses}, batch_id)
        elif not (
            changes := _find_courses_to_upsert(courses, store.read()["curso"])
        ).isEmpty():
            draft = Draft(store, keep_current=True)
            draft.patch("curso", changes, key)
            draft.publish(batch_id)

    return feed.start(course_stream.writeStream.foreachBatch(upsert_batch), output_dir)
