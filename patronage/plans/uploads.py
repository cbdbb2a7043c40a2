"""Jobs that process user-uploaded order and experiment files."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import policies, upload_segments
from patronage.runtime import materialize
from patronage.sources import uploads
from patronage.sources.outputs import OutputFolder
from patronage.sources.tables import read_table


def order_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the valid lines of uploaded order files, and report which files were rejected and why."""
    files = read_table(spark, data_dir, "order_uploads")
    layouts = uploads.detect_order_layouts(files)
    lines = materialize(uploads.parse_order_lines(files, layouts))
    OutputFolder(spark, output_dir).write_csv(
        order_upload_report=uploads.build_upload_report(files, layouts, lines)
    )
    return lines


def order_upload_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the customers in each uploaded order file, and publish per-file summaries."""
    files = read_table(spark, data_dir, "order_uploads")
    lines = materialize(
        uploads.parse_order_lines(files, uploads.detect_order_layouts(files))
    )
    customers = upload_segments.value_segments(lines)
    OutputFolder(spark, output_dir).write_csv(
        upload_totals=upload_segments.upload_totals(lines),
        upload_months=upload_segments.upload_months(lines),
        upload_top_countries=upload_segments.upload_top_countries(lines),
        upload_top_customers=upload_segments.upload_top_customers(customers),
    )
    return customers


def trial_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read uploaded experiment files, and report their header-to-field mappings and any rejections."""
    files = read_table(spark, data_dir, "trial_uploads")
    layouts = uploads.detect_trial_layouts(files)
    lines = materialize(uploads.parse_trial_lines(files, layouts))
    OutputFolder(spark, output_dir).write_csv(
        trial_upload_report=uploads.build_upload_report(files, layouts, lines)
    )
    return lines


def trial_upload_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate value and uplift targeting on each uploaded experiment, and report which policy performs best."""
    files = read_table(spark, data_dir, "trial_uploads")
    lines = materialize(
        uploads.parse_trial_lines(files, uploads.detect_trial_layouts(files))
    )
    scored = materialize(policies.upload_policy_scores(lines))
    evaluation = materialize(policies.upload_evaluation(lines, scored))
    OutputFolder(spark, output_dir).write_csv(
        trial_upload_verdicts=policies.upload_verdicts(evaluation, scored)
    )
    return evaluation
