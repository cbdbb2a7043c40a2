"""Tests that each published CSV file is small enough for a single task."""

from patronage.sources.outputs import CSV_FILE_ROWS, OutputFolder


def test_large_partition_is_split_into_multiple_files(spark, set_limit, tmp_path):
    set_limit(CSV_FILE_ROWS, 40)
    lines_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS customer_id", "concat('mug', chr(10), id) AS description"
    )
    out = OutputFolder(spark, str(tmp_path))
    out.write_csv(lines=lines_df)
    reloaded_df = out.read_csv("lines", dict(lines_df.dtypes))
    assert (
        len(reloaded_df.inputFiles()) == 3
        and sorted(reloaded_df.collect()) == lines_df.collect()
    )
