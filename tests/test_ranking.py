"""Row numbers are correct across partitions, files and file splits."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tastemill.operators.ranking import (
    number_in_file_order,
    number_rows,
    top_n_per_group,
    with_file_position,
)
from tastemill.session import session_settings
from tests.support import assert_same_rows, get_physical_plan


def test_with_row_numbers_matches_window_function(spark):
    df = spark.range(5000).withColumns(
        {"group": col("id") % 3, "value": F.hash("id") % 10}
    )
    order_by = [desc("value"), "id"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for partition_by in ([], ["group"]):
            row_number = F.row_number().over(
                Window.partitionBy(*partition_by).orderBy(*order_by)
            )
            assert_same_rows(
                number_rows(df, order_by, "n", partition_by),
                df.withColumn("n", row_number),
            )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    file_names = ("a b+%.csv", "z.csv")
    contents = {
        name: [f"{name} {n}" * (n % 3) for n in range(500)] for name in file_names
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    expected = [
        (line, f"file:{tmp_path}/{name}", line_no)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, 1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = with_file_position(spark.read.text(str(tmp_path)))
        per_file = number_in_file_order(lines, "n", per_file=True)
        overall = number_in_file_order(lines, "n")
    assert_same_rows(per_file, expected)
    assert_same_rows(
        overall, [(*row[:2], line_no) for line_no, row in enumerate(expected, 1)]
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(df, ["group"], ["id"], 3)
    )
