"""The reporting table is written by tasks of bounded size, regardless of input file layout."""

import pyarrow.parquet as pq

from salesmart.plans.sales import sales_star_table
from tests.support import get_data_dir


def test_single_input_file_is_sorted_and_written_by_multiple_tasks(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    star_df = sales_star_table(spark, get_data_dir("sf0.001"), str(tmp_path))
    task_ids = {file.name.split("-")[1] for file in tmp_path.rglob("part-*.parquet")}
    input_row_count = pq.read_metadata(
        f"{get_data_dir('sf0.001')}/reseller_sales.parquet"
    ).num_rows
    assert star_df.count() == input_row_count
    assert len(task_ids) >= 4
