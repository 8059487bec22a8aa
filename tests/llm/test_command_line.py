"""Test running an operator from the command line."""

import pyarrow.parquet as pq

from duebook.llm.__main__ import main
from tests.support import get_data_folder


def test_saves_result_as_parquet(spark, tmp_path):
    main(
        [
            "benchmark_overlap",
            "--source",
            get_data_folder("sf0.001"),
            "--save",
            f"{tmp_path}/overlap",
        ]
    )
    assert pq.read_table(tmp_path / "overlap").num_rows == 200
