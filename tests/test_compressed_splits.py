"""Tests for compression of the CSV files written for dataset splits."""

import pandas as pd

from forecourt.sources.csv_files import write_splits


def test_split_files_are_compressed_and_readable_by_pandas(spark, tmp_path):
    df = spark.range(0, 5_000, 1, 1).selectExpr(
        "'train' split", "id", "repeat('observed', 9) source"
    )
    write_splits(df, str(tmp_path / "sets"))
    (part_file,) = (tmp_path / "sets" / "split=train").glob("part-*")
    assert part_file.stat().st_size < 10 * 5_000
    assert pd.read_csv(part_file).to_dict("list") == {
        "id": list(range(5_000)),
        "source": ["observed" * 9] * 5_000,
    }
