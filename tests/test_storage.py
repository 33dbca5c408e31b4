"""Tests for CSV splits, upsert tables, the checkpoint directory and the CLI."""

import logging
import random
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from forecourt import cli, workspace
from forecourt.plans import exploration
from forecourt.sources.csv_files import (
    read_csv,
    read_splits,
    require_same_headers,
    write_splits,
)
from forecourt.sources.files import exists, glob
from forecourt.sources.stored import BucketedTable, UpsertTable
from forecourt.sources.tables import read_listings
from tests.odd_rows import DEFAULT_ADVERT, record
from tests.support import (
    counting_calls,
    load,
    get_query_plan,
    collect_sorted_tuples,
    write_table,
)


def test_splits_round_trip_special_characters_with_and_without_column_pruning(
    spark, table, tmp_path
):
    # Synthetic strings built from characters that commonly break CSV parsers.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('"\\,\r\n \t#a\x00é🚗', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        (rng.choice(["train", "val"]), row_id, texts[row_id], texts[-row_id])
        for row_id in range(3000)
    ]
    write_splits(
        table("split string, id bigint, first string, last string", *rows),
        str(tmp_path / "sets"),
    )
    loaded_df = read_splits(spark, str(tmp_path / "sets"))
    assert collect_sorted_tuples(
        loaded_df.select("split", "id", "first", "last")
    ) == sorted(rows)
    assert collect_sorted_tuples(loaded_df.select("id", "last")) == [
        (row_id, last) for _, row_id, _, last in rows
    ]
    assert "PartitionFilters: [isnotnull(split" in get_query_plan(
        loaded_df.where("split = 'val'")
    )


def test_read_splits_raises_on_header_mismatch(spark, table, tmp_path):
    write_splits(
        table("split string, a double, b double", ("train", 1, 2)),
        str(tmp_path / "sets"),
    )
    (tmp_path / "sets" / "split=val").mkdir()
    (tmp_path / "sets" / "split=val" / "part.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_splits(spark, str(tmp_path / "sets")).collect()


def test_require_same_headers_reports_mismatched_columns(spark, table, tmp_path):
    write_splits(
        table("split string, a double, b double", ("train", 1, 2)),
        str(tmp_path / "sets"),
    )
    require_same_headers(spark, str(tmp_path / "sets"), ["train", "val"])
    (tmp_path / "sets" / "split=val").mkdir()
    (tmp_path / "sets" / "split=val" / "part.csv").write_text("a,c\n1,3\n")
    with pytest.raises(ValueError, match="disagree on the columns b, c"):
        require_same_headers(spark, str(tmp_path / "sets"), ["train", "val"])


def test_write_splits_does_not_overwrite_existing_output(table, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        write_splits(table("split string, a double", ("train", 1)), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_read_listings_supports_csv_input(spark, data_dir, tmp_path):
    listings = load(data_dir, "listings").query("listing_id > 1000")
    listings.to_csv(tmp_path / "listings.csv", index=False)
    expected = (
        read_listings(spark, data_dir).where("listing_id > 1000").replace("", None)
    )
    assert collect_sorted_tuples(
        read_listings(spark, str(tmp_path))
    ) == collect_sorted_tuples(expected)
    assert (
        dict(read_csv(spark, str(tmp_path / "listings.csv")).dtypes)["power"]
        == "double"
    )


def test_upsert_handles_snapshots_replays_and_uncommitted_writes(
    spark, table, tmp_path
):
    upsert_table = UpsertTable(
        spark, str(tmp_path), ["id"], ["version"], snapshot_every=2
    )
    schema = "id int, version int, x string"
    upsert_table.upsert(table(schema, (1, 5, "newest"), (2, 1, "first")), 0)
    upsert_table.upsert(table(schema, (1, 4, "late"), (2, 1, "second")), 1)
    table(schema, (9, 9, "never committed")).write.parquet(
        str(tmp_path / "0000000002-changes-dead")
    )
    upsert_table.upsert(table(schema, (3, 1, "added")), 2)
    upsert_table.upsert(table(schema, (3, 9, "replayed")), 2)
    upsert_table.upsert(table(schema, (1, 3, "later still")))
    assert collect_sorted_tuples(upsert_table.read()) == [
        (1, 5, "newest"),
        (2, 1, "second"),
        (3, 1, "added"),
    ]
    assert (
        len({path.rsplit("/", 1)[0] for path in upsert_table.read().inputFiles()}) == 2
    )


def test_writer_deletes_only_its_own_stale_commits(spark, table, tmp_path):
    UpsertTable(spark, str(tmp_path), ["id"]).upsert(table("id int, x int", (0, 0)))
    upsert_table = UpsertTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    for i in range(1, 8):
        upsert_table.upsert(table("id int, x int", (i % 3, i)))
    assert sorted(int(commit_dir.name[:10]) for commit_dir in tmp_path.iterdir()) == [
        0,
        4,
        5,
        6,
        7,
    ]
    assert collect_sorted_tuples(UpsertTable(spark, str(tmp_path), ["id"]).read()) == [
        (0, 6),
        (1, 7),
        (2, 5),
    ]


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_bucketed_table_is_read_joined_and_compacted_without_shuffle(spark, tmp_path):
    def make_batch(start: int, end: int, version: int):
        return spark.range(start, end).selectExpr("id", f"{version} AS version")

    BucketedTable(spark, str(tmp_path), ["id"], ["version"], buckets=3).upsert(
        make_batch(0, 60, 2)
    )
    bucketed_table = BucketedTable(
        spark, str(tmp_path), ["id"], ["version"], snapshot_every=2, buckets=5
    )
    with counting_calls(BucketedTable, "_write_buckets") as write_calls:
        for df in (make_batch(50, 70, 1), make_batch(0, 10, 3), make_batch(65, 80, 4)):
            bucketed_table.upsert(df)
    assert ["Exchange" in get_query_plan(df) for _, df, _ in write_calls] == [
        True,
        True,
        False,
        True,
    ]
    assert (
        "Exchange" not in get_query_plan(bucketed_table.read())
        and len(bucketed_table.read().inputFiles()) == 2 * 3
    )
    assert collect_sorted_tuples(bucketed_table.read()) == list(
        enumerate([3] * 10 + [2] * 50 + [1] * 5 + [4] * 15)
    )

    unmatched_df = spark.range(83).join(bucketed_table.read(), "id", "left_anti")
    assert get_query_plan(unmatched_df).count(
        ") Exchange"
    ) == 1 and collect_sorted_tuples(unmatched_df) == [(80,), (81,), (82,)]
    assert not spark.catalog.listTables()


def test_materialize_and_clean_up_deletes_intermediate_tables(spark):
    def build():
        intermediate_dfs.extend(
            workspace.run_in_parallel(
                spark, [lambda: workspace.materialize(spark.range(3), "step")]
            )
        )
        return intermediate_dfs[0]

    intermediate_dfs = []
    assert workspace.materialize_and_clean_up(spark, build, "result").count() == 3
    assert not any(exists(spark, path) for path in intermediate_dfs[0].inputFiles())


def test_infinite_values_are_read_as_null(spark, tmp_path):
    input_dir = write_table(
        tmp_path,
        "listings",
        [{"listing_id": 1, "mileage": float("inf"), "omv": -float("inf")}],
    )
    assert collect_sorted_tuples(read_listings(spark, input_dir, "mileage", "omv")) == [
        (None, None)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_get_checkpoint_dir_raises_when_unset_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)


@pytest.mark.usefixtures("spark")
def test_cli_runs_job(tmp_path, capsys):
    input_dir = write_table(
        tmp_path, "listings", [{**DEFAULT_ADVERT, "listing_id": 1, "mileage": None}]
    )
    cli.main(
        [
            "fill_by_fixed_rules",
            "--data",
            input_dir,
            "--as-of",
            "2020-03-01",
            "--result",
            f"{input_dir}/result",
        ]
    )
    assert "16000.0" in capsys.readouterr().out
    assert pd.read_parquet(f"{input_dir}/result").mileage.tolist() == [16000]


def test_cli_cleans_up_intermediate_tables(spark, tmp_path):
    input_dir = write_table(
        tmp_path,
        "listings",
        [{**DEFAULT_ADVERT, "listing_id": key, "price": key} for key in (1, 2)],
    )
    table_pattern = f"{workspace.get_checkpoint_dir(spark)}/forecourt-*/*"
    tables_before = glob(spark, table_pattern)
    cli.main(["advert_ranks", "--data", input_dir, "--result", f"{input_dir}/result"])
    assert glob(spark, table_pattern) == tables_before
    assert set(pd.read_parquet(f"{input_dir}/result").listing_id) == {1, 2}
    exploration.advert_ranks(spark, input_dir)
    assert glob(spark, table_pattern) != tables_before


@pytest.mark.usefixtures("spark")
def test_cli_fails_fast_on_invalid_arguments(tmp_path):
    with pytest.raises(SystemExit, match="unknown recipe 'quick'"):
        cli.main(["prepare", "--data", str(tmp_path), "--recipe", "quick"])
    (tmp_path / "median").mkdir()
    with pytest.raises(SystemExit, match="median already exists"):
        cli.main(["prepare", "--data", str(tmp_path), "--output-dir", str(tmp_path)])
