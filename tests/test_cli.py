"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from facetwise import cli, marts
from tests.comparing import rows, read_table_rows

SALES_MANIFEST_PATH = str(Path(marts.__file__).with_name("sales.json"))


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert (
        "vector_topk                    Each question's ten nearest"
        in capsys.readouterr().out
    )


def test_metric_saves_result_as_parquet(spark, sample_dir, tmp_path):
    grouping_args = ["--measures", "order_count", "--by", "region", "--grain", "year"]
    assert (
        cli.main(
            [
                "metric",
                SALES_MANIFEST_PATH,
                "sales",
                "--data",
                sample_dir,
                *grouping_args,
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert saved_df.columns == ["region", "period", "order_count"]
    assert sum(count for (count,) in rows(saved_df, "order_count")) == len(
        read_table_rows(sample_dir, "orders")
    )


def test_refreshed_metric_is_served_from_cache_without_source_tables(
    sample_dir, tmp_path, capsys
):
    refresh_args = [
        "refresh",
        SALES_MANIFEST_PATH,
        "regional_sales",
        "--data",
        sample_dir,
        "--output",
        str(tmp_path),
    ]
    assert (
        cli.main([*refresh_args, "--show", "0"])
        == cli.main([*refresh_args, "--days", "1998-03-17"])
        == 0
    )
    assert (
        cli.main(
            ["metric", SALES_MANIFEST_PATH, "regional_sales", "--cache", str(tmp_path)]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "|1998-03-01|  false|" in stdout
        and f" {len(read_table_rows(sample_dir, 'orders'))}|" in stdout
    )


def test_follow_streams_metric_from_directory(spark, data_root, tmp_path):
    records_df = spark.read.parquet(str(data_root / "sf0.001/learning_records.parquet"))
    records_df.write.parquet(str(tmp_path / "inbox"))
    follow_args = [
        "follow",
        str(marts.get_mart_path("learning")),
        "live_usage",
        str(tmp_path / "inbox"),
        "--grain",
        "week",
    ]
    output_args = [
        "--output",
        str(tmp_path / "state"),
        "--save",
        str(tmp_path / "totals.parquet"),
    ]
    assert (
        cli.main(
            [
                *follow_args,
                "--lateness-hours",
                "72",
                "--arrival",
                "logged_at",
                *output_args,
            ]
        )
        == 0
    )
    assert (
        sum(
            row["records"] + row["set_aside"]
            for row in read_table_rows(tmp_path, "totals")
        )
        == records_df.count()
    )


def test_builds_patches_compacts_and_searches_index(data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    index_dir = str(tmp_path / "index")
    assert (
        cli.main(["index", f"{data_dir}/knowledge_docs.parquet", "--output", index_dir])
        == 0
    )
    assert (
        cli.main(
            [
                "patch",
                "--remove",
                f"{data_dir}/knowledge_changes.parquet",
                "--output",
                index_dir,
            ]
        )
        == 0
    )
    assert cli.main(["compact", "--output", index_dir]) == 0
    search_args = [
        "search",
        index_dir,
        f"{data_dir}/ask_turns.parquet",
        "--key",
        "turn_id",
    ]
    assert cli.main([*search_args, "--save", str(tmp_path / "found.parquet")]) == 0
    assert {row["rank"] for row in read_table_rows(tmp_path, "found")} == set(
        range(1, 11)
    )


def test_builds_and_searches_cross_project_index(data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    index_dir = str(tmp_path / "index")
    assert (
        cli.main(
            [
                "index",
                f"{data_dir}/knowledge_docs.parquet",
                "--output",
                index_dir,
                "--across-projects",
            ]
        )
        == 0
    )
    search_args = [
        "search",
        index_dir,
        f"{data_dir}/ask_turns.parquet",
        "--key",
        "turn_id",
        "--across-projects",
    ]
    assert cli.main([*search_args, "--save", str(tmp_path / "found.parquet")]) == 0
    assert {row["rank"] for row in read_table_rows(tmp_path, "found")} == set(
        range(1, 11)
    )


def test_update_refreshes_cache_from_changed_rows(spark, data_root, tmp_path, capsys):
    data_dir = str(data_root / "sf0.001")
    changes_dir = str(tmp_path / "changes")
    spark.read.parquet(f"{data_dir}/orders.parquet").limit(1).write.parquet(
        f"{changes_dir}/orders.parquet"
    )
    update_args = [
        "update",
        SALES_MANIFEST_PATH,
        changes_dir,
        "--output",
        str(tmp_path / "cache"),
        "--data",
    ]
    assert cli.main([*update_args, changes_dir]) == 1
    assert "regional_sales was not refreshed" in capsys.readouterr().err
    assert cli.main([*update_args, data_dir]) == 0
    assert "whole" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["query", "nonsense"], "no query 'nonsense'"),
        (["query", "vector_topk", "--output", "anywhere"], "takes no --output"),
        (
            ["metric", SALES_MANIFEST_PATH, "sales", "--grain", "second"],
            "does not declare",
        ),
        (
            ["metric", SALES_MANIFEST_PATH, "sales", "--data", "/nowhere"],
            "table in /nowhere",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    sample_dir, capsys, arguments, complaint
):
    assert cli.main([arguments[0], "--data", sample_dir, *arguments[1:]]) == 1
    assert complaint in capsys.readouterr().err
