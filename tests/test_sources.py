"""Tests for file, table and database round trips, and for atomic commits."""

import csv
import random
from datetime import datetime
from types import SimpleNamespace

import pytest

from facetwise import Manifest, SemanticLayer
from facetwise.sources.csv import read_csv, write_csv
from facetwise.sources.dataset import FileSource, find_table, load_dataset
from facetwise.sources.store import Store
from facetwise.sources.workspace import new_scratch_path, get_shared_dir
from tests.comparing import sort_values, rows

# Synthetic string fragments that CSV writers and readers often mishandle.
FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    '\\"',
    " ",
    "\t",
    "#",
    "\0",
    "\xa0",
    "é",
    "😀",
    "null",
]


def test_csv_round_trip_preserves_all_values(spark, frame, tmp_path):
    rng = random.Random(0)

    def random_value():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))
        )

    timestamp = datetime(2025, 3, 30, 2, 30, 0, 123456)
    records = [(random_value(), n / 7, timestamp, random_value()) for n in range(3000)]
    source_df = frame(
        "a string, x double, at timestamp_ntz, b string",
        *records,
        records[0],
        (None,) * 4
    )
    write_csv(source_df, str(tmp_path / "cells"))
    assert rows(read_csv(spark, str(tmp_path / "cells"), source_df.schema)) == rows(
        source_df
    )


def test_read_csv_preserves_embedded_newlines_in_crlf_and_lf_files(spark, tmp_path):
    records = [
        (1, "SELECT 1\r\nFROM t", "a\nb\r\n"),
        (2, "x\ry", "plain "),
        (3, None, None),
        (4, '"', "a,\r"),
    ]
    for filename, line_ending in (("dos [1].csv", "\r\n"), ("unix 1.csv", "\n")):
        with open(tmp_path / filename, "w", newline="") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [("n", "a", "b"), *records]
            )
    assert rows(
        read_csv(spark, str(tmp_path), "n int, a string, b string")
    ) == sort_values(records * 2)
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path), "n int, b string, a string")


def test_typed_last_column_of_crlf_file_is_parsed_or_flagged_as_malformed(
    spark, tmp_path
):
    (tmp_path / "typed.csv").write_bytes(
        b'"a","n"\r\n"x\r\n",1\r\ny,"2"\r\nz,\r\nbad,many\r\n'
    )
    flagged_df = read_csv(spark, str(tmp_path), "a string, n int", malformed="is_bad")
    assert rows(flagged_df) == [
        ("bad", None, True),
        ("x\r\n", 1, False),
        ("y", 2, False),
        ("z", None, False),
    ]
    with pytest.raises(Exception, match="Malformed n: many"):
        read_csv(spark, str(tmp_path), "a string, n int").collect()


def test_load_dataset_is_idempotent_and_rejects_unsupported_formats(
    spark, frame, tmp_path
):
    (tmp_path / "people.csv").write_text('id,name\n1,"Doe, A"\n2,\n')
    frame("id int", (1,), (1,)).write.parquet(str(tmp_path / "visits.parquet"))
    sources = [
        FileSource("people", str(tmp_path / "people.csv"), "id bigint, name string"),
        FileSource("visits", str(tmp_path / "visits.parquet")),
    ]
    for _ in range(2):
        load_dataset(spark, sources, "loaded", str(tmp_path / "tables"))
    with pytest.raises(ValueError, match="only CSV and Parquet"):
        load_dataset(
            spark,
            [FileSource("people", "people.xlsx")],
            "loaded",
            str(tmp_path / "tables"),
        )

    assert rows(find_table(spark, "people", "loaded", "spark_catalog")) == [
        (1, "Doe, A"),
        (2, None),
    ]
    visits_model = {
        "name": "v",
        "tableReference": {"schema": "loaded", "table": "visits"},
        "columns": [{"name": "id"}],
    }
    assert rows(
        SemanticLayer(spark, Manifest.from_json({"models": [visits_model]})).table("v")
    ) == [(1,), (1,)]


def test_interrupted_update_commits_nothing(store, frame):
    store.save("a", frame("x int", (1,)))
    with pytest.raises(KeyboardInterrupt), store.update() as version:
        version.replace("a", frame("x int", (2,)))
        version.append("b", frame("x int", (3,)))
        raise KeyboardInterrupt
    assert rows(store.read("a")) == [(1,)]
    with pytest.raises(FileNotFoundError):
        store.read("b")


def test_store_path_supports_glob_characters(spark, frame, tmp_path):
    store = Store(spark, tmp_path / "run [1] {a}")
    for value in (1, 2):
        store.save("a", frame("x int", (value,)))
    assert rows(store.read("a")) == [(2,)]


def test_concurrent_write_conflict_fails_the_later_commit(store, frame):
    with pytest.raises(FileExistsError), store.update() as version:
        version.replace("a", frame("x int", (1,)))
        store.save("a", frame("x int", (2,)))
    assert rows(store.read("a")) == [(2,)]


def test_patches_write_only_deltas_until_compaction(store, frame, monkeypatch):
    monkeypatch.setattr("facetwise.sources.store.MAX_PATCHES", 3)

    def apply_patch(added_rows, deleted_keys=()):
        with store.update() as version:
            version.patch(
                "t",
                ["key"],
                frame("key int, value string", *added_rows),
                frame("key int", *zip(deleted_keys)),
            )
        return rows(store.read("t")), version.folders()

    _, base_folders = apply_patch([(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    table_rows, folders = apply_patch(
        [(1, "e"), (None, "f"), (None, "g")], deleted_keys=[1, 2, 9]
    )
    assert table_rows == [(None, "f"), (None, "g"), (1, "e")] and base_folders < folders
    table_rows, folders = apply_patch([(2, "h")], deleted_keys=[None])
    assert table_rows == [(1, "e"), (2, "h")] and base_folders < folders
    table_rows, folders = apply_patch([(1, "i")])
    assert (
        table_rows == [(1, "i"), (2, "h")]
        and base_folders < folders
        and len(folders) == 2
    )
    table_rows, folders = apply_patch([(2, "j")])
    assert table_rows == [(1, "i"), (2, "j")] and base_folders < folders

    monkeypatch.setattr("facetwise.sources.store._PATCH_ROWS", 1)
    table_rows, folders = apply_patch([(3, "k")])
    assert table_rows == [(1, "i"), (2, "j"), (3, "k")] and len(folders) == 1


def test_appends_are_compacted_without_rewriting_already_compacted_files(
    store, frame, monkeypatch
):
    monkeypatch.setattr("facetwise.sources.store.MAX_APPENDS", 2)
    folders = []
    for value in range(4):
        with store.update() as version:
            version.append("t", frame("x int", (value,)))
        folders.append(version.folders())
    assert rows(store.read("t")) == [(0,), (1,), (2,), (3,)]
    assert list(map(len, folders)) == [1, 1, 2, 2] and folders[1] < folders[3]


def test_scratch_paths_use_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")
    yarn_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(yarn_session)
