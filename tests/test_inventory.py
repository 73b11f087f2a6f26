"""Tests for building the file listing and lines table. All files, including their invalid bytes, are synthetic."""

from itertools import pairwise

from ledgermill.cli import main
from ledgermill.queries import files
from ledgermill.sources import stored_files
from ledgermill.sources.inventory import read_lines
from tests.builders import make_export_line, write_export
from tests.comparison import values


def test_read_lines_preserves_bytes_and_order_across_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_files, "BLOCK_BYTES", 700)
    lines_by_file = {
        "pending/long [1] é+%.csv": [f"{i}\t\xe9\xff" * (i % 5) for i in range(400)],
        "processed/year=2026/short.txt": ["", "x" * 2000, ' "open'],
    }
    for name, lines in lines_by_file.items():
        write_export(tmp_path / name, *lines)

    assert values(
        read_lines(spark, str(tmp_path)), "file_name", "line_no", "line_bytes"
    ) == [
        (name, line_no, line.encode("iso-8859-1"))
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def test_each_line_is_read_exactly_once_for_any_block_size(tmp_path, monkeypatch):
    monkeypatch.setattr(stored_files, "_PEEK_BYTES", 3)
    content = b"one\r\n\r\ntwo\rthree and more\n\n\rfour\r\nno end"
    (tmp_path / "a").write_bytes(content)
    folder = stored_files.Folder(f"file:{tmp_path}")
    for block_size in range(1, len(content)):
        blocks = pairwise([*range(0, len(content), block_size), None])
        actual = [
            line
            for block in blocks
            for line in folder.lines("a", *block)["line_bytes"].to_pylist()
        ]
        assert actual == content.splitlines()


def test_file_checks_run_on_inventory_output(spark, tmp_path, empty_dir):
    write_export(
        tmp_path / "zone" / "pending" / "a.csv",
        make_export_line(),
        "",
        make_export_line("12,5"),
    )
    for name in ("a.csv", "notes.txt"):
        write_export(tmp_path / "landing" / name, make_export_line())

    folder_args = [
        "--raw-zone",
        f"{tmp_path}/zone",
        "--landing",
        f"uploads={tmp_path}/landing",
    ]
    main(["inventory", *folder_args, "--output-dir", f"{tmp_path}/tables"])

    quarantine_df = files.export_line_quarantine(spark, f"{tmp_path}/tables")
    assert values(quarantine_df, "file_name", "line_no", "problem") == [
        ("pending/a.csv", 3, "bad_number")
    ]
    inputs = {
        "storage_objects": f"{tmp_path}/tables/storage_objects.parquet",
        "storage_notifications": f"{empty_dir}/storage_notifications.parquet",
    }
    assert values(
        files.landing_leftovers(spark, inputs), "bucket_name", "object_name", "cause"
    ) == [
        ("uploads", "a.csv", "half_moved"),
        ("uploads", "notes.txt", "wrong_extension"),
    ]
