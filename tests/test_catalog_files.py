"""ASCII catalogs read from files."""

from __future__ import annotations

import os

import pytest

from skyframe.sources.catalog_text import read_catalog_files

# Made-up catalog text for the test, with an unindented first line, tabs,
# an indented comment, trailing blanks and a CRLF line end.
GOOD = (
    "#   1 NUMBER\n#   2 EXT_NUMBER\n#   3 FLUX_ISO\n\n"
    "1 1 10.5\n"
    "\t 2\t1   -3e2  \n"
    "   # an indented comment\n"
    "   3 2 inf\r\n"
)


def test_catalog_files_keep_every_value(spark, tmp_path):
    folder = tmp_path / "cats"
    folder.mkdir()
    (folder / "a.cat").write_text(GOOD)
    (folder / "b.cat").write_text("# NUMBER\n  7 1 0.25\n")
    rows = read_catalog_files(spark, os.path.join(str(folder), "*.cat"), keys=("NUMBER", "EXT_NUMBER", "FLUX_ISO"))
    got = sorted((os.path.basename(r.path), r.line_no, r.number, r.ext_number, r.flux_iso) for r in rows.collect())
    assert got == [
        ("a.cat", 5, 1.0, 1.0, 10.5),
        ("a.cat", 6, 2.0, 1.0, -300.0),
        ("a.cat", 8, 3.0, 2.0, float("inf")),
        ("b.cat", 2, 7.0, 1.0, 0.25),
    ]
    assert all(r.mag_iso is None for r in rows.collect())


def test_malformed_line_names_file_and_line(spark, tmp_path):
    (tmp_path / "bad.cat").write_text("1 1 10\n2 x 3\n")
    rows = read_catalog_files(spark, str(tmp_path / "bad.cat"), keys=("NUMBER", "EXT_NUMBER", "FLUX_ISO"))
    with pytest.raises(Exception, match="bad.cat line_no=2"):
        rows.collect()
