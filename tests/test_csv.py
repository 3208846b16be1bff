"""Reading catalog and cross-reference CSV files with awkward records."""

from __future__ import annotations

import csv
import os
import random

import pytest

from reelrank.sources.csv import read_catalog_csv, read_links_csv
from reelrank.sources.tables import CATALOG_COLUMNS


def test_catalog_csv_quotes_newlines_and_short_records(spark, out_dir):
    # Records made up for the test, including a deliberately truncated one.
    header = list(reversed(CATALOG_COLUMNS))
    def record(**values):
        return ",".join(
            "" if values.get(c) is None else '"' + values[c].replace('"', '""') + '"' for c in header
        )
    lines = [
        ",".join(header),
        record(id="1", title="Plain", overview="A, with comma and \"quotes\"\nand a new line"),
        record(id="2", title="  Spaced  ", overview="Line one\r\nline two", tagline=""),
        '"3","only two fields"',
    ]
    path = os.path.join(out_dir, "catalog.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    rows = sorted(read_catalog_csv(spark, path).collect(), key=lambda r: r["row_id"])
    assert [r["row_id"] for r in rows] == [0, 1, 2]
    assert rows[0]["overview"] == 'A, with comma and "quotes"\nand a new line'
    assert rows[0]["tagline"] is None
    assert rows[1]["title"] == "  Spaced  " and rows[1]["overview"] == "Line one\r\nline two"
    assert rows[1]["tagline"] == ""
    assert rows[2]["vote_count"] == "3" and rows[2]["vote_average"] == "only two fields"
    assert rows[2]["id"] is None


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_catalog_csv_is_read_in_pieces(spark, out_dir, line_end):
    # Made-up records whose line breaks and quotes fall on either side of any cut.
    draw = random.Random(5)
    texts = ["", "plain", 'say "so"', "two\nlines", "\n\n", 'a,"\r\n",b', '"', "é\n\"\"\n"]
    expected = []
    for name in ("a.csv", "b.csv"):
        rows = [[draw.choice(texts) for _ in CATALOG_COLUMNS] for _ in range(60)]
        with open(os.path.join(out_dir, name), "w", encoding="utf-8", newline="") as f:
            csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator=line_end).writerows([CATALOG_COLUMNS, *rows])
            f.write(line_end)
        expected += rows
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        found = read_catalog_csv(spark, out_dir).orderBy("row_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [list(r) for r in found] == [[i, *row] for i, row in enumerate(expected)]


def test_links_csv_declared_integers(spark, out_dir):
    # Made-up links, one with a corrupted field.
    path = os.path.join(out_dir, "links.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("movieId,imdbId,tmdbId\n1,114709,862\n2,113497,\n3,x,15602\n")
    rows = sorted(map(tuple, read_links_csv(spark, path).collect()))
    assert rows == [(1, 114709, 862), (2, 113497, None), (3, None, 15602)]
