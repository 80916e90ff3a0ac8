"""CSV files read in blocks give the records of files read in one piece (made-up cells, quotes and line ends)."""

import os
import random

import pytest
from campaignkit.sources.large_csv import read_large_csv
from campaignkit.sources.sheets import read_sheet_records, read_upload_folder

CELLS = ["", "a", "小红书", "é", '"x,y"', '"two\nlines"', '"crlf\r\nand ""quotes"""', '5" wide', 'a"b"c', '"\n\n\n"', '"long ' + "\n" * 70 + '"', "😀", '"shut"open']


def _rows(records):
    return sorted(((os.path.basename(r.path), r.format, r.encoding, r.line, r.cells) for r in records.collect()), key=lambda r: (r[0], r[3]))


@pytest.fixture()
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_blocks_equal_whole_files(spark, scratch, small_blocks):
    rng = random.Random(5)
    plain = [c for c in CELLS if c.isascii()]
    files = {"empty lines.csv": b"a\n\n\r\n\nb", "表 1%+2.CSV": "h,小\n1,2\n".encode("gbk"), "old.csv": b"a,b\rc,d\r" * 20, "lossy.csv": b"a,\xff\n" * 20}
    for n in range(8):
        encoding, cells = (("utf-8", CELLS), ("utf-8-sig", CELLS), ("gbk", [*plain, "小红书"]), ("gb18030", CELLS))[n % 4]
        text = "".join(",".join(rng.choices(cells, k=3)) + rng.choice(["\n", "\r\n"]) for _ in range(60))
        files[f"f{n}.csv"] = (text + "last").encode(encoding)
    for name, content in files.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    want = _rows(read_sheet_records(read_upload_folder(spark, scratch)))
    got = _rows(read_large_csv(spark, scratch, least_bytes=0))
    assert got == want
