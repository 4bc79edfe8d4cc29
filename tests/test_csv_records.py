"""Compare split reads of multiline CSV files with Python's CSV writer and whole-file reads."""

import csv
import datetime as dt
import io
import random
from functools import partial

import pytest

from tests.comparison import rows_of
from tillwise.sources.csv_files import csv_path, read_csv, write_csv
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import RetailTables


@pytest.fixture
def read_split(spark, session_settings):
    session_settings({"spark.sql.files.maxPartitionBytes": "1000"})
    return partial(read_csv, spark, max_whole_file_bytes=0)


def test_split_read_handles_block_boundaries_inside_fields(read_split, tmp_path):
    rng = random.Random(1)

    def make_random_text():
        return (
            "".join(
                rng.choices(['"', '"', ",", "\n", "\n", "\r\n", "a", " ", "ก😀"], k=8)
            )
            + "."
        )

    # Two fields span entire blocks: one contains no quotes, and the other resembles CSV records.
    notes = [
        "line\n" * 600,
        '1,"a",b\n' * 300,
        *(make_random_text() for _ in range(200)),
    ]
    rows = [(number, note, make_random_text()) for number, note in enumerate(notes)]
    for filename, file_rows in {
        "first.csv": rows[:90],
        "second file.csv": rows[90:],
    }.items():
        csv.writer(buffer := io.StringIO()).writerows(
            [("number", "note", "last"), *file_rows, file_rows[3]]
        )
        (tmp_path / filename).write_bytes(buffer.getvalue().encode("utf-8-sig"))

    loaded_df = read_split(str(tmp_path), "number int, note string, last string")
    assert rows_of(loaded_df) == sorted([*rows, rows[3], rows[93]])


def test_split_read_matches_whole_file_for_stray_quotes_blank_lines_and_types(
    spark, read_split, tmp_path
):
    path = tmp_path / "tools.csv"
    path.write_bytes(
        b'"name",un used,day\n5" nails,x,2024-02-29\r\n\n  \n\r\n"a\n\nb",3",\n'
        b'name,"\n",2024-03-01\n"",,"2024-03-02"'
    )
    dates = [dt.date(2024, 2, 29) + dt.timedelta(offset) for offset in range(3)]
    expected = [
        (None, "a\n\nb"),
        (dates[0], '5" nails'),
        (dates[1], "name"),
        (dates[2], None),
    ]
    for read in (read_split, partial(read_csv, spark)):
        assert rows_of(read(str(path), "day date, name string")) == expected


def test_split_read_matches_whole_file_for_unescaped_quotes(
    spark, read_split, tmp_path
):
    # These incorrectly quoted values are synthetic test data.
    values = ['"5" nails"', '"a "b" c"', '"" a"', '"," a""', '"a""" b"', '"a" ', '"a"b']
    records = [
        f"{value},{value}{ending}" for value in values for ending in ("\n", "\r\n")
    ]
    path = tmp_path / "tools.csv"
    schema = "first string, last string"
    path.write_bytes("".join(["first,last\n", *records * 20]).encode())
    expected = rows_of(read_csv(spark, str(path), schema))
    assert len(expected) == 20 * len(records)
    assert rows_of(read_split(str(path), schema)) == expected


def test_split_read_matches_whole_file_for_exported_customer_master(
    spark, read_split, small_dir, tmp_path
):
    write_csv(
        RetailTables(spark, small_dir).customers.coalesce(1), str(tmp_path), "customers"
    )
    path = csv_path(str(tmp_path), "customers")
    schema = SCHEMAS["customer_master"]
    assert rows_of(read_split(path, schema)) == rows_of(read_csv(spark, path, schema))


# These corrupt files are synthetic test data.
@pytest.mark.parametrize(
    "content, fault",
    [
        ("qty,note\nmany,x\n", "Malformed record in .*b.csv"),
        ('qty,note\n"1,x\n2,y\n', "Malformed record in .*b.csv"),
        ("note,qty\n1,2\n", "header does not conform"),
    ],
)
def test_malformed_csv_raises_regardless_of_filters_and_projection(
    read_split, tmp_path, content, fault
):
    (tmp_path / "a.csv").write_text("qty,note\n" + "7,7\n" * 20)
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(Exception, match=fault):
        read_split(str(tmp_path), "qty int").filter("qty > 5").count()


def test_header_only_file_returns_no_rows(read_split, tmp_path):
    (tmp_path / "a.csv").write_text("qty,note\n")
    assert rows_of(read_split(str(tmp_path), "qty int, note string")) == []
