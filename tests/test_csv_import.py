"""CSV files written by hand, with every kind of line that must or must not be loaded."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from cadence.sources.csv_import import csv_lines, import_csv

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("amount", T.DecimalType(6, 2)), T.StructField("units", T.LongType()),
                       T.StructField("day", T.DateType()), T.StructField("at", T.TimestampNTZType())])
HEADER = "name,amount,units,day,at\n"
GOOD = {
    'plain,12.50,3,2024-02-29,2024-02-29 10:11:12.123456\n': ("plain", Decimal("12.50"), 3, dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 10, 11, 12, 123456)),
    ',,,,\n': (None,) * 5,
    '"",-0.1,-0,,2024-01-01T00:00:00\n': ("", Decimal("-0.10"), 0, None, dt.datetime(2024, 1, 1)),
    '" a ""b"", c ",7,,,\n': (' a "b", c ', Decimal("7.00"), None, None, None),
    '"two\nlines\r\n, ü€",1.000,,,\n': ("two\nlines\r\n, ü€", Decimal("1.00"), None, None, None),
    ' null ,9999.99,9223372036854775807,,\n': (" null ", Decimal("9999.99"), 2 ** 63 - 1, None, None),
}
BAD = ['comma,"12,50",,,\n', 'long,12.505,,,\n', 'large,10000.00,,,\n', 'units,,3.0,,\n', 'units,,9223372036854775808,,\n', 'space,, 3,,\n',
       'day,,,2023-02-29,\n', 'day,,,29.02.2024,\n', 'day,,,2024-02,\n', 'at,,,,2024-02-29\n', 'at,,,,2024-02-29 25:00:00\n', 'text,abc,,,\n',
       'few,1.00\n', 'many,1.00,,,,\n', 'many,1.00,,,,x\n', 'empty,"",,,\n', '"a\nb",x,,,\n']


def test_only_exact_values_are_loaded(spark, tmp_path):
    folder = tmp_path / "extracts" / "eu"
    folder.mkdir(parents=True)
    (folder / "eu_invoices_1.csv").write_bytes((HEADER + "".join(GOOD) + "".join(BAD)).encode())
    (tmp_path / "extracts" / "invoices.csv").write_bytes((HEADER + next(iter(GOOD)) * 2 + next(iter(GOOD)).strip()).encode())
    (tmp_path / "extracts" / "invoices_none.csv").write_text(HEADER)
    (tmp_path / "extracts" / "returns.csv").write_text("other\n1\n")
    got = import_csv(spark, str(tmp_path / "extracts"), "invoices", SCHEMA, str(tmp_path / "out"))
    assert got.rows.schema == SCHEMA
    assert sorted(map(tuple, got.rows.collect()), key=repr) == sorted([*GOOD.values(), *[next(iter(GOOD.values()))] * 3], key=repr)
    assert sorted(r.line for r in got.rejected.collect()) == sorted(line.removesuffix("\n") for line in BAD)
    assert {r.file.rsplit("/", 1)[1] for r in got.rejected.collect()} == {"eu_invoices_1.csv"}
    counts = {r.file.rsplit("/", 1)[1]: (r.loaded, r.rejected) for r in got.files.collect()}
    assert counts == {"eu_invoices_1.csv": (len(GOOD), len(BAD)), "invoices.csv": (3, 0), "invoices_none.csv": (0, 0)}


def test_a_file_with_other_columns_is_an_error(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text("amount,name,units,day,at\n1,2,3,,\n")
    with pytest.raises(ValueError, match="no header name,amount,units,day,at in .*invoices.csv"):
        import_csv(spark, str(tmp_path), "invoices", SCHEMA, str(tmp_path / "out"))


def test_types_without_a_text_form_are_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="binary"):
        import_csv(spark, str(tmp_path), "", T.StructType([T.StructField("x", T.BinaryType())]), str(tmp_path / "out"))


def test_lines_with_any_number_of_fields_too_many_keep_their_text(spark, tmp_path):
    # Made-up lines with up to 52 fields too many, all of them empty but the first two and the last.
    long = ["1,x" + "," * extra + "y" for extra in range(1, 53)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.csv").write_text("\n".join(["id,name", "1,a", *long, "2,b"]) + "\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    done = import_csv(spark, str(tmp_path / "in"), "orders", schema, str(tmp_path / "out"))
    assert sorted(map(tuple, done.rows.collect())) == [(1, "a"), (2, "b")]
    assert sorted(r.line for r in done.rejected.collect()) == sorted(long)
    assert [(r.loaded, r.rejected) for r in done.files.collect()] == [(2, 52)]


def test_columns_that_lines_do_not_have_are_not_read(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("id,name\n1,a\n")
    lines = csv_lines(spark, str(tmp_path), "orders", ["id", "name"])
    assert [r.line for r in lines.collect()] == ["id,name", "1,a"]
    assert "id_name_1:" not in lines._jdf.queryExecution().executedPlan().toString().split("ReadSchema", 1)[1]
