"""Made-up landed CSV files covering every header, encoding and quoting case."""

from datetime import datetime, timedelta, timezone

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
T0 = datetime(2011, 1, 1, 2, 0, tzinfo=timezone.utc)


def _at(days: int) -> datetime:
    return T0 + timedelta(days=days)


# (path, landed_at, bytes); the values are invented for the tests.
GOOD = (
    "﻿" + HEADER + "\r\n"
    '1001,A1,"mug, red",2,2011-01-02 09:00:00,2.50,10.0,France\r\n'
    '1002,B2,"lamp ""big""",1,2011-01-02 09:05:00,3,,Spain\r\n'
    '1003,C3,"two\nlines",1,2011-01-02 09:06:00,4,11.0,\r\n'
).encode("utf-8")
SECOND = (HEADER + "\n" + "2001,A1,mug,5,2011-02-01 10:00:00,2.5,12.0,France\n" + "2001,A1,mug,5,2011-02-01 10:00:00,2.5,12.0,France\n").encode()
FILES = [
    ("landing/a.csv", _at(1), GOOD),
    ("landing/b_reordered.csv", _at(2), ("StockCode,InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n1,2,3,4,5,6,7,8\n").encode()),
    ("landing/c_empty.csv", _at(3), b""),
    ("landing/d_header_only.csv", _at(4), (HEADER + "\r\n").encode()),
    ("landing/e_short.csv", _at(5), (HEADER + "\n1,2,3\n").encode()),
    ("landing/f_cp1252.csv", _at(6), (HEADER + "\n3001,A1,caf\xe9,1,2011-03-01 10:00:00,1,1.0,France\n").encode("latin-1")),
    ("landing/g_hash.csv", _at(7), ("#," + HEADER + "\n1,1001,A1,x,1,2011-01-02 09:00:00,1,1,France\n").encode()),
    ("landing/h_second.csv", _at(8), SECOND),
    ("landing/i_copy_of_a.csv", _at(30), GOOD),
    ("landing/j_recased.csv", _at(9), (HEADER.lower() + "\n1,2,3,4,5,6,7,8\n").encode()),
    ("landing/k_copy_of_short.csv", _at(31), (HEADER + "\n1,2,3\n").encode()),
]


def landing_frame(spark, files=FILES):
    return spark.createDataFrame(
        [(p, t, bytearray(c)) for p, t, c in files], "file_path string, landed_at timestamp, content binary"
    )
