"""Small feeds built inside the tests."""

import csv
import io

from saleswright.schemas import RAW_FEED_SCHEMA

# Thirteen made-up invoice lines covering every rejection reason, both kinds
# of copy, credit notes, a quoted description and the only outlier (row 9).
GOLDEN_CSV = '''InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,a1,red mug,2,2011-01-02 09:00:00,2.50,10.0,France
" 1001 ",A1," RED MUG ",2,2011-01-02 09:00:00,2.5,10,France
1001,B2,,1,2011-01-02 09:05:00,0,10.0,France
1002,A1,crimson mug,4,2011-01-03 10:00:00,2.50,,Spain
1002,A1,crimson mug,4,2011-01-03 10:00:00,2.50,,Spain
c1003,A1,red mug,-1,2011-01-03 11:00:00,2.50,10.0,Germany
C1004,B2,,3,2011-02-05 12:00:00,1.00,20.0,
1005,B2,blue pen,-2,2011-02-05 13:00:00,1.00,20.0,Italy
1006,C3,"lamp, ""big""",100,2010-12-31 08:00:00,50.00,30.0,Spain
,A1,red mug,1,2011-01-02 09:00:00,2.50,10.0,France
1007,,red mug,abc,2011-01-02 09:00:00,2.50,10.0,France
1008,A1,red mug,0,2011-01-02 09:00:00,-1,10.0,France
1009,A1,red mug,1,1/2/2011 9:00,n/a,10.0,France
'''


def rows_of(csv_text: str):
    records = list(csv.reader(io.StringIO(csv_text)))[1:]
    return [[v if v != "" else None for v in r] for r in records]


def feed_from_rows(spark, rows, first_number: int = 1):
    data = [(first_number + i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(data, RAW_FEED_SCHEMA)


def golden_feed(spark):
    return feed_from_rows(spark, rows_of(GOLDEN_CSV))
