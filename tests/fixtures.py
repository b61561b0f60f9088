"""Small hand-made delivery and market tables (all values invented for the tests)."""

from __future__ import annotations

from adreach.sources.tables import DELIVERY_SCHEMA, MARKETS_SCHEMA

GOLDEN_FIELDS = (
    "date,campaign,site_dcm,placement_cost_structure,designated_market_area_dma,impressions,clicks,"
    "lead_ct,lead_vt,order_am_ct,order_am_vt,order_nc_ct,order_nc_vt"
)

# Five delivery lines over two months; quoted names hold commas, one count has a
# thousands separator.
GOLDEN_LINES = [
    '2015-01-05,Spring,"News, Inc",CPM,Boston,"1,000",10,1,2,3,4,5,6',
    "2015-01-20,Spring,\"News, Inc\",CPM,Denver,500,5,1,1,1,1,1,1",
    '2015-02-03,Spring,"News, Inc",CPM,"Washington, DC",200,2,0,1,0,1,0,1',
    "2015-02-10,Spring,Portal,CPC,Denver,300,30,2,0,1,0,1,0",
    "2015-02-11,Brand,Portal,Flat Rate,Boston,50,0,0,0,0,0,0,0",
]

MARKET_FIELDS = "market_id,region,state,sub_area,dma,attr_a,attr_b,serviced"

# A 7-token row, a duplicate market and a lower-case flag.
MARKET_LINES = [
    "1,East,MA,Metro,Boston,x,x,Yes",
    '2,East,DC/MD/VA,,"Washington, DC",x,x,Yes',
    "3,West,CO,Metro,Denver,x,x,No",
    "4,East,NH,North,Boston,x,x,Yes",
    "5,West,CO,,Denver,x,x,yes",
]

GOLDEN_MONTHLY = [
    ("2015-01", "Spring", "News Inc", "CPM", 1500, 500, 15, 5, 2, 1, 3, 1, 10, 2, 12, 2),
    ("2015-02", "Brand", "Portal", "Flat Rate", 50, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("2015-02", "Spring", "News Inc", "CPM", 200, 0, 2, 0, 0, 0, 1, 0, 0, 0, 2, 0),
    ("2015-02", "Spring", "Portal", "CPC", 300, 300, 30, 30, 2, 2, 0, 0, 2, 2, 0, 0),
]

GOLDEN_LIFETIME = [
    ("2015-01", "Spring", "News Inc", "CPM", 1700, 500, 17, 5, 2, 1, 4, 1, 10, 2, 14, 2),
    ("2015-01", "Spring", "Portal", "CPC", 300, 300, 30, 30, 2, 2, 0, 0, 2, 2, 0, 0),
    ("2015-02", "Brand", "Portal", "Flat Rate", 50, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("2015-02", "Spring", "News Inc", "CPM", 1700, 500, 17, 5, 2, 1, 4, 1, 10, 2, 14, 2),
    ("2015-02", "Spring", "Portal", "CPC", 300, 300, 30, 30, 2, 2, 0, 0, 2, 2, 0, 0),
]

GOLDEN_TOTALS = (2050, 800, 47, 35, 4, 3, 4, 1, 12, 4, 14, 2)
GOLDEN_RATIOS = (1.5, 5.0, 2.5, 7.0)


def golden_frames(spark):
    """The golden delivery and markets tables, parsed with comma stripping
    (commas and quotes inside quoted values deleted)."""
    from pyspark.sql import functions as F

    from adreach.functions.text import csv_fields, empty_to_null, unquote_stripping

    def parse(lines, names, numeric=()):
        df = spark.createDataFrame([(line,) for line in lines], "line string")
        fields = csv_fields(F.col("line"))
        cols = []
        for i, name in enumerate(names.split(",")):
            value = empty_to_null(unquote_stripping(F.get(fields, i)))
            cols.append((value.cast("bigint") if name in numeric else value).alias(name))
        return df.select(*cols)

    numeric = set(GOLDEN_FIELDS.split(",")[5:])
    return parse(GOLDEN_LINES, GOLDEN_FIELDS, numeric), parse(MARKET_LINES, MARKET_FIELDS)


def delivery_rows(spark, rows):
    """A delivery_report-shaped table from dicts (missing columns are null)."""
    names = [p.strip().split(" ")[0] for p in DELIVERY_SCHEMA.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], DELIVERY_SCHEMA)


def market_rows(spark, rows):
    names = [p.strip().split(" ")[0] for p in MARKETS_SCHEMA.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MARKETS_SCHEMA)
