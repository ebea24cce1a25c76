"""A small made-up shop: few enough lines to work out every report by hand."""

from __future__ import annotations

from tests.helpers import ts
from tillroll import schemas

# Made up for the tests.  The amount of each line stands behind it.
LINES = [
    ("900001", "40101", "TIN KETTLE", 4, ts("2011-02-03 10:15"), 2.50, 501, "Norway"),  # 10
    ("900001", "40102", "WOOL RUG", 1, ts("2011-02-03 10:15"), 30.00, 501, "Norway"),  # 30
    ("900001", "40102", "WOOL RUG", 1, ts("2011-02-03 10:15"), 30.00, 501, "Norway"),  # a copy
    ("900002", "40101", "TIN KETTLE", 2, ts("2011-02-20 14:05"), 2.50, 502, "Chile"),  # 5
    ("900003", "40103", None, 10, ts("2011-03-01 10:40"), 1.00, 502, "Chile"),  # 10
    ("C900004", "40101", "TIN KETTLE", -1, ts("2011-03-02 09:00"), 2.50, 501, "Norway"),  # cancelled
    ("900005", "40102", "WOOL RUG", -2, ts("2011-03-05 14:30"), 30.00, 503, "Norway"),  # -60, a return
    ("900006", "40104", "PAPER STAR", 3, ts("2011-03-06 10:00"), None, 503, None),  # no price, no country
    ("900007", "40104", "PAPER STAR", 5, ts("2011-03-07 16:00"), 2.00, None, "Norway"),  # 10, anonymous
    (" 900008", "40103", "GLASS JAR", 6, ts("2011-05-01 14:10"), 0.50, 504, "United Kingdom"),  # 3
    ("900009", "40103", " glass jar", 6, ts("2011-05-02 14:20"), 0.50, 504, "United Kingdom"),  # 3
    ("C900010", "40103", "GLASS JAR", -6, ts("2011-05-03 11:00"), 0.50, 502, "Chile"),  # cancelled
]
LINKS = [
    ("900001", "F1"), ("900001", "F2"), ("900002 ", "F1"), ("900003", "F2"), ("900008", "F3"), ("900009", "F3"),
    ("900009", "F3"), ("900099", "F9"), ("C900004", "F1"), ("900005", None),
]
CONTINENTS = [("Norway", "Europe"), ("Chile", "South America"), ("United Kingdom", "Europe"), ("Kenya", "Africa")]
POINTS = [("Europe", 54.0, 15.0), ("Africa", 2.0, 21.0)]
# Record 3 repeats record 1; record 5 arrives 30 hours late.
FEED = [
    (1, ts("2011-06-01 08:01"), "70001", "40101", " tin kettle", "3.0", 1306915200000, "2.5", "501.0", "Norway"),
    (2, ts("2011-06-01 08:02"), "70002", "40102", "WOOL RUG", "x", 1306915200000, "30", "502.5", "Chile"),
    (3, ts("2011-06-01 08:03"), "70001", "40101", " tin kettle", "3.0", 1306915200000, "2.5", "501.0", "Norway"),
    (4, ts("2011-06-01 08:04"), "C70003", "40101", "TIN KETTLE", "1e1", 1306915200000, "1", "", "Chile"),
    (5, ts("2011-06-02 14:00"), "70004", "40103", None, "2", 1306915200000, "1e40", "503", "Kenya"),
]


def write_shop(spark, folder: str) -> None:
    tables = {
        "invoice_lines": (LINES, schemas.INVOICE_LINES), "supplier_links": (LINKS, schemas.SUPPLIER_LINKS),
        "country_continents": (CONTINENTS, schemas.COUNTRY_CONTINENTS), "continent_points": (POINTS, schemas.CONTINENT_POINTS),
        "line_feed": (FEED, schemas.LINE_FEED),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
