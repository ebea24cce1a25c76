"""Estimated customer counts against exact ones, likely names against comparing all names, and net sales by hand."""

from __future__ import annotations

from tests.conftest import duck_for
from tests.helpers import continents_df, lines_df, ts
from tillroll.functions import UNICODE_WHITESPACE
from tillroll.operators import cancellations, names, reach
from tillroll.plans import cleaning, planning

EXACT_REACH = """
WITH valid AS (
    SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)),
periods AS (
    SELECT Country, CustomerID, unnest([strftime(InvoiceDate, '%Y-%m'), year(InvoiceDate) || '-Q' || quarter(InvoiceDate),
                                        CAST(year(InvoiceDate) AS VARCHAR), 'all']) AS Period FROM valid)
SELECT Country, Period, count(DISTINCT CustomerID) FROM periods WHERE Country IS NOT NULL GROUP BY ALL
UNION ALL SELECT NULL, Period, count(DISTINCT CustomerID) FROM periods GROUP BY ALL
"""


def test_estimates_are_near_the_exact_counts(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        exact = {(country, period): n for country, period, n in duck_for(folder).execute(EXACT_REACH).fetchall()}
        found = {(r.Country, r.Period): r.Customers for r in planning.customer_reach(spark, folder).collect()}
        assert found.keys() == exact.keys()
        off = [abs(found[k] - n) / n for k, n in exact.items() if abs(found[k] - n) > 1]
        assert all(x <= 0.1 for x in off) and sum(x > 0.05 for x in off) <= 0.05 * len(exact)


def test_no_summaries_without_lines(spark, tmp_path):
    reach.store_customer_summaries(lines_df(spark, []), str(tmp_path / "none"))
    assert reach.customer_reach(spark, str(tmp_path / "none")).collect() == []


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def likely(name, known):
    near = [(d, k) for k in known if abs(len(k) - len(name)) <= 2 and (d := distance(name, k)) <= min(2, len(name) / 3)]
    return min(near, default=(None, None))[::-1]


def plain(value):
    return value.strip(UNICODE_WHITESPACE).upper()


def test_likely_names_are_those_of_comparing_all(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        con = duck_for(folder)
        known = {column: {plain(v) for (v,) in con.execute(f"SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL").fetchall()}
                 for column, table in (("Country", "country_continents"), ("Description", "invoice_lines"))}
        expected = {}
        for column in known:
            for value, n in con.execute(f"SELECT {column}, count(*) FROM (SELECT DISTINCT * FROM counter_lines) GROUP BY 1").fetchall():
                if value is not None and plain(value) not in known[column]:
                    key = column, plain(value)
                    expected[key] = expected.get(key, 0) + n
        got = {(r.ColumnName, r.Name): (r.Lines, r.LikelyName, r.Distance) for r in cleaning.misspelt_names(spark, folder).collect()}
        assert got == {(column, name): (n, *likely(name, known[column])) for (column, name), n in expected.items()}


def test_short_names_and_ties(spark):
    typed = ["PERO", "PRU", "IRAM", "UK", "U", "", " chile\t", "CHHILEE", "XCHIL", "ABC"]
    known = ["Peru", "Iran", "Iraq", "UG", "Chile", "Mali", "AB", "Ö", "ABCDE"]
    lines = lines_df(spark, [(str(i), "A", None, 1, ts("2011-01-01 10:00"), 1.0, 1, name) for i, name in enumerate(typed)])
    found = names.misspelt_names(lines, continents_df(spark, [(k, "X") for k in known]), lines_df(spark, [])).collect()
    upper = [k.upper() for k in known]
    assert {r.Name: (r.LikelyName, r.Distance) for r in found} == {plain(n): likely(plain(n), upper) for n in typed if plain(n) not in upper}


def test_net_sales_by_hand(spark):
    # Made up: the cancelled line of March reverses a sale of January at another price; the one of April reverses none.
    rows = [("1", "A", "X", 5, ts("2011-01-10 10:00"), 2.0, 7, "Peru"), ("2", "A", "X", 1, ts("2011-03-01 10:00"), None, 8, "Peru"),
            ("C3", "A", "X", -3, ts("2011-03-05 10:00"), 1.5, 7, "Peru"), ("C4", "A", "X", -9, ts("2011-04-05 10:00"), 1.0, 7, "Peru")]
    got = sorted(tuple(r) for r in cancellations.net_sales_by_month(lines_df(spark, rows + rows[:1])).collect())
    assert got == [("2011-01", 10.0, 4.5, 5.5), ("2011-03", 0.0, 0.0, 0.0)]


def test_net_sales_add_up_on_the_tables(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        matched = cleaning.match_cancellations(spark, folder)
        assert matched.columns[-3:] == ["SaleInvoiceNo", "SaleDate", "SalePrice"] and "UnitPrice" not in matched.columns
        months = cleaning.net_sales_by_month(spark, folder).toPandas()
        revenue = duck_for(folder).execute("""
            SELECT strftime(InvoiceDate, '%Y-%m'), coalesce(sum(Quantity * UnitPrice), 0) FROM (SELECT DISTINCT * FROM invoice_lines)
            WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false) GROUP BY 1""").fetchall()
        assert {m: round(v, 2) for m, v in revenue} == {r.YearMonth: round(r.Revenue, 2) for r in months.itertuples()}
        assert (months.Reversed >= 0).all() and ((months.Revenue - months.Reversed - months.NetRevenue).abs() < 1e-6).all()
