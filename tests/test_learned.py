"""The learning jobs: unusual prices against brute force, corrections against held-out weeks."""

import datetime as dt

from pyspark.sql import functions as F

from loadwright.plans import learned, sql
from loadwright.sources.tables import table_scan
from tables import EXPORT_HEADERS, write_tables


def test_price_anomalies_match_brute_force(spark, scratch):
    files = [(1, "exports/dc-001/Week Ending 01-06-2024.csv", dt.datetime(2024, 1, 8), EXPORT_HEADERS)]
    prices = ["$10.00", "$10.20", "$9.90", "$10.10", "$10.00", "$100.00", "$9.95", "$10.05", "$1.00", "$10.30"]
    # Invented lines of one item; two prices are mistyped by a factor of ten.
    lines = [(1, i + 1, str(5000 + i), "1/2/2024", "101", "9001", "77", "700", "Crust", "1", "1", p, "$8.00",
              p, "$8.00", None) for i, p in enumerate(prices)]
    folder = write_tables(spark, f"{scratch}/in", files, lines)
    got = {(r.line_no, float(r.usual_price)) for r in learned.unit_price_anomalies(spark, folder).collect()}
    values = sorted(float(p.strip("$")) for p in prices)
    median = values[(len(values) - 1) // 2]
    mad = sorted(abs(v - median) for v in values)[(len(values) - 1) // 2]
    floor = max(mad, 0.05 * median, 0.01)
    want = {(i + 1, median) for i, p in enumerate(prices) if 0.6745 * abs(float(p.strip("$")) - median) / floor > 5}
    assert got == want and {n for n, _ in got} == {6, 9}


def test_correction_model_beats_the_base_rate_on_later_weeks(spark, data_dir):
    lines = learned.labelled_lines(spark, f"{data_dir}/sf0.01")
    cut = dt.date(2024, 3, 30)
    base, model = learned.fit_correction_model(lines.where(F.col("week") <= F.lit(cut)))
    later = lines.where((F.col("week") > F.lit(cut)) & (F.col("week") <= F.lit(cut + dt.timedelta(weeks=16))))
    scored = learned.score_lines(later, base, model)

    def loss(p):
        return -F.avg(F.col("corrected") * F.log(p) + (1 - F.col("corrected")) * F.log(1 - p))

    row = scored.agg(loss(F.col("likelihood")).alias("model"), loss(F.lit(base)).alias("base")).first()
    assert row.model < row.base
    assert scored.where((F.col("likelihood") <= 0) | (F.col("likelihood") >= 1)).count() == 0


def test_sql_binds_values_by_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = sql.sql_query(spark, folder, "SELECT count(*) AS n FROM invoices WHERE Account = :acct",
                         {"acct": "1001' OR '1'='1"}).first()
    assert rows.n == 0
    direct = table_scan(spark, folder).where(F.col("Shipped") >= 10).groupBy("Account").count()
    bound = sql.sql_query(spark, folder, args={"min_shipped": 10}).select("Account", F.col("rows").alias("count"))
    assert sorted(map(tuple, direct.collect()), key=repr) == sorted(map(tuple, bound.collect()), key=repr)


def test_lines_are_cleaned_once_for_all_passes_over_them(spark, scratch):
    files = [(1, "exports/dc-001/Week Ending 01-06-2024.csv", dt.datetime(2024, 1, 8), EXPORT_HEADERS)]
    lines = [(1, 1, "5000", "1/2/2024", "101", "9001", "77", "700", "Crust", "1", "1", "$1", "$8.00", "$1", "$8.00", None)]
    folder = write_tables(spark, f"{scratch}/in", files, lines)
    for query in (learned.unit_price_anomalies, learned.correction_likelihood):
        assert "invoice_no" not in query(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
