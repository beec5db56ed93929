"""Whole-table properties of the loads on the small tables."""

from pyspark.sql import functions as F

from loadwright.plans import audits, loads
from loadwright.sources.tables import stored_rows
from tables import golden_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rows_in_equal_rows_kept_plus_superseded(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows_in = audits.tagged_rows(spark, folder).count()
    kept = loads.full_rebuild_from_exports(spark, folder).count()
    superseded = audits.superseded_rows(spark, folder).count()
    assert rows_in == kept + superseded


def test_append_equals_overwrite_when_stored_identifiers_are_clean(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    stored = stored_rows(spark, folder)
    dotted = stored.where(F.col("Invoice").contains(".") | F.col("Customer").contains(".")
                          | F.col("Item").contains(".") | F.col("Product").contains("."))
    assert dotted.count() == 0
    assert rows(loads.append_load(spark, folder)) == rows(loads.overwrite_load(spark, folder))


def test_rebuild_does_not_depend_on_shuffle_partitions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows(loads.full_rebuild_from_exports(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_corrections_clean_each_line_once(spark, scratch):
    plan = audits.key_corrections(spark, golden_tables(spark, f"{scratch}/in"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("CollectMetrics cleaned_lines") == 1


def test_superseded_rows_count_keys_without_cleaning_lines(spark, scratch, monkeypatch):
    counted, number_within = [], audits.number_within

    def watched(*args, keys=None, **options):
        counted.append(keys._jdf.queryExecution().optimizedPlan().toString())
        return number_within(*args, keys=keys, **options)

    monkeypatch.setattr(audits, "number_within", watched)
    folder = golden_tables(spark, f"{scratch}/in")
    superseded = audits.superseded_rows(spark, folder).count()
    assert "dc_item_no" in counted[0] and "cleaned_lines" not in counted[0]
    assert superseded == audits.tagged_rows(spark, folder).count() - loads.full_rebuild_from_exports(spark, folder).count()
