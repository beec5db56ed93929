"""Audits of the exports and the stored table, for reviewing what a load keeps and drops.

Each job is a declarative plan over the export tables and the stored table:
filters, aggregations, windows and equi-joins. Where a job needs a whole
group (a key's variants, a file's lines) it aggregates within the group, with
partial aggregation before the shuffle, rather than collecting rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contract import RAW_COLUMNS, STORED_COLUMNS
from loadwright.functions.cleaning import strip_leading_zeros as strip_zeros
from loadwright.functions.keys import best_first, folded, record_key
from loadwright.operators.dedup import keep_best, number_in_order, number_within
from loadwright.operators.sizing import join_checked, restrict_to_keys
from loadwright.plans.report import LINE_ID, all_weeks_report, clean_lines, lines_of_files, record_key_report, valid_lines
from loadwright.sources.exports import SPAN_END, SPAN_START, catalog, file_facts
from loadwright.sources.tables import read_table, table_scan

SOURCE_ID = ("id",) + LINE_ID


def tagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row of a rebuild, tagged by source: stored id, or file_id and line_no."""
    stored = table_scan(spark, folder)
    report = all_weeks_report(spark, folder)
    return (stored.unionByName(report, allowMissingColumns=True)
            .select(*SOURCE_ID, *STORED_COLUMNS))


def winners(tagged: DataFrame) -> DataFrame:
    """The kept row of each folded key, with its source; ties fall to the smallest source id."""
    return keep_best(tagged.withColumn("key", folded("Record")), F.col("key"), best_first(*SOURCE_ID))


def superseded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that lose to another row of the same folded key, with their rank (2 or more)."""
    tagged = tagged_rows(spark, folder)
    # Keys need three cells of a line; with those of lines that are not loaded, they are counted without cleaning the others.
    every = table_scan(spark, folder).select("Record").union(record_key_report(spark, folder).select("Record"))
    ranked = number_within(tagged, folded("Record"), best_first(*SOURCE_ID), name="rank", keys=every.select(folded("Record")))
    return ranked.where(F.col("rank") >= 2).select(*SOURCE_ID, "rank", *STORED_COLUMNS)


def credits_never_netted(spark: SparkSession, folder: str) -> DataFrame:
    """Credit lines (negative Shipped) dropped because another row of the key ships more.

    A row is superseded exactly when it is not its key's winner, so no full
    ranking is needed: credits are anti-joined with the winners by source.
    """
    tagged = tagged_rows(spark, folder).withColumn("key", folded("Record"))
    best = winners(tagged)
    credits = tagged.where(F.col("Shipped") < 0)
    lost = credits.join(best.select(*SOURCE_ID), [credits[c].eqNullSafe(best[c]) for c in SOURCE_ID], "left_anti")
    kept = best.select("key", F.col("Shipped").alias("kept_shipped"))
    return (lost.join(kept, lost["key"].eqNullSafe(kept["key"]))
            .select(*[lost[c] for c in SOURCE_ID], lost["Record"], lost["Shipped"], "kept_shipped"))


def rank_within_record(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row numbered within its folded key, best first (skew-safe)."""
    stored = table_scan(spark, folder)
    ranked = number_within(stored, folded("Record"), best_first("id"), name="RowNum")
    return ranked.select("id", "Record", "Shipped", "RowNum")


def sort_by_shipped(spark: SparkSession, folder: str) -> DataFrame:
    """All stored rows by Shipped descending (NULL last), then id; pos is the 1-based position.

    One global sort gives the order, at any size; the position follows from it.
    """
    order = [F.col("Shipped").desc_nulls_last(), F.col("id").asc_nulls_last()]
    return number_in_order(table_scan(spark, folder), order, "pos").select("pos", "id", *STORED_COLUMNS)


def history_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Folded keys stored more than once: their ids, whether the rows are identical, and shipped values."""
    stored = table_scan(spark, folder).withColumn("key", folded("Record"))
    row = F.struct(*STORED_COLUMNS)
    return (stored.groupBy("key")
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("id")).alias("ids"),
                 (F.min(row) == F.max(row)).alias("identical"),
                 F.array_sort(F.collect_set("Shipped")).alias("shipped_values"))
            .where(F.col("rows") >= 2))


def missing_key_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and loaded rows whose key was built from a missing account, invoice or item."""
    tagged = tagged_rows(spark, folder)
    def gone(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "nan")
    parts = F.filter(F.array(*[F.when(gone(c), F.lit(c)) for c in ("Account", "Invoice", "Item")]),
                     lambda x: x.isNotNull())
    has_nan_part = F.array_contains(F.split(F.col("Record"), r"\.", -1), "nan")
    return (tagged.where(F.coalesce(has_nan_part, F.lit(False)) | gone("Account") | gone("Invoice") | gone("Item"))
            .select(*SOURCE_ID, "Record", parts.alias("parts")))


def folded_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Folded keys written two or more ways; the variants and the rows they cover."""
    tagged = tagged_rows(spark, folder).withColumn("key", folded("Record"))
    return (tagged.groupBy("key")
            .agg(F.array_sort(F.collect_set("Record")).alias("variants"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("variants") >= 2))


def product_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Brand items described with different texts; folded_variants ignores case and spacing."""
    tagged = tagged_rows(spark, folder).where(F.col("Product").isNotNull() & F.col("Description").isNotNull())
    squeezed = F.lower(F.trim(F.regexp_replace("Description", r"\s+", " ")))
    return (tagged.groupBy("Product")
            .agg(F.array_sort(F.collect_set("Description")).alias("variants"),
                 F.count_distinct(squeezed).alias("folded_variants"))
            .where(F.size("variants") >= 2))


def dot_cut_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Different item codes on one invoice that share a key once cut at the first '.'."""
    files = file_facts(read_table(spark, folder, "export_files")).where(F.col("usable"))
    lines = valid_lines(clean_lines(lines_of_files(spark, folder, files)))
    raw_item = F.regexp_replace("dc_item_no", r"\.0\z", "")
    return (lines.groupBy("Record")
            .agg(F.array_sort(F.collect_set(raw_item)).alias("raw_items"), F.count(F.lit(1)).alias("lines"))
            .where(F.size("raw_items") >= 2))


def normal_form(record: Column) -> Column:
    """A key with identifier drift removed: a '1234.0' account read as '1234', zeros stripped."""
    parts = F.split(record, r"\.", -1)
    dotted_account = (F.size(parts) == 4) & (parts[1] == "0")
    kept = F.when(dotted_account, F.array(parts[0], parts[2], parts[3])).otherwise(parts)
    return F.array_join(F.transform(kept, lambda p: strip_zeros(p)), ".")


def history_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a stored and an export key that differ as written but share a normal form."""
    stored = table_scan(spark, folder).select(F.col("Record").alias("stored")).where(
        F.col("stored").isNotNull()).distinct().withColumn("form", normal_form(F.col("stored")))
    exported = all_weeks_report(spark, folder).select(F.col("Record").alias("exported")).distinct() \
        .withColumn("form", normal_form(F.col("exported")))
    return (stored.join(exported, "form").where(F.col("stored") != F.col("exported"))
            .select("stored", "exported", "form"))


def strip_leading_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned export keys rewritten the old loader's way: all-digit identifiers without leading zeros."""
    report = all_weeks_report(spark, folder)
    stripped = report.withColumns({c: strip_zeros(c) for c in ("Invoice", "Customer", "Item", "Product")})
    return stripped.select(*LINE_ID, record_key("Account", "Invoice", "Item").alias("Record"),
                           "Invoice", "Customer", "Item", "Product")


def within_file_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated cell for cell inside one export file."""
    # Nearly all lines differ, so grouping them where they are read would hold whole input splits in memory and save nothing.
    lines = read_table(spark, folder, "export_lines").repartition("file_id", "invoice_no", "dc_item_no")
    return (lines.groupBy("file_id", *RAW_COLUMNS)
            .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.col("file_id").cast("bigint"), F.col("first_line").cast("int"), "copies", *RAW_COLUMNS))


def resent_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Line-by-line differences between the first copy of a resent file and each later copy."""
    cat = catalog(read_table(spark, folder, "export_files"))
    first = cat.where(F.col("copy") == 1).select("file_path", F.col("file_id").alias("first_file"))
    later = cat.where(F.col("copy") > 1).select("file_path", F.col("file_id").alias("later_file"))
    pairs = first.join(later, "file_path")
    lines = read_table(spark, folder, "export_lines")
    involved = pairs.select(F.col("first_file").alias("file_id")).union(
        pairs.select(F.col("later_file").alias("file_id")))
    lines = restrict_to_keys(lines, involved, "file_id")
    a = join_checked(lines, pairs.withColumnRenamed("first_file", "file_id"), "file_id") \
        .select("file_path", "later_file", "line_no", *[F.col(c).alias("a_" + c) for c in RAW_COLUMNS])
    b = join_checked(lines, pairs.withColumnRenamed("later_file", "file_id"), "file_id") \
        .select(F.col("file_id").alias("later_file"), "line_no", *[F.col(c).alias("b_" + c) for c in RAW_COLUMNS],
                F.lit(True).alias("b_present"))
    a = a.withColumn("a_present", F.lit(True))
    both = a.join(b, ["later_file", "line_no"], "full")
    diff = sum((~F.col("a_" + c).eqNullSafe(F.col("b_" + c))).cast("int") for c in RAW_COLUMNS)
    one_side = F.col("a_present").isNull() | F.col("b_present").isNull()
    count = F.when(one_side, F.lit(len(RAW_COLUMNS))).otherwise(diff)
    path_of = pairs.select("file_path", "first_file", "later_file")
    return (both.withColumn("column_count", count.cast("int")).where(F.col("column_count") > 0)
            .drop("file_path").join(path_of, "later_file")
            .select("file_path", F.col("first_file").cast("bigint"), F.col("later_file").cast("bigint"),
                    F.col("line_no").cast("int"), "column_count"))


def late_arriving_files(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Files that arrived more than `days` days after their week ended, or were sent again."""
    cat = catalog(read_table(spark, folder, "export_files")).where(F.col("week").isNotNull())
    day = F.lit(86_400_000_000)
    late_micros = F.unix_micros("received_at") - F.unix_date("week") * day  # midnight UTC in any session time zone
    days_late = F.floor(late_micros / day).cast("int")
    late = late_micros > F.lit(days) * day
    resent = F.col("copy") > 1
    return (cat.where(late | resent)
            .select(F.col("file_id").cast("bigint"), "file_path", "week", "received_at",
                    days_late.alias("days_late"), resent.alias("resent")))


def late_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded lines whose invoice date lies outside the week of their file."""
    report = all_weeks_report(spark, folder, with_week=True)
    first_day = F.date_sub("week", 6)
    early = F.col("ShipDate") < first_day
    after = F.col("ShipDate") > F.col("week")
    days_off = F.when(early, F.datediff("ShipDate", first_day)).otherwise(F.datediff("ShipDate", "week"))
    return (report.where(early | after)
            .select(*LINE_ID, "Record", "ShipDate", "week", days_off.cast("int").alias("days_off")))


def missing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """For each distribution centre folder, the weeks of the span without a usable export file."""
    cat = file_facts(read_table(spark, folder, "export_files"))
    span = F.sequence(F.lit(SPAN_START), F.lit(SPAN_END), F.expr("INTERVAL 7 DAYS"))
    grid = cat.select("dc").where(F.col("dc").isNotNull()).distinct().select("dc", F.explode(span).alias("week"))
    per_week = (cat.where(F.col("week").isNotNull()).groupBy("dc", "week")
                .agg(F.max(F.col("accepted").cast("int")).alias("any_accepted")))
    joined = grid.join(per_week, ["dc", "week"], "left")
    reason = F.when(F.col("any_accepted").isNull(), "no_file").when(F.col("any_accepted") == 0, "bad_header")
    return joined.select("dc", "week", reason.alias("reason")).where(F.col("reason").isNotNull())


def _corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of two or more files. The row kept of a key has its largest Shipped, so one pass over all rows tells everything."""
    arrived = read_table(spark, folder, "export_files").select("file_id", "received_at")
    rows = tagged_rows(spark, folder).select("file_id", "line_no", "Shipped", folded("Record").alias("key"))
    arrival = F.when(F.col("file_id").isNotNull(), F.struct("received_at", "file_id", "line_no"))  # stored rows have none
    return (rows.join(arrived, "file_id", "left").groupBy("key")
            .agg(F.count_distinct("file_id").alias("files"),
                 F.min_by("Shipped", arrival).alias("first_shipped"),
                 F.max_by("Shipped", arrival).alias("last_shipped"),
                 F.max("Shipped").alias("kept_shipped"))
            .where(F.col("files") >= 2))


def key_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Keys reported by two or more files: first and last reported Shipped, and the one kept."""
    return _corrections(spark, folder)


def downward_corrections_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose latest export lowered Shipped while the largest-shipped rule kept the older value."""
    c = _corrections(spark, folder)
    return (c.where(F.col("last_shipped").isNotNull() & (F.col("last_shipped") < F.col("kept_shipped")))
            .withColumn("difference", (F.col("kept_shipped") - F.col("last_shipped")).cast("int")))


def ext_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded lines whose extended amounts disagree with unit amount times Shipped by more than a cent."""
    report = all_weeks_report(spark, folder)
    return amount_gaps(report).select(*LINE_ID, "Record", "price_gap", "cost_gap")


def amount_gaps(report: DataFrame) -> DataFrame:
    """Lines whose extended price or cost is off, each gap from its own columns and NULL without them."""
    price_gap = (F.col("ExtPrice") - F.col("UnitPrice") * F.col("Shipped")).cast("decimal(28,2)")
    cost_gap = (F.col("ExtCost") - F.col("UnitCost") * F.col("Shipped")).cast("decimal(28,2)")
    return (report.withColumns({"price_gap": price_gap, "cost_gap": cost_gap})
            .where((F.abs("price_gap") > 0.01) | (F.abs("cost_gap") > 0.01)))

