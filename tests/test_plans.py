"""Physical plans: pruning reaches the scan, top-n reads avoid a full sort, cleaning stays in the JVM."""

from pyspark.sql import functions as F

from chatlens.functions.text import clean_text
from chatlens.operators import history, lifecycle, profile
from chatlens.sources.sinks import read_bucketed, write_bucketed
from chatlens.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_room_partition_prunes_bucket_folders(spark, sf001, scratch):
    path = f"{scratch}/bucketed"
    write_bucketed(read_table(spark, sf001, "bucketed_messages"), path, overwrite="static")
    text = plan(history.room_partition(read_bucketed(spark, path), "room_999", "2026-07"))
    assert "PartitionFilters: [isnotnull(bucket_id" in text and "2026-07" in text
    assert "PushedFilters: [IsNotNull(room_id), EqualTo(room_id,room_999)]" in text


def test_newest_first_reads_use_bounded_top_n(spark, sf001):
    df = read_table(spark, sf001, "bucketed_messages")
    for q in (history.latest_messages(df), history.page_messages(df), profile.top_rooms(df)):
        text = plan(q)
        assert "TakeOrderedAndProject" in text
        assert "Sort [" not in text.split("TakeOrderedAndProject")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(profile.room_counts(read_table(spark, sf001, "chat_messages")))
    assert "ReadSchema: struct<room_id:string>" in text


def test_default_cleaning_runs_without_python(spark, sf001):
    df = read_table(spark, sf001, "bucketed_messages").select(clean_text(F.col("content"), ["the"]).alias("c"))
    text = plan(df)
    assert "Python" not in text and "ArrowEval" not in text


def test_hot_and_cold_rows_split_timed_rows(spark, sf01):
    df = read_table(spark, sf01, "bucketed_messages")
    from chatlens.functions.timefn import archive_cutoff, ts_literal

    cutoff = archive_cutoff("2027-01-01T00:00:00+00:00", 6)
    cold = lifecycle.cold_rows(df, cutoff).count()
    hot = df.filter(F.col("timestamp") >= ts_literal(cutoff)).count()
    assert cold + hot == df.filter(F.col("timestamp").isNotNull()).count()


def test_hours_sum_to_timed_rows(spark, odd):
    df = read_table(spark, odd, "bucketed_messages")
    hist = profile.hourly_histogram(df).collect()
    assert len(hist) == 24
    assert sum(r.cnt for r in hist) == df.filter(F.col("timestamp").isNotNull()).count()


def test_empty_inputs(spark):
    from chatlens.sources.schemas import BUCKETED_MESSAGES, CHAT_MESSAGES

    empty = spark.createDataFrame([], BUCKETED_MESSAGES)
    raw = spark.createDataFrame([], CHAT_MESSAGES)
    assert profile.row_count(raw).first().rows == 0
    assert [r.cnt for r in profile.hourly_histogram(empty).collect()] == [0] * 24
    assert profile.top_rooms(raw).count() == 0
    assert profile.device_share(empty).count() == 0
    ratio = profile.edited_ratio(raw).first()
    assert ratio.total == 0 and ratio.edited_share is None
    assert profile.bucketing_effect(empty).filter(F.col("max_share").isNotNull()).count() == 0


def test_lifetime_filter_reaches_the_scan(spark, scratch):
    from chatlens.operators.lifecycle import expire_ttl

    path = f"{scratch}/lifetimes"
    spark.sql("select timestamp'2026-12-01 00:00:00' written_at union all select null").write.parquet(path)
    plan = expire_ttl(spark.read.parquet(path), "2026-12-02T00:00:00+00:00")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(written_at," in plan.split("PushedFilters:")[1]


def test_reports_scan_each_input_once(spark, sf001):
    """Rows that the scans of the target give out while a report is made and read, by a counter in the plan."""
    from chatlens.plans.report import profile_report

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    df = read_table(spark, sf001, "bucketed_messages")
    source = read_table(spark, sf001, "chat_messages")
    rows = df.mapInArrow(counted, df.schema)
    for report in (lambda: profile_report(rows, source), lambda: profile.dataset_summary(rows)):
        before = read.value
        report().collect()
        assert read.value - before == df.count()


def test_preview_gives_unchanged_rows(spark, sf001):
    df = read_table(spark, sf001, "bucketed_messages")
    rows = history.preview(df, 5).collect()
    assert len(rows) == 5 and set(rows) <= set(df.collect())
