"""Streaming jobs equal their batch counterparts, and a restart adds nothing."""

from pyspark.sql import Window

from feedsmith.plans import batch, messaging
from feedsmith.streaming import jobs
from helpers import rows_of


def test_stream_curation_equals_batch_and_restart_is_idempotent(spark, small_dir, tmp_dir):
    first = rows_of(jobs.stream_curate_transactions(spark, small_dir, warehouse=tmp_dir))
    assert first == rows_of(batch.curate_transactions(spark, small_dir, warehouse=tmp_dir + "/b"))
    again = rows_of(jobs.stream_curate_transactions(spark, small_dir, warehouse=tmp_dir))
    assert first == again


def test_stream_dedup_equals_cleaned_posts(spark, small_dir, tmp_dir):
    got = rows_of(jobs.stream_dedup_social_posts(spark, small_dir, warehouse=tmp_dir))
    want = rows_of(batch.curate_social_posts(spark, small_dir, warehouse=tmp_dir + "/b")
                   .select("_seq", "post_id", "user_id", "timestamp"))
    assert got == want
    assert rows_of(jobs.stream_dedup_social_posts(spark, small_dir, warehouse=tmp_dir)) == got


def test_stream_routing_and_counts(spark, small_dir, tmp_dir):
    got = rows_of(jobs.stream_route_messages(spark, small_dir, warehouse=tmp_dir))
    assert got == rows_of(messaging.route_messages(spark, small_dir, warehouse=tmp_dir + "/b"))
    assert rows_of(jobs.stream_route_messages(spark, small_dir, warehouse=tmp_dir)) == got
    counts = rows_of(jobs.stream_feed_message_counts(spark, small_dir, warehouse=tmp_dir + "/c"))
    by_day = messaging.message_volume_by_feed_day(spark, small_dir).groupBy("dataset").sum("messages")
    assert counts == rows_of(by_day)


def test_stream_kpi_equals_full_refresh(spark, small_dir, tmp_dir):
    kpi = {r.KPI_name: r.KPI_value for r in jobs.stream_kpi_running(spark, small_dir, warehouse=tmp_dir).collect()}
    gov = {r.KPI_name: r.KPI_value for r in batch.curate_all_feeds(spark, small_dir, warehouse=tmp_dir + "/b").collect()}
    assert kpi == gov


def test_stream_new_files_takes_first_versions_once(spark, small_dir, tmp_dir):
    from pyspark.sql import functions as F

    got = rows_of(jobs.stream_new_files(spark, small_dir, warehouse=tmp_dir))
    records = messaging.ingest_landing_files(spark, small_dir, warehouse=tmp_dir + "/b")
    firsts = records.groupBy("path").agg(F.min("modificationTime").alias("modificationTime"))
    assert got == rows_of(records.join(firsts, ["path", "modificationTime"], "left_semi")
                          .select("path", "modificationTime", "record_index", "value"))
    assert rows_of(jobs.stream_new_files(spark, small_dir, warehouse=tmp_dir)) == got


def test_restart_picks_up_new_files_and_repeats_nothing(spark, small_dir, tmp_dir):
    from pyspark.sql import functions as F

    # the raw table arrives as files in _seq order, in two installments of two files
    raw = spark.read.parquet(f"{small_dir}/social_data_raw.parquet")
    cuts = raw.agg(F.percentile_approx("_seq", [0.25, 0.5, 0.75])).first()[0]
    bounds = [-1, *cuts, 1 << 62]
    landing = f"{tmp_dir}/landing"
    target = f"{landing}/social_data_raw.parquet"

    def arrive(i):
        part = raw.filter((F.col("_seq") > bounds[i]) & (F.col("_seq") <= bounds[i + 1]))
        part.coalesce(1).sortWithinPartitions("_seq").write.mode("append").parquet(target)

    arrive(0)
    arrive(1)
    first_rows = rows_of(jobs.stream_dedup_social_posts(spark, landing, warehouse=f"{tmp_dir}/wh"))
    arrive(2)
    arrive(3)
    final = rows_of(jobs.stream_dedup_social_posts(spark, landing, warehouse=f"{tmp_dir}/wh"))
    want = rows_of(batch.curate_social_posts(spark, small_dir, warehouse=f"{tmp_dir}/b")
                   .select("_seq", "post_id", "user_id", "timestamp"))
    assert set(first_rows) <= set(final)
    assert final == want


def _arriving_backwards(spark, source, target, order, parts=3):
    """A table split into files that land from the last rows to the first, one yield per arrival."""
    from pyspark.sql import functions as F

    rows = spark.read.parquet(source)
    numbered = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order).desc()))).persist()
    for i in range(1, parts + 1):
        numbered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(target)
        yield i


def test_late_first_rows_replace_the_kept_ones(spark, small_dir, tmp_dir):
    landing = f"{tmp_dir}/landing"
    for _ in _arriving_backwards(spark, f"{small_dir}/social_data_raw.parquet", f"{landing}/social_data_raw.parquet", "_seq"):
        got = rows_of(jobs.stream_dedup_social_posts(spark, landing, warehouse=f"{tmp_dir}/posts"))
    posts = batch.curate_social_posts(spark, small_dir, warehouse=f"{tmp_dir}/b")
    assert got == rows_of(posts.select("_seq", "post_id", "user_id", "timestamp"))
    rejected = spark.read.parquet(f"{tmp_dir}/posts/quarantine")
    report = batch.validate_social_posts(spark, small_dir).filter("not valid").select("_seq", "reject_reasons")
    assert rows_of(rejected.select("_seq", "reject_reasons")) == rows_of(report)

    for _ in _arriving_backwards(spark, f"{small_dir}/ad_campaign_raw.parquet", f"{landing}/ad_campaign_raw.parquet", "_seq"):
        got = rows_of(jobs.stream_campaign_clicks_hourly(spark, landing, warehouse=f"{tmp_dir}/ads"))
    assert got == rows_of(jobs.stream_campaign_clicks_hourly(spark, small_dir, warehouse=f"{tmp_dir}/ads-once"))

    for _ in _arriving_backwards(spark, f"{small_dir}/landing_files.parquet", f"{landing}/landing_files.parquet",
                                 "modificationTime"):
        got = rows_of(jobs.stream_new_files(spark, landing, warehouse=f"{tmp_dir}/files"))
    assert got == rows_of(jobs.stream_new_files(spark, small_dir, warehouse=f"{tmp_dir}/files-once"))


def test_files_dropped_into_a_folder_are_each_read_once(spark, tmp_dir):
    import os

    landing = f"{tmp_dir}/landing"
    os.makedirs(f"{landing}/social")

    def drop(name, content):
        with open(f"{landing}/{name}", "w") as f:
            f.write(content)

    def published():
        records = jobs.stream_landing_folder(spark, landing, f"{tmp_dir}/wh").collect()
        return sorted((os.path.basename(r.path), r.record_index, r.value) for r in records)

    # made-up records
    drop("social/a.json", '[{"post_id":"1"},{"post_id":"2"}]')
    drop("notes.md", "ignored")
    first = [("a.json", 0, '{"post_id":"1"}'), ("a.json", 1, '{"post_id":"2"}')]
    assert published() == first
    drop("b.txt", "a line\n")
    drop("c.csv", "x\n1\n")
    both = first + [("b.txt", 0, '{"log":"a line"}'), ("c.csv", 0, '{"x": "1"}')]
    assert published() == both
    assert published() == both
    assert spark.read.parquet(f"{tmp_dir}/wh/topic").count() == 4
