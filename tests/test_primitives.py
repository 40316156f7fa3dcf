"""Single-step jobs agree with the composed jobs built from them."""

from feedsmith.operators.feeds import FEEDS
from feedsmith.plans import batch, messaging, primitives


def test_readers_partition_the_records(spark, small_dir):
    parts = [primitives.read_json_records, primitives.read_csv_records, primitives.read_text_lines]
    total = sum(p(spark, small_dir).count() for p in parts)
    assert total == primitives.read_mixed_files(spark, small_dir).count()


def test_screens_and_classes_cover_the_topic(spark, small_dir):
    n = primitives.read_messages(spark, small_dir).count()
    refused = messaging.dead_letter_messages(spark, small_dir).count()
    assert primitives.classify_records(spark, small_dir).count() + refused == n
    assert primitives.screen_malformed(spark, small_dir).count() + \
        primitives.screen_reserved_keys(spark, small_dir).count() <= refused


def test_rules_on_their_own(spark, small_dir):
    for r in primitives.rule_compare_columns(spark, small_dir).collect():
        assert r.clicks_above_impressions
    versions = primitives.version_from_date(spark, small_dir).collect()
    assert all(r.version == f"1.{r.run_date.month}.{r.run_date.day}" for r in versions)
    split = {r.feed: r["count"] for r in primitives.split_rejects(spark, small_dir).groupBy("feed").count().collect()}
    counts = batch.feed_quality_counts(spark, small_dir).collect()
    assert split == {r.feed: r.raw_rows - r.cleaned for r in counts if r.raw_rows > r.cleaned}


def test_inferred_scan_covers_every_dataset(spark, small_dir):
    scanned = {r._dataset: r["count"] for r in primitives.scan_raw_inferred(spark, small_dir).groupBy("_dataset").count().collect()}
    classes = primitives.classify_records(spark, small_dir).groupBy("dataset").count().collect()
    assert scanned == {r.dataset: r["count"] for r in classes}


def test_published_topic_can_be_routed(spark, small_dir, tmp_dir):
    topic = primitives.publish_messages(spark, small_dir, warehouse=tmp_dir)
    offsets = sorted(r.offset for r in topic.select("offset").collect())
    assert offsets == list(range(primitives.read_mixed_files(spark, small_dir).count()))
    raw = spark.read.parquet(messaging.route_to_raw_zone(spark, topic, tmp_dir))
    refused = spark.read.parquet(f"{tmp_dir}/dead_letters").count()
    assert raw.count() + refused == len(offsets)
    again = primitives.publish_messages(spark, small_dir, warehouse=tmp_dir)
    assert sorted(r.offset for r in again.select("offset").collect()) == list(range(2 * len(offsets)))


def test_governance_of_topic_and_files(spark, small_dir, tmp_dir):
    for name, job in (("messages", messaging.messages_to_governance), ("files", messaging.files_to_governance)):
        kpis = {r.KPI_name: r.KPI_value for r in job(spark, small_dir, warehouse=f"{tmp_dir}/{name}").collect()}
        routed = {r.dataset: r["count"] for r in
                  spark.read.parquet(f"{tmp_dir}/{name}/raw").groupBy("dataset").count().collect()}
        assert set(kpis) == {s.kpi_name for s in FEEDS.values()}
        for spec in FEEDS.values():
            total = routed.get(spec.dataset, 0)
            cleaned = spark.read.parquet(f"{tmp_dir}/{name}/{spec.cleaned_table}").count()
            assert abs(kpis[spec.kpi_name] - (cleaned / total if total else 0)) < 1e-9, (name, spec.name)
