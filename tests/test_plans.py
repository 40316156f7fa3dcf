"""Physical-plan properties: pushed filters, pruned scans, no Python in hot paths,
bounded shuffles."""

import re

from feedsmith.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_pushes_filter_and_does_not_shuffle(spark, small_dir):
    plan = _plan(batch.search_transactions_by_payment(spark, small_dir))
    assert "EqualTo(payment_method,Credit Card)" in plan
    assert "Exchange" not in plan


def test_validation_is_jvm_only(spark, small_dir):
    for job in ("validate_transactions", "validate_access_logs", "validate_social_posts", "validate_ad_campaigns"):
        plan = _plan(getattr(batch, job)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job


def test_feeds_without_dedup_do_not_shuffle(spark, small_dir):
    for job in ("validate_transactions", "validate_access_logs"):
        assert "Exchange" not in _plan(getattr(batch, job)(spark, small_dir)), job


def test_dedup_does_not_shuffle_the_feed(spark, small_dir):
    for job in ("validate_social_posts", "validate_ad_campaigns"):
        exchanges = re.findall(r"Exchange (\w+)", _plan(getattr(batch, job)(spark, small_dir)))
        assert "hashpartitioning" not in exchanges, job


def test_reports_prune_columns(spark, small_dir):
    df = batch.transaction_totals_by_method_status(spark, small_dir)
    scans = [n for n in _leaves(df._jdf.queryExecution().sparkPlan())]
    fields = set(scans[0].schema().fieldNames())
    assert "_id" not in fields and {"payment_method", "transaction_status", "quantity"} <= fields


def test_products_are_counted_where_their_lists_are(spark, small_dir):
    plan = _plan(batch.products_bought_together(spark, small_dir))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("companion_id" in k for k in keys)
    assert "Join" not in plan


def _leaves(node):
    children = node.children()
    if children.size() == 0:
        yield node
    for i in range(children.size()):
        yield from _leaves(children.apply(i))
