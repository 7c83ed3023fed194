"""Plan checks: pruning and pushdown reach the scan; no Python or Cartesian product in reconciliation."""

from __future__ import annotations

from feedrecon.plans import reconcile as rec_jobs
from feedrecon.plans import reports as rep_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_plan_is_jvm_only_without_cartesian_product(spark, tables_dirs):
    text = plan_text(rec_jobs.grace_filter(spark, tables_dirs["sf0.001"]))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_owner_flattening_reads_only_owner_fields(spark, tables_dirs):
    text = plan_text(rec_jobs.owner_normalize(spark, tables_dirs["sf0.001"]))
    assert "eieropplysninger" in text
    assert "bygning" not in text and "formuesopplysninger" not in text
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,SLETTET))" in text


def test_register_filter_reaches_the_scan(spark, tables_dirs):
    text = plan_text(rec_jobs.register_owner_snapshot(spark, tables_dirs["sf0.001"]))
    assert "GreaterThanOrEqual(eierforholdkodeid" in text
    assert "class" not in text.split("ReadSchema")[1].split("\n")[0]


def test_work_queue_is_a_top_k(spark, tables_dirs):
    text = plan_text(rep_jobs.work_queue(spark, tables_dirs["sf0.001"]))
    assert "TakeOrderedAndProject" in text


def test_quantiles_are_within_one_percent_of_rank(spark, tables_dirs):
    import math

    from feedrecon.sources import tables as tb

    attempts = tb.fetch_attempts(spark, tables_dirs["sf0.01"]).toPandas()
    got = rep_jobs.fetch_latency_quantiles(spark, tables_dirs["sf0.01"]).collect()
    for row in got:
        status = attempts["http_status"]
        if row.outcome == "io_error":
            mask = status.isna()
        elif row.outcome == "ok":
            mask = status.between(200, 299)
        else:
            mask = status.notna() & ~status.between(200, 299)
        values = sorted(attempts[(attempts["api"] == row.api) & mask]["elapsed_ms"])
        assert row.calls == len(values)
        assert row.max_ms == values[-1]
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            exact = max(1, math.ceil(q * len(values)))
            slack = max(1, math.ceil(0.01 * len(values)))
            near = values[max(0, exact - 1 - slack) : exact + slack]
            assert v in near


def test_null_join_keys_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from feedrecon.functions.keys import join_spread

    left = spark.range(4000).select(
        F.col("id").alias("entity_id"), F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("k")
    )
    right = spark.range(0, 4000, 20).select(F.col("id").cast("string").alias("rk"), F.lit(1).alias("v"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_spread(left, right, F.col("k"), F.col("rk"), F.col("entity_id"), "left")
        assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert joined.count() == 4000 and joined.where(F.col("v").isNotNull()).count() == 200
        assert max(sizes) < 4000 * 0.5
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
