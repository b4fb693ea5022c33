"""Size-checked broadcast and the left join that salts blank keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from hiremap.operators.joins import bounded_broadcast, left_join_keyed, row_count_at_most


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_left_join_keyed_equals_plain_left_join(spark):
    # Made-up offers: blank, spaced-out and null SIRETs, a hot SIRET, and a SIRET
    # that the register does not know.
    offers = [(f"o{i}", "11111111100011") for i in range(40)]
    offers += [(f"b{i}", None) for i in range(25)] + [(f"e{i}", "") for i in range(25)]
    offers += [("u1", "99999999900099"), ("r1", "22222222200022"), ("r2", "22222222200022")]
    sites = [("11111111100011", "111111111"), ("22222222200022", "222222222"), ("", "333333333"), (None, "444444444")]
    left = spark.createDataFrame(offers, "offre_id string, siret string")
    right = spark.createDataFrame(sites, "siret string, siren string")
    got = sorted(tuple(r) for r in left_join_keyed(left, right, "siret", spread_by=["offre_id"]).collect())
    known = {s: u for s, u in sites if s}
    expected = sorted((o, s, known.get(s) if s else None) for o, s in offers)
    assert got == expected


def test_blank_keys_do_not_share_one_task(spark):
    left = spark.createDataFrame([(f"b{i}", None) for i in range(400)], "offre_id string, siret string")
    right = spark.createDataFrame([("11111111100011", "111111111")], "siret string, siren string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_join_keyed(left, right, "siret", spread_by=["offre_id"])
        sizes = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in _plan(joined)
    assert sum(r["count"] for r in sizes) == 400
    assert max(r["count"] for r in sizes) < 400 // 2


def test_bounded_broadcast_checks_the_row_count(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert row_count_at_most(small, 10) and not row_count_at_most(big, 999)
    probe = spark.range(5000).withColumnRenamed("id", "k")
    hinted = probe.join(bounded_broadcast(small.withColumnRenamed("id", "k"), 10), "k")
    assert "BroadcastHashJoin" in _plan(hinted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        unhinted = probe.join(bounded_broadcast(big.withColumnRenamed("id", "k"), 999), "k")
        assert "BroadcastHashJoin" not in _plan(unhinted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
