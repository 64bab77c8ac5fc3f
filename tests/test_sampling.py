"""Seeded draws ignore partitioning; approximate reports stay within their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from billwise.catalog import JOBS
from billwise.operators import sampling as ops
from billwise.plans.billing import first_events
from billwise.sources.tables import Tables


def test_draws_do_not_depend_on_partitioning(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    subs = Tables(spark, src).subscriber.select("customer_id")
    a = ops.assign_weighted(subs.repartition(1), "customer_id", ops.LANGUAGE_WEIGHTS, "language").collect()
    b = ops.assign_weighted(subs.repartition(7), "customer_id", ops.LANGUAGE_WEIGHTS, "language").collect()
    assert sorted(a) == sorted(b)
    pay = Tables(spark, src).payment.select("payment_id_pk").distinct()
    p1 = ops.sample_parent_keys(pay.repartition(2), "payment_id_pk", Tables(spark, src).subscriber, "customer_id")
    p2 = ops.sample_parent_keys(pay.repartition(9), "payment_id_pk", Tables(spark, src).subscriber, "customer_id")
    assert sorted(p1.collect()) == sorted(p2.collect())


def test_known_draw_value(spark):
    u = spark.range(1).select(ops.u(42, "channel", F.lit(7)).alias("u")).first().u
    assert u == 883386205 / 2 ** 32


def test_fitted_mixture_recovers_the_sampler(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    drawn = JOBS["sample_mixture"](spark, src)
    fit = {r.component: r for r in ops.fit_mixture(drawn, "amount", 0.005).collect()}
    assert abs(fit["normal"].weight - 2 / 3) < 0.05
    assert abs(fit["normal"].deviation - ops.AMOUNT_DEVIATION) < 0.3


def test_approx_distinct_callers_within_five_percent(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    approx = {r.month: r.callers for r in JOBS["approx_distinct_callers"](spark, src).collect()}
    ev = Tables(spark, src).costed_event.where("date_costed_event is not null and calling_msisdn is not null")
    exact = {r.month: r.n for r in ev.groupBy(F.trunc("date_costed_event", "month").alias("month"))
             .agg(F.count_distinct("calling_msisdn").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_duration_quantiles_bracket_their_rank(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    t = Tables(spark, src)
    out = JOBS["usage_duration_quantiles"](spark, src).collect()
    calls = (first_events(t).where("event_type = 'call' and duration is not null")
             .join(t.product_instance, F.col("product_instance_id_fk") == F.col("product_instance_id_pk"))
             .groupBy("product_id_fk").agg(F.collect_list("duration").alias("d")).collect())
    durations = {r.product_id_fk: r.d for r in calls}
    for r in out:
        values = durations[r.product_id]
        assert r.calls == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            assert below - 0.01 * len(values) <= q * len(values) <= at_most + 0.01 * len(values)


def test_synthetic_usage_is_rated_and_sized(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    out = JOBS["synthetic_usage_volume"](spark, src)
    n_subs = Tables(spark, src).product_instance.count()
    assert out.count() == int(n_subs * 20)
    assert out.where("product_instance_id_fk is null").count() == 0
    assert out.where("event_type = 'call' and (duration < 1 or duration > 299)").count() == 0


