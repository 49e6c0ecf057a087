"""Decision layer: intervention scenarios, strategy ROI, cost breakdown, estimate cross-check and benchmarks.

Every figure is computed from the tables, also what a scenario gains and what is
usual; the literals below are planning assumptions and can be replaced. ROI is
always net, (GMV - cost) / cost, with GMV / cost reported beside it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import pct
from churnscope.operators.linear import logit
from churnscope.plans import causal, cohorts, customers, journey
from churnscope.plans.causal import staged_causal_frame

# What may spoil a person's satisfaction, as conditions on the person table.
CAUSES = {"late deliveries": "late_rate > 0", "purchases from several merchants": "n_sellers > order_count"}
# Costs per person at which removing a cause is priced; the true cost is for the planner to find out.
COSTS = (5.0, 10.0, 20.0)
# Repeat-rate lift in percentage points per review point of satisfaction lift (the planning assumption).
ELASTICITY_PP = 4.0
# Satisfaction band (mean review points) in which the interventions move persons; the fitted elasticity
# is the mean marginal effect of the satisfaction curve over this band.
ELASTICITY_BAND = (1.0, 2.5)

# Strategies: name, which persons it addresses, gain in their repeat rate in points, cost per addressed person.
STRATEGIES = (
    ("ship sooner to those served late", "late_rate > 0", 10.0, 20.0),
    ("truthful product pages for the unconvinced", "avg_review < 4", 5.0, 12.0),
    ("both of these", "late_rate > 0 OR avg_review < 4", 12.0, 28.0),
    ("call back the disappointed", "avg_review <= 2", 3.0, 15.0),
)


def affected_persons(spark: SparkSession, data_dir: str, causes: dict[str, str] = CAUSES) -> DataFrame:
    """One row per cause and one for any of them (`all causes`).

    `n_affected` counts persons, `n_active_affected` those not yet churned.
    `gap` is the mean review of the others minus that of the affected persons,
    `sat_boost` what the mean review of all persons gains if the gap closes.
    """
    people, _ = staged_causal_frame(spark, data_dir)
    people = people.join(customers.payment_seller_features(spark, data_dir).select(causal.ID, "n_sellers"), causal.ID, "left")
    rules = causes | {"all causes": " OR ".join(f"({rule})" for rule in causes.values())}
    cases = F.array(*[F.struct(F.lit(name).alias("cause"), F.coalesce(F.expr(rule), F.lit(False)).alias("hit")) for name, rule in rules.items()])
    rows = people.select(F.col("avg_review").cast("double").alias("review"), "Y_churn", F.inline(cases))
    found = rows.groupBy("cause").agg(
        F.count_if("hit").alias("n_affected"),
        F.count_if(F.col("hit") & (F.col("Y_churn") == 0)).alias("n_active_affected"),
        (F.avg(F.when(~F.col("hit"), F.col("review"))) - F.avg(F.when(F.col("hit"), F.col("review")))).alias("gap"),
        F.avg(F.col("hit").cast("double")).alias("_share"),
    )
    return found.withColumn("sat_boost", F.greatest(F.coalesce(F.col("gap") * F.col("_share"), F.lit(0.0)), F.lit(0.0))).drop("_share")


def measured_scenarios(spark: SparkSession, data_dir: str, costs: tuple[float, ...] = COSTS) -> list[tuple[str, float, float]]:
    """Scenarios (name, gain in mean review, cost per active person): each cause removed, at each cost."""
    gains = affected_persons(spark, data_dir).orderBy("cause").collect()  # a row per cause
    return [(f"no {r['cause']}, at {cost:g} a person", r["sat_boost"], cost) for r in gains for cost in costs]


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: persons, repeat and churn rates, GMV, active persons and mean spend of repeat buyers."""
    df, _ = staged_causal_frame(spark, data_dir)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("repeat").cast("double")).alias("repeat_rate"),
        F.avg(F.col("Y_churn").cast("double")).alias("churn_rate"),
        F.sum("total_spent").cast("double").alias("gmv"),
        F.avg(F.when(F.col("repeat") == 1, F.col("total_spent").cast("double"))).alias("avg_repeat_gmv"),
    ).withColumn("n_active", F.col("n") * (F.lit(1.0) - F.col("churn_rate")))


def scenario_frame(spark: SparkSession, data_dir: str, elasticity: float = ELASTICITY_PP, scenarios=None) -> DataFrame:
    sc = spark.createDataFrame(list(scenarios or measured_scenarios(spark, data_dir)), "scenario string, sat_boost double, cost_per_customer double")
    b = baseline(spark, data_dir)
    lift = F.col("sat_boost") * F.lit(elasticity)
    new_buyers = F.col("n_active") * lift / 100.0
    gmv = new_buyers * 12.0 * F.coalesce(F.col("avg_repeat_gmv"), F.lit(0.0))
    cost = F.col("n_active") * F.col("cost_per_customer")
    return F.broadcast(sc).crossJoin(b).select(
        "scenario", "sat_boost", "cost_per_customer",
        lift.alias("repeat_lift_pp"),
        (F.col("repeat_rate") * 100 + lift).alias("repeat_rate_after_pct"),
        F.col("n_active").alias("pool_size"),
        new_buyers.alias("new_repeat_buyers_per_month"),
        gmv.alias("incremental_gmv_12m"),
        cost.alias("cost"),
        F.when(cost > 0, (gmv - cost) / cost).alias("net_roi"),
        F.when(cost > 0, gmv / cost).alias("gmv_to_cost"),
    )


def scenario_roi(spark: SparkSession, data_dir: str, elasticity: float = ELASTICITY_PP, scenarios=None) -> DataFrame:
    """Scenarios: satisfaction lift, repeat lift, 12-month incremental GMV, cost and net ROI.

    By default each cause of poor reviews is removed, with the gain measured on
    the tables. Others are given as (name, gain in mean review, cost per person).
    """
    return scenario_frame(spark, data_dir, elasticity, scenarios)


def satisfaction_marginal_effects(spark: SparkSession, data_dir: str, points: int = 50, band=ELASTICITY_BAND) -> DataFrame:
    """Marginal effect of satisfaction on repeat (percentage points per review point) along the review scale.

    A logit of repeat on the mean review and its square is fitted on the person
    table, and its slope p(1 - p)(b1 + 2 b2 x) is taken at the middle of each of
    `points` - 1 equal intervals from 1 to 5. One row per interval, flagged when
    it lies inside the elasticity band and where the slope is steepest.
    """
    people, _ = staged_causal_frame(spark, data_dir)
    review = F.col("avg_review").cast("double")
    fitted = logit(people.select("repeat", review.alias("review"), (review * review).alias("squared")), "repeat", ["review", "squared"])
    b0, b1, b2 = (float(v) for v in fitted.coef)
    chance = lambda x: 1.0 / (1.0 + np.exp(-(b0 + b1 * x + b2 * x * x)))
    edges = np.linspace(1.0, 5.0, points)
    middle = (edges[:-1] + edges[1:]) / 2
    slope = 100.0 * chance(middle) * (1.0 - chance(middle)) * (b1 + 2.0 * b2 * middle)
    inside = (edges[:-1] >= band[0] - 1e-9) & (edges[1:] <= band[1] + 1e-9)
    columns = (edges[:-1], edges[1:], chance(edges[:-1]), chance(edges[1:]), slope, inside, np.arange(points - 1) == slope.argmax())
    return spark.createDataFrame(
        [(k, *row) for k, row in enumerate(zip(*(c.tolist() for c in columns)))],
        "interval_idx int, sat_from double, sat_to double, prob_from double, prob_to double, marginal_pp double, "
        "in_band boolean, is_peak boolean",
    )


def scenario_roi_range(spark: SparkSession, data_dir: str, band=ELASTICITY_BAND, ceiling: float = ELASTICITY_PP) -> DataFrame:
    """Scenario ROI as a range: the fitted elasticity (mean marginal effect over `band`) against the planning ceiling.

    `ceiling_reconciled` recomputes the upper GMV from the pool and spend and
    checks it against the scenario table, so the ceiling itself is unchanged.
    """
    marg = satisfaction_marginal_effects(spark, data_dir, band=band)
    low = marg.filter("in_band").agg(F.avg("marginal_pp").alias("e")).first()["e"]
    low = float(low) if low is not None else 0.0
    hi = scenario_frame(spark, data_dir, ceiling).alias("h")
    lo = scenario_frame(spark, data_dir, low).alias("l")
    b = baseline(spark, data_dir)
    recomputed = F.col("n_active") * (F.col("h.sat_boost") * F.lit(ceiling) / 100.0) * 12.0 * F.coalesce(F.col("avg_repeat_gmv"), F.lit(0.0))
    return hi.join(lo, "scenario").crossJoin(F.broadcast(b)).select(
        "scenario",
        F.col("h.sat_boost").alias("sat_boost"),
        F.col("h.cost_per_customer").alias("cost_per_customer"),
        F.lit(low).alias("elasticity_low_pp"),
        F.lit(float(ceiling)).alias("elasticity_high_pp"),
        F.col("l.incremental_gmv_12m").alias("gmv_low"),
        F.col("h.incremental_gmv_12m").alias("gmv_high"),
        F.col("h.cost").alias("cost"),
        F.col("l.net_roi").alias("roi_low"),
        F.col("h.net_roi").alias("roi_high"),
        (F.abs(recomputed - F.col("h.incremental_gmv_12m")) < 1.0).alias("ceiling_reconciled"),
    )


def strategy_roi(spark: SparkSession, data_dir: str, strategies=STRATEGIES) -> DataFrame:
    """Per strategy: target pool from the person table, cost, incremental GMV, net ROI, GMV/cost and new repeat buyers."""
    df, _ = staged_causal_frame(spark, data_dir)
    aggs = [F.avg(F.when(F.col("repeat") == 1, F.col("total_spent").cast("double"))).alias("_repeat_spend")]
    aggs += [F.count_if(F.expr(rule)).alias(f"_pool{i}") for i, (_, rule, _, _) in enumerate(strategies)]
    one = df.agg(*aggs)
    rows = []
    for i, (name, rule, lift, cpc) in enumerate(strategies):
        pool = F.col(f"_pool{i}").cast("bigint")
        gmv = pool * F.lit(lift / 100.0) * F.coalesce(F.col("_repeat_spend"), F.lit(0.0))
        cost = pool * F.lit(cpc)
        rows.append(
            F.struct(
                F.lit(name).alias("strategy"), F.lit(rule).alias("target_rule"), pool.alias("target_customers"),
                F.lit(lift).alias("lift_pp"), F.lit(cpc).alias("cost_per_customer"), gmv.alias("incremental_gmv"),
                cost.alias("cost"), F.when(cost > 0, (gmv - cost) / cost).alias("net_roi"),
                F.when(cost > 0, gmv / cost).alias("gmv_to_cost"),
                (pool * F.lit(lift / 100.0)).alias("expected_new_repeat_buyers"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def intervention_cost_breakdown(spark: SparkSession, data_dir: str, cost_per_customer: float = COSTS[1]) -> DataFrame:
    """What it costs to reach the active persons of each cause, and all of them in one campaign.

    A person with several causes is paid for once in the campaign but once per
    cause otherwise; the last row shows what that saves.
    """
    pools = affected_persons(spark, data_dir).select(F.col("cause").alias("item"), F.col("n_active_affected").alias("pool_size"))
    parts = pools.filter("item != 'all causes'").agg(F.sum("pool_size").alias("_parts"))
    whole = pools.filter("item = 'all causes'").crossJoin(parts)
    rows = pools.unionByName(parts.select(F.lit("sum of single causes").alias("item"), F.col("_parts").alias("pool_size")))
    rows = rows.unionByName(whole.select(F.lit("saved by one campaign").alias("item"), (F.col("_parts") - F.col("pool_size")).alias("pool_size")))
    rows = rows.withColumn("cost_per_customer", F.lit(float(cost_per_customer)))
    return rows.crossJoin(parts).select(
        "item", "cost_per_customer", "pool_size", (F.col("pool_size") * F.col("cost_per_customer")).alias("total_cost"),
        pct("pool_size", "_parts").alias("share_of_parts_pct"),
    )


def method_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """All causal estimates in one table with their question, unit, p-value and a computed agreement verdict."""
    rows = []
    att = {r["outcome"]: r for r in causal.psm_att(spark, data_dir).collect()}
    rows.append(("psm_att", "late delivery -> churn", att["Y_churn"]["att"], "share", None))
    ate = causal.psm_ate(spark, data_dir).first()
    rows.append(("psm_ate", "late delivery -> churn", ate["ate"], "share", None))
    bd = causal.backdoor_linear_ate(spark, data_dir).first()
    rows.append(("backdoor_linear", "late delivery -> churn", bd["ate"], "share", bd["p_value"]))
    dr = causal.doubly_robust_ate(spark, data_dir).first()
    rows.append(("doubly_robust", "late delivery -> churn", dr["ate"], "share", None))
    iv = causal.iv_2sls(spark, data_dir).first()
    rows.append(("iv_2sls", "late delivery -> repeat", iv["coef_T_late"], "share", iv["p_value"]))
    lg = {r["term"]: r for r in causal.logit_odds_ratio(spark, data_dir).collect()}
    rows.append(("logit", "high satisfaction -> repeat", lg["high_satisfaction"]["odds_ratio"], "odds ratio", lg["high_satisfaction"]["p_value"]))
    churn = [r[2] for r in rows if r[1] == "late delivery -> churn" and r[2] is not None]
    agree = bool(churn) and (all(v > 0 for v in churn) or all(v < 0 for v in churn))
    out = [(m, q, e, u, p, None if p is None else bool(p < 0.05)) for m, q, e, u, p in rows]
    out.append(("verdict", "late delivery -> churn: same sign across estimators", float(len(churn)), "estimates", None, agree))
    return spark.createDataFrame(out, "method string, question string, estimate double, unit string, p_value double, significant boolean")


def state_benchmarks(spark: SparkSession, data_dir: str, min_purchases: int = 30) -> DataFrame:
    """Benchmarks taken from the marketplace itself: the middle half of the buyer states.

    One row per funnel step and one for churn: layer, key, benchmark_min and
    benchmark_max, the lower and upper quartile over states with enough
    purchases (or persons).
    """
    steps = journey.funnel_by_state(spark, data_dir)
    large = steps.filter((F.col("node_order") == 1) & (F.col("n_reached") >= min_purchases)).select("customer_state")
    steps = steps.filter("node_order > 1").join(large, "customer_state", "left_semi")
    churn = customers.churn_by_state(spark, data_dir, min_purchases)
    figures = steps.select(F.lit("funnel_step").alias("layer"), F.col("node").alias("key"), F.col("step_pct").alias("value")).unionByName(
        churn.select(F.lit("churn").alias("layer"), F.lit("180 days").alias("key"), F.col("churn_pct").alias("value"))
    )
    quartile = lambda q: F.percentile("value", F.lit(q))  # a row per state
    return figures.groupBy("layer", "key").agg(quartile(0.25).alias("benchmark_min"), quartile(0.75).alias("benchmark_max"))


def benchmark_compare(spark: SparkSession, data_dir: str, benchmarks: DataFrame | None = None) -> DataFrame:
    """Funnel steps, buyer classes, retention and churn of the whole marketplace against benchmark ranges.

    `benchmarks` has layer (funnel_step, retention or churn), key (a node such as
    N4, or a number of days such as `180 days`), benchmark_min and benchmark_max
    in percent; a null side is open. The default compares with the buyer states.
    Buyer classes always have their healthy bands.
    """
    funnel = journey.funnel_overall(spark, data_dir).filter("node_order > 1")
    days = customers.dormancy_sensitivity(spark, data_dir)
    key = F.concat(F.col("window_days").cast("string"), F.lit(" days"))
    actual = funnel.select(F.lit("funnel_step").alias("layer"), F.col("node").alias("key"), F.col("step_pct").alias("actual"))
    actual = actual.unionByName(days.select(F.lit("retention").alias("layer"), key.alias("key"), F.col("retained_pct").alias("actual")))
    actual = actual.unionByName(days.select(F.lit("churn").alias("layer"), key.alias("key"), F.col("churn_pct").alias("actual")))
    given = benchmarks if benchmarks is not None else state_benchmarks(spark, data_dir)
    classes = cohorts.buyer_mix_health(spark, data_dir).select(
        F.lit("buyer_class").alias("layer"), F.col("buyer_class").alias("key"), F.col("avg_pct").alias("actual"),
        F.col("band_min").cast("double").alias("benchmark_min"), F.col("band_max").cast("double").alias("benchmark_max"),
    )
    rows = actual.join(given.select("layer", "key", "benchmark_min", "benchmark_max"), ["layer", "key"]).unionByName(classes)
    below, above = F.col("benchmark_min") - F.col("actual"), F.col("actual") - F.col("benchmark_max")
    outside = F.greatest(F.coalesce(below, F.lit(0.0)), F.coalesce(above, F.lit(0.0)), F.lit(0.0))
    return rows.withColumn("gap_pp", F.when(F.col("actual").isNotNull(), outside)).withColumn("meets", F.col("gap_pp") == 0)
