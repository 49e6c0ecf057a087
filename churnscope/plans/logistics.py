"""Late deliveries: which stage caused them, and which purchases under way are likely to follow.

Distance comes from one cleaned map point per zip prefix. The risk model learns
from purchases whose outcome is known and sees only what is known when a
purchase is placed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import calendar_days, flag
from churnscope.operators.ranks import exact_quantiles
from churnscope.plans.base import REFERENCE_DATE
from churnscope.sources.storage import staged
from churnscope.sources.tables import MarketTables, load_tables

EARTH_RADIUS_KM = 6371.0
#: Latitudes and longitudes of the country, limits included.
COUNTRY_BOX = (-34.0, 6.0, -74.0, -34.0)
#: Purchases from this day on are not learned from.
CHECK_FROM = "2018-07-01"
CLOSED = ["delivered", "canceled", "unavailable"]
RISK_FEATURES = ["promised_days", "_km", "_same_state", "_n_lines", "_price", "_freight", "_weight", "_weekday"]
RISK_PARAMS = dict(maxIter=40, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, minInstancesPerNode=50, seed=42)


def elapsed(start: str, end: str, unit_seconds: int) -> Column:
    """Elapsed time between two timestamps in units of `unit_seconds`, with fractions; null if either is null."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(unit_seconds * 1e6)


# ------------------------------------------------------------------ map points


def zip_points(geo: DataFrame, box: tuple[float, float, float, float] = COUNTRY_BOX) -> DataFrame:
    """Median latitude and longitude of the distinct points of every zip prefix, those outside the box left out."""
    south, north, west, east = box
    zip_, lat, lng = "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    points = geo.select(zip_, lat, lng).filter(F.col(lat).between(south, north) & F.col(lng).between(west, east)).distinct()
    axes = F.explode(F.create_map(F.lit("lat"), F.col(lat), F.lit("lng"), F.col(lng))).alias("axis", "degrees")
    medians = exact_quantiles(points.select(zip_, axes), "degrees", [0.5], ["_m"], by=[zip_, "axis"])
    wide = medians.groupBy(zip_).agg(*[F.max(F.when(F.col("axis") == a, F.col("_m"))).alias(a) for a in ("lat", "lng")])
    return wide.join(points.groupBy(zip_).agg(F.count(F.lit(1)).alias("n_points")), zip_)


def zip_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned map point per zip prefix, for distances between buyers and merchants."""
    return zip_points(load_tables(spark, data_dir).zip_geo)


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between two points in degrees (haversine); null if a coordinate is null."""
    north, east = [F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat1, lat2), (lng1, lng2))]
    h = north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east
    return F.when(h.isNotNull(), F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * 2 * EARTH_RADIUS_KM)


# ------------------------------------------------------------------ causes


def late_delivery_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every late delivery, the time each stage took and whether merchant, carrier or both caused the lateness.

    The merchant's deadline is the earliest shipping limit among the lines. If
    the parcel was handed over by then, the carrier is the cause; if the
    handover overran by at least as much as the delivery, the merchant is; in
    between both are.
    """
    t = load_tables(spark, data_dir)
    bought, approved, carrier, delivered, estimated = (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    late = t.purchases.filter((F.col("order_status") == "delivered") & (F.col(delivered) > F.col(estimated)))
    deadline = t.lines.groupBy("order_id").agg(F.min("shipping_limit_date").alias("_deadline"))
    overrun = elapsed("_deadline", carrier, 86400)
    timed = late.join(deadline, "order_id", "left").select(
        "order_id",
        elapsed(estimated, delivered, 86400).alias("late_days"),
        elapsed(bought, approved, 3600).alias("approval_hours"),
        elapsed(approved, carrier, 3600).alias("handling_hours"),
        elapsed(carrier, delivered, 3600).alias("transit_hours"),
        F.when(overrun > 0, overrun).when(overrun <= 0, 0.0).alias("overrun_days"),
    )
    over = F.col("overrun_days")
    cause = F.when(over.isNull(), "unknown").when(over == 0, "carrier").when(over >= F.col("late_days"), "merchant").otherwise("both")
    return timed.withColumn("cause", cause)


# ------------------------------------------------------------------ risk


def placed_purchases(t: MarketTables) -> DataFrame:
    """Per purchase what is known when it is placed, beside its status and outcome."""
    points = zip_points(t.zip_geo).select("geolocation_zip_code_prefix", "lat", "lng")

    def located(people: DataFrame, zip_: str, side: str) -> DataFrame:
        at = points.select(F.col("geolocation_zip_code_prefix").alias(zip_), F.col("lat").alias(f"_{side}_lat"), F.col("lng").alias(f"_{side}_lng"))
        return people.join(at, zip_, "left").drop(zip_)

    buyers = located(t.shoppers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_zip_code_prefix", "buyer")
    sellers = located(t.merchants.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_zip_code_prefix", "seller")
    lines = t.lines.groupBy("order_id").agg(
        F.min(F.struct("order_item_id", "product_id", "seller_id")).alias("_first"),
        F.count(F.lit(1)).alias("_n_lines"),
        F.sum("price").cast("double").alias("_price"),
        F.sum("freight_value").cast("double").alias("_freight"),
    )
    first = lines.select("*", "_first.product_id", "_first.seller_id").drop("_first")
    known = (
        t.purchases.join(first, "order_id", "left")
        .join(buyers, "customer_id", "left")
        .join(sellers, "seller_id", "left")
        .join(t.products.select("product_id", F.col("product_weight_g").cast("double").alias("_weight")), "product_id", "left")
    )
    km = distance_km(*[F.col(f"_{side}_{axis}") for side in ("buyer", "seller") for axis in ("lat", "lng")])
    done = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    return known.select(
        "order_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("_bought"),
        F.to_date("order_estimated_delivery_date").alias("_estimated"),
        F.when(done, flag(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))).alias("late"),
        calendar_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised_days"),
        km.alias("distance_km"),
        # Trees split on a value of its own for "not known".
        F.coalesce(km, F.lit(-1.0)).alias("_km"),
        flag(F.col("customer_state") == F.col("seller_state")).alias("_same_state"),
        *[F.coalesce(F.col(c), F.lit(-1)).alias(c) for c in ("_n_lines", "_price", "_freight", "_weight")],
        F.dayofweek("order_purchase_timestamp").alias("_weekday"),
        F.coalesce("customer_state", F.lit("?")).alias("_state"),
    )


def late_delivery_risk(spark: SparkSession, data_dir: str, check_from: str = CHECK_FROM, as_of: str = REFERENCE_DATE) -> DataFrame:
    """Probability of arriving late for every purchase under way, and for recent deliveries as a check.

    Boosted trees learn from deliveries of purchases placed before `check_from`.
    Part 'check' holds later purchases already delivered, with their outcome;
    part 'open' those neither delivered nor given up, `overdue` if their
    estimated date lies before `as_of`. With nothing to learn from, every
    probability is 0.5.
    """
    placed = staged(spark, "placed_purchases", data_dir, lambda: placed_purchases(load_tables(spark, data_dir)))
    recent = F.col("_bought") >= F.to_date(F.lit(check_from))
    part = F.when(F.col("late").isNotNull() & recent, "check").when(~F.col("order_status").isin(CLOSED), "open")
    scored = placed.withColumn("part", part).filter(F.col("part").isNotNull())
    train = placed.filter(F.col("late").isNotNull() & ~recent)
    if train.isEmpty():
        scored = scored.withColumn("late_prob", F.lit(0.5))
    else:
        model = Pipeline(stages=[
            StringIndexer(inputCol="_state", outputCol="_state_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["_state_idx"], outputCols=["_state_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*RISK_FEATURES, "_state_vec"], outputCol="_features"),
            GBTClassifier(featuresCol="_features", labelCol="late", **RISK_PARAMS),
        ]).fit(train)
        scored = model.transform(scored).withColumn("late_prob", vector_to_array("probability")[1])
    is_open = F.col("part") == "open"
    return scored.select(
        "order_id",
        "part",
        "promised_days",
        "distance_km",
        (is_open & (F.col("_estimated") < F.to_date(F.lit(as_of)))).alias("overdue"),
        F.when(~is_open, F.col("late")).alias("late"),
        "late_prob",
    )


ZIP_GEO_POINTS_SQL = """
SELECT geolocation_zip_code_prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng, count(*) AS n_points
FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM zip_geo
      WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34)
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1
"""

LATE_DELIVERY_ATTRIBUTION_SQL = """
WITH l AS (
  SELECT p.order_id, order_purchase_timestamp AS b, order_approved_at AS a, order_delivered_carrier_date AS c,
         order_delivered_customer_date AS d, order_estimated_delivery_date AS e,
         (SELECT min(shipping_limit_date) FROM purchase_lines x WHERE x.order_id = p.order_id) AS lim
  FROM purchases p WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
), h AS (
  SELECT order_id, epoch(d - e) / 86400 AS late_days, epoch(a - b) / 3600 AS approval_hours,
         epoch(c - a) / 3600 AS handling_hours, epoch(d - c) / 3600 AS transit_hours,
         CASE WHEN c <= lim THEN 0.0 ELSE epoch(c - lim) / 86400 END AS overrun_days
  FROM l
)
SELECT *, CASE WHEN overrun_days IS NULL THEN 'unknown' WHEN overrun_days = 0 THEN 'carrier'
               WHEN overrun_days >= late_days THEN 'merchant' ELSE 'both' END AS cause
FROM h
"""
