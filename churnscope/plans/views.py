"""SQL access: the marketplace tables and the main derived relations as temporary views.

After `register_views(spark, data_dir)` an analyst can query, for example,
`SELECT customer_state, avg(churn_label) FROM customer_features GROUP BY 1`
with `spark.sql`. Views are lazy: registering reads nothing, and each query
is planned over the parquet scans, so Catalyst still prunes columns and pushes
filters through the derived relations.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from churnscope.plans import base, journey
from churnscope.sources.tables import TABLE_NAMES, load_tables


def register_views(spark: SparkSession, data_dir: str, derived: bool = True) -> list[str]:
    """Register the nine tables (and, with `derived`, the person, purchase and funnel relations); returns the view names."""
    t = load_tables(spark, data_dir)
    views = {name: t.table(name) for name in TABLE_NAMES}
    if derived:
        views.update(
            customer_features=base.customer_features(t),
            person_purchases=base.person_purchases(t),
            purchase_reviews_one=base.order_reviews(t),
            purchase_spend=base.order_spend(t),
            funnel_flags=journey.funnel_flags_frame(t),
            primary_category=journey.primary_category_frame(t),
        )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
