"""Queries for demand labelling and exploratory analysis of waste risk."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import exploration, labels
from larder.operators.joins import join_dimension, enrich
from larder.plans.labeling import publish_labeled_demand
from larder.plans.reports import publish_overview, sample_prices
from larder.queries import shared_sql as sql
from larder.runtime.scratch import scratch_path
from larder.sources.tables import read_star, read_table

_WASTE_AGGREGATES = "count(*) AS n_rows, median(num_orders) AS median_orders, avg(waste_label) AS high_waste_share"


def build_labeled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the base table for analysis: demand with its dimension attributes and label."""
    return publish_labeled_demand(
        read_star(spark, data_dir), scratch_path(spark, "labeled")
    )


BUILD_LABELED_DEMAND_SQL = f"WITH {sql.LABELED} SELECT * FROM labeled"


def median_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-waste threshold (exact median orders) and the row counts below, at and above it."""
    demand = read_table(spark, data_dir, "demand")
    return labels.threshold_summary(demand, labels.median_threshold(demand))


MEDIAN_THRESHOLD_SQL = """
SELECT any_value(middle) AS threshold, count(num_orders) AS n_values,
       count(*) FILTER (num_orders < middle) AS n_below, count(*) FILTER (num_orders = middle) AS n_equal,
       count(*) FILTER (num_orders > middle) AS n_above
FROM (SELECT num_orders, (SELECT median(num_orders) FROM demand) AS middle FROM demand)
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage of the high-waste and low-waste classes."""
    return labels.class_distribution(
        labels.label_at_median(read_table(spark, data_dir, "demand"))
    )


CLASS_DISTRIBUTION_SQL = f"""
WITH {sql.LABELED}
SELECT waste_label, class_name, count(id) AS n_rows,
       coalesce(100 * count(id) / nullif((SELECT count(*) FROM demand), 0), 0) AS pct
FROM (VALUES (0, 'Low Waste'), (1, 'High Waste')) classes (waste_label, class_name)
LEFT JOIN labeled USING (waste_label) GROUP BY waste_label, class_name
"""


def orders_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of orders with 60 equal-width bins, flagging the bin that contains the median."""
    return exploration.histogram(read_table(spark, data_dir, "demand"), "num_orders")


ORDERS_HISTOGRAM_SQL = """
WITH doubled AS (
    SELECT 2 * min(num_orders)::BIGINT - (min(num_orders) = max(num_orders))::INT AS lo,
           2 * max(num_orders)::BIGINT + (min(num_orders) = max(num_orders))::INT AS hi,
           (2 * median(num_orders))::BIGINT AS middle
    FROM demand HAVING count(num_orders) > 0),
counts AS (
    SELECT least(59, (2 * num_orders::BIGINT - (SELECT lo FROM doubled)) * 60
                     // (SELECT hi - lo FROM doubled)) AS bin, count(*) AS n_rows
    FROM demand WHERE num_orders IS NOT NULL GROUP BY bin)
SELECT bin::INT AS bin, (lo + bin * (hi - lo) / 60) / 2 AS lower_edge,
       (lo + (bin + 1) * (hi - lo) / 60) / 2 AS upper_edge, coalesce(n_rows, 0) AS n_rows,
       bin = least(59, (middle - lo) * 60 // (hi - lo)) AS holds_median
FROM (SELECT *, unnest(range(60)) AS bin FROM doubled) LEFT JOIN counts USING (bin)
"""


def median_by_center_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median orders for each type of fulfilment centre."""
    demand, centers = (
        read_table(spark, data_dir, name) for name in ("demand", "center_info")
    )
    return exploration.group_median(
        join_dimension(demand, centers, "center_id"), "center_type"
    )


MEDIAN_BY_CENTER_TYPE_SQL = """
SELECT center_type, count(*) AS n_rows, median(num_orders) AS median_orders
FROM demand JOIN center_info USING (center_id) WHERE center_type IS NOT NULL GROUP BY center_type
"""


def cuisine_waste_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisines by ascending median orders and count their high-waste offerings."""
    demand, meals = (
        read_table(spark, data_dir, name) for name in ("demand", "meal_info")
    )
    return exploration.median_by_cuisine(
        join_dimension(labels.label_at_median(demand), meals, "meal_id")
    )


CUISINE_WASTE_SUMMARY_SQL = f"""
WITH {sql.LABELED}
SELECT cuisine, count(*) AS n_rows, median(num_orders) AS median_orders,
       sum(waste_label)::BIGINT AS high_waste_rows,
       row_number() OVER (ORDER BY median(num_orders) NULLS LAST, cuisine)::INT AS place
FROM labeled WHERE cuisine IS NOT NULL GROUP BY cuisine
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten meal categories with the highest median orders."""
    demand, meals = (
        read_table(spark, data_dir, name) for name in ("demand", "meal_info")
    )
    return exploration.top_categories(join_dimension(demand, meals, "meal_id"))


TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS n_rows, median(num_orders) AS median_orders,
       row_number() OVER (ORDER BY median(num_orders) DESC NULLS LAST, category)::INT AS place
FROM demand JOIN meal_info USING (meal_id) WHERE category IS NOT NULL GROUP BY category QUALIFY place <= 10
"""


def explore_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the demand overview report with a price sample, and return the metrics for each panel."""
    panels, _ = publish_overview(
        enrich(*read_star(spark, data_dir)), scratch_path(spark, "overview")
    )
    return panels


EXPLORE_DEMAND_SQL = f"""
SELECT 'threshold' AS panel, 'median' AS item, median(num_orders)::DOUBLE AS amount FROM demand
UNION ALL SELECT 'class', class_name, n_rows FROM ({CLASS_DISTRIBUTION_SQL})
UNION ALL SELECT 'histogram', bin::VARCHAR, n_rows FROM ({ORDERS_HISTOGRAM_SQL})
UNION ALL SELECT * FROM (
    SELECT 'cuisine', cuisine, median_orders FROM ({CUISINE_WASTE_SUMMARY_SQL})
    UNION ALL SELECT 'center_type', center_type, median_orders FROM ({MEDIAN_BY_CENTER_TYPE_SQL})
    UNION ALL SELECT 'category', category, median_orders FROM ({TOP_CATEGORIES_SQL}))
WHERE median_orders IS NOT NULL
"""


def price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 5,000 offerings, to compare checkout and base price by label."""
    demand = read_table(spark, data_dir, "demand")
    return sample_prices(demand, labels.median_threshold(demand))


def price_grid_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate waste risk by base and checkout price in GBP 25 bins, using all rows instead of the price sample."""
    return exploration.price_grid(
        labels.label_at_median(read_table(spark, data_dir, "demand"))
    )


PRICE_GRID_WASTE_SQL = f"""
WITH {sql.LABELED}
SELECT floor(base_price / 25) * 25 AS base_price_from, floor(checkout_price / 25) * 25 AS checkout_price_from,
       count(*) AS n_rows, avg(waste_label) AS high_waste_share
FROM labeled WHERE isfinite(base_price) AND isfinite(checkout_price) GROUP BY ALL
"""


def riskiest_meals_per_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre's top five meals by high-waste share, to prioritise stock reductions."""
    demand, meals = (
        read_table(spark, data_dir, name) for name in ("demand", "meal_info")
    )
    riskiest_meals = join_dimension(
        exploration.riskiest_meals(labels.label_at_median(demand)), meals, "meal_id"
    )
    return riskiest_meals.select(
        "center_id",
        "place",
        "meal_id",
        "category",
        "cuisine",
        "n_rows",
        "high_waste_share",
    )


RISKIEST_MEALS_PER_CENTER_SQL = f"""
WITH {sql.LABELED}
SELECT center_id,
       row_number() OVER (PARTITION BY center_id ORDER BY high_waste_share DESC, n_rows DESC, meal_id)::INT
           AS place,
       meal_id, category, cuisine, n_rows, high_waste_share
FROM (SELECT center_id, meal_id, category, cuisine, count(*) AS n_rows,
             sum(waste_label) / count(*) AS high_waste_share
      FROM labeled WHERE center_id IS NOT NULL AND meal_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
"""


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand and waste risk with and without email and homepage promotion, per meal category."""
    demand, meals = (
        read_table(spark, data_dir, name) for name in ("demand", "meal_info")
    )
    return exploration.promotion_effect(
        join_dimension(labels.label_at_median(demand), meals, "meal_id")
    )


PROMOTION_EFFECT_SQL = f"""
WITH {sql.LABELED},
mixes AS (
    SELECT category, emailer_for_promotion, homepage_featured, {_WASTE_AGGREGATES} FROM labeled
    WHERE category IS NOT NULL AND emailer_for_promotion IN (0, 1) AND homepage_featured IN (0, 1)
    GROUP BY ALL),
unpromoted AS (
    SELECT category, high_waste_share AS unpromoted_share FROM mixes
    WHERE emailer_for_promotion = 0 AND homepage_featured = 0)
SELECT * FROM mixes LEFT JOIN unpromoted USING (category)
"""


def discount_band_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and waste risk by discount band."""
    return exploration.discount_bands(
        labels.label_at_median(read_table(spark, data_dir, "demand"))
    )


DISCOUNT_BAND_WASTE_SQL = f"""
WITH {sql.TRAINING}
SELECT CASE WHEN discount_ratio IS NULL THEN -1 ELSE least(9, floor(10 * discount_ratio))::INT END AS band,
       {_WASTE_AGGREGATES}
FROM featured GROUP BY band
"""


def weekly_waste_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders and the share of high-waste offerings per region and week."""
    demand, centers = (
        read_table(spark, data_dir, name) for name in ("demand", "center_info")
    )
    return exploration.weekly_waste(
        join_dimension(labels.label_at_median(demand), centers, "center_id"),
        "region_code",
    )


WEEKLY_WASTE_BY_REGION_SQL = f"""
WITH {sql.LABELED},
weeks AS (
    SELECT region_code, week, count(*) AS n_rows, sum(num_orders)::BIGINT AS total_orders,
           avg(waste_label) AS high_waste_share
    FROM labeled WHERE week IS NOT NULL GROUP BY ALL)
SELECT weeks.*, previous.high_waste_share AS previous_share
FROM weeks LEFT JOIN weeks previous
    ON previous.region_code IS NOT DISTINCT FROM weeks.region_code AND previous.week = weeks.week::BIGINT - 1
"""
