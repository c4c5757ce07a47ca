"""DuckDB SQL over the input tables for the expected state of the live tables after all data is processed."""

from basketflow.plans.feedback_sql import ATTRIBUTION_OF_EVENTS, CUSTOMER_VARIANTS
from basketflow.plans.preparation_sql import (
    CUSTOMER_DEMOGRAPHICS,
    CUSTOMER_PROFILES,
    SERVING_PROMPTS,
)

STREAMING_PURCHASE_HISTORY = """
SELECT line_id, customer_id, invoice_id, product_id, ts, size, quantity, unit_price, line_total,
       category, sub_category, description_en, color, sizes
FROM transaction_lines LEFT JOIN products USING (product_id) WHERE customer_id IS NOT NULL
"""

STREAMING_PROFILES = CUSTOMER_PROFILES

PROFILE_UPSERT = f"""
WITH changes AS (
    SELECT customer_id,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
               AS change_type
    FROM (SELECT *, loaded_on >= max(loaded_on) OVER () - 6 AS is_new FROM transaction_lines) GROUP BY customer_id)
SELECT * FROM ({CUSTOMER_PROFILES}) JOIN changes USING (customer_id)
"""

STREAMING_PROMPTS = f"""
SELECT customer_id, line_count, prompt FROM ({SERVING_PROMPTS})
JOIN (SELECT customer_id, count(*) AS line_count FROM transaction_lines GROUP BY customer_id) USING (customer_id)
"""

STREAMING_POPULAR_PRODUCTS = f"""
SELECT country, age_group,
       row_number() OVER (PARTITION BY country, age_group ORDER BY count(*) DESC, product_id)::INT AS rank,
       product_id, count(*) AS line_count
FROM transaction_lines JOIN products USING (product_id) JOIN ({CUSTOMER_DEMOGRAPHICS}) USING (customer_id)
WHERE country IS NOT NULL AND age_group IS NOT NULL GROUP BY country, age_group, product_id QUALIFY rank <= 5
"""

STREAMING_ATTRIBUTION = f"""
WITH counted_events AS (FROM feedback_events WHERE received_at <= ts + INTERVAL 72 HOURS)
FROM ({ATTRIBUTION_OF_EVENTS})
"""

STREAMING_AB_METRICS = f"""
SELECT *, clicked / impressions AS click_through_rate, converted / impressions AS conversion_rate,
       revenue::DOUBLE / impressions AS revenue_per_recommendation
FROM (SELECT variant_name, ts::DATE AS shown_on, count(*) AS impressions, count(*) FILTER (click_count > 0) AS clicked,
             count(*) FILTER (purchase_count > 0) AS converted, sum(revenue)::DECIMAL(28,2) AS revenue
      FROM ({STREAMING_ATTRIBUTION}) JOIN ({CUSTOMER_VARIANTS}) USING (customer_id) GROUP BY ALL)
"""
