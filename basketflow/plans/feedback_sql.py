"""DuckDB reference queries that compute the feedback jobs' expected results from the input tables."""

# Expects a relation named counted_events containing the events to attribute.
ATTRIBUTION_OF_EVENTS = """
WITH events AS (
    SELECT DISTINCT * FROM counted_events WHERE ts IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
impressions AS (FROM events WHERE kind = 'impression'),
credits AS (
    SELECT i.event_id, r.kind AS reaction, r.amount AS paid
    FROM events r JOIN impressions i USING (customer_id, product_id)
    WHERE r.kind IN ('click', 'purchase') AND r.ts BETWEEN i.ts AND i.ts + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY i.ts DESC, i.event_id DESC) = 1)
SELECT event_id, ts, customer_id, product_id, slot, count(*) FILTER (reaction = 'click') AS click_count,
       count(*) FILTER (reaction = 'purchase') AS purchase_count,
       coalesce(sum(paid) FILTER (reaction = 'purchase'), 0)::DECIMAL(28,2) AS revenue
FROM impressions LEFT JOIN credits USING (event_id) GROUP BY ALL
"""

FEEDBACK_ATTRIBUTION = (
    f"WITH counted_events AS (FROM feedback_events) FROM ({ATTRIBUTION_OF_EVENTS})"
)

CLICK_THROUGH_RATE = f"""
SELECT if(grouping(slot) = 1, 'all', 'slot') AS scope, slot, count(*) AS impressions,
       count(*) FILTER (click_count > 0) AS clicked, clicked / nullif(impressions, 0) AS click_through_rate
FROM ({FEEDBACK_ATTRIBUTION}) GROUP BY ROLLUP (slot)
"""

CONVERSION_RATE = f"""
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, count(*) AS impressions,
       count(*) FILTER (purchase_count > 0) AS converted, converted / nullif(impressions, 0) AS conversion_rate
FROM ({FEEDBACK_ATTRIBUTION}) LEFT JOIN products USING (product_id) GROUP BY ROLLUP (category)
"""

REVENUE_PER_RECOMMENDATION = f"""
SELECT if(grouping(shown_on) = 1, 'all', 'day') AS scope, shown_on, count(*) AS impressions,
       coalesce(sum(earned), 0)::DECIMAL(28,2) AS revenue,
       revenue::DOUBLE / nullif(impressions, 0) AS revenue_per_recommendation
FROM (SELECT ts::DATE AS shown_on, revenue AS earned FROM ({FEEDBACK_ATTRIBUTION})) GROUP BY ROLLUP (shown_on)
"""

CUSTOMER_VARIANTS = """
SELECT customer_id, min(variant_name) AS variant_name FROM ab_assignments
GROUP BY customer_id HAVING count(DISTINCT variant_name) = 1
"""

PARTICIPANTS = f"""
SELECT variant_name, customer_id, count(event_id) AS shown, count(*) FILTER (click_count > 0) AS clicked,
       count(*) FILTER (purchase_count > 0) AS converted, coalesce(sum(revenue), 0)::DOUBLE AS earned
FROM ({CUSTOMER_VARIANTS}) LEFT JOIN ({FEEDBACK_ATTRIBUTION}) USING (customer_id) GROUP BY ALL
"""

AB_COMPARISON = f"""
WITH variants AS (
    SELECT variant_name, count(*) AS customers, sum(shown)::BIGINT AS impressions,
           sum(clicked) / nullif(impressions, 0) AS click_through_rate,
           sum(converted) / nullif(impressions, 0) AS conversion_rate,
           sum(earned) / nullif(impressions, 0) AS revenue_per_recommendation
    FROM ({PARTICIPANTS}) GROUP BY variant_name)
SELECT v.*, v.click_through_rate - c.click_through_rate AS click_diff,
       v.conversion_rate - c.conversion_rate AS conversion_diff,
       v.revenue_per_recommendation - c.revenue_per_recommendation AS revenue_diff
FROM variants v LEFT JOIN variants c ON c.variant_name = 'control'
"""

AB_SIGNIFICANCE = f"""
WITH participants AS ({PARTICIPANTS}),
outcomes(variant_name, metric, x, y) AS (
    SELECT variant_name, 'click_through_rate', shown, clicked FROM participants
    UNION ALL SELECT variant_name, 'conversion_rate', shown, converted FROM participants
    UNION ALL SELECT variant_name, 'revenue_per_recommendation', shown, earned FROM participants),
rates AS (SELECT variant_name, metric, sum(y) / nullif(sum(x), 0) AS rate FROM outcomes GROUP BY ALL),
estimates AS (
    SELECT variant_name, metric, rate, sum(pow(y - rate * x, 2)) / nullif(pow(sum(x), 2), 0) AS variance
    FROM outcomes JOIN rates USING (variant_name, metric) GROUP BY ALL)
SELECT v.variant_name, v.metric, v.rate - c.rate AS difference, sqrt(v.variance + c.variance) AS std_error,
       difference - 1.96 * std_error AS ci_low, difference + 1.96 * std_error AS ci_high,
       ci_low > 0 OR ci_high < 0 AS significant
FROM estimates v LEFT JOIN estimates c ON c.variant_name = 'control' AND c.metric = v.metric
WHERE v.variant_name <> 'control'
"""

SATISFACTION_SCORES = f"""
SELECT variant_name, count(*) AS ratings, count(DISTINCT customer_id) AS raters, avg(rating) AS mean_rating,
       avg((rating >= 4)::INT) AS satisfied_share
FROM (FROM feedback_events
      WHERE kind = 'rating' AND rating BETWEEN 1 AND 5 AND ts IS NOT NULL AND product_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY ts DESC, event_id DESC) = 1)
JOIN ({CUSTOMER_VARIANTS}) USING (customer_id) GROUP BY variant_name
"""
