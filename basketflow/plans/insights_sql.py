"""DuckDB reference queries that compute exact results for the insight jobs from the input tables."""

SEASONAL_TRENDS = """
WITH sales AS (
    SELECT category, sub_category, month(ts)::INT AS month_of_year, product_id, count(*) AS sold
    FROM transaction_lines JOIN products USING (product_id)
    WHERE ts IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT category, sub_category, month_of_year, sum(sold)::BIGINT AS line_count,
           first(product_id ORDER BY sold DESC, product_id) AS top_product_id
    FROM sales GROUP BY ALL)
SELECT category, sub_category, month_of_year, line_count,
       (line_count / sum(line_count) OVER (PARTITION BY month_of_year))
           / (sum(line_count) OVER (PARTITION BY category, sub_category) / sum(line_count) OVER ()) AS seasonal_index,
       top_product_id
FROM cells
"""

OUTFIT_BUNDLES = """
WITH RECURSIVE members AS (
    SELECT DISTINCT invoice_id, category || ' > ' || sub_category AS kind
    FROM transaction_lines JOIN products USING (product_id) WHERE invoice_id IS NOT NULL AND kind IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_id) FROM members),
shares AS (SELECT *, count(*) OVER (PARTITION BY kind) / (FROM total) AS alone FROM members),
subsets AS (
    SELECT invoice_id, [kind] AS chosen, alone AS by_chance FROM shares
    UNION ALL
    SELECT invoice_id, list_append(chosen, kind), by_chance * alone FROM subsets JOIN shares USING (invoice_id)
    WHERE kind > chosen[-1] AND len(chosen) < 4)
SELECT array_to_string(chosen, ' + ') AS outfit, len(chosen)::INT AS kinds, baskets, baskets / (FROM total) AS support,
       baskets / (FROM total) / by_chance AS lift
FROM (SELECT chosen, count(*) AS baskets, min(by_chance) AS by_chance FROM subsets GROUP BY chosen)
WHERE len(chosen) > 1 AND baskets >= 5 AND baskets * 500 >= (FROM total)
"""

PRICE_SENSITIVITY = """
SELECT customer_id, count(*) AS line_count, median(unit_price::DOUBLE) AS median_price,
       sum(line_total)::DOUBLE / sum(unit_price::DECIMAL(38,2) * quantity)::DOUBLE AS paid_share,
       avg(in_campaign::INT) AS campaign_share
FROM (SELECT *, EXISTS (FROM discounts d
                        WHERE ts::DATE >= start_date AND (end_date IS NULL OR ts::DATE <= end_date)
                          AND (d.category IS NULL OR d.category = p.category)) AS in_campaign
      FROM transaction_lines LEFT JOIN products p USING (product_id))
WHERE customer_id IS NOT NULL AND line_total IS NOT NULL AND quantity > 0 AND unit_price > 0
GROUP BY customer_id
"""

# The exact counts that approx_audience_counts estimates.
EXACT_AUDIENCE_COUNTS = """
SELECT CASE grouping(month_start, country, category) WHEN 0 THEN 'category' WHEN 1 THEN 'country' WHEN 3 THEN 'month'
            ELSE 'all' END AS level,
       month_start, country, category, count(*) AS line_count, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT invoice_id) AS invoices
FROM (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM transaction_lines WHERE ts IS NOT NULL)
LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
GROUP BY ROLLUP (month_start, country, category) HAVING count(*) > 0
"""
