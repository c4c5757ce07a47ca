"""Brute-force DuckDB SQL over the input tables for the exact results of the recommendation jobs."""

from basketflow.plans.preparation_sql import (
    CUSTOMER_DEMOGRAPHICS,
    NEXT_TARGETS,
    PRODUCT_CATALOG,
    SPLIT_LINES,
)

# Requires two CTEs: recipients (customer demographics) and counted_lines (the lines used for sales counts).
LEVEL_OFFERS = f"""
WITH sales AS (
    FROM counted_lines SEMI JOIN products USING (product_id) LEFT JOIN ({CUSTOMER_DEMOGRAPHICS}) USING (customer_id))
SELECT customer_id, product_id, 1 AS step, 'segment' AS level, line_count FROM recipients
JOIN (SELECT country, age_group, product_id, count(*) AS line_count FROM sales GROUP BY ALL) USING (country, age_group)
UNION ALL SELECT customer_id, product_id, 2, 'country', line_count FROM recipients
JOIN (SELECT country, product_id, count(*) AS line_count FROM sales GROUP BY ALL) USING (country)
UNION ALL SELECT customer_id, product_id, 3, 'global', line_count FROM recipients,
(SELECT product_id, count(*) AS line_count FROM sales GROUP BY ALL ORDER BY line_count DESC, product_id LIMIT 10)
"""

# Requires LEVEL_OFFERS as a CTE named offers.
LISTS_OF_OFFERS = """
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY step, line_count DESC, product_id)::INT AS rank,
       product_id, level, line_count
FROM (FROM offers QUALIFY step = min(step) OVER (PARTITION BY customer_id, product_id)) QUALIFY rank <= 5
"""

COLD_START = f"""
WITH recipients AS (FROM ({CUSTOMER_DEMOGRAPHICS}) ANTI JOIN transaction_lines USING (customer_id)),
counted_lines AS (FROM transaction_lines), offers AS ({LEVEL_OFFERS})
{LISTS_OF_OFFERS}
"""

COLD_START_BACKTEST = f"""
WITH cutoff AS (SELECT max(ts) - INTERVAL 90 DAYS FROM transaction_lines),
recipients AS (
    FROM ({CUSTOMER_DEMOGRAPHICS})
    WHERE customer_id IN (SELECT customer_id FROM transaction_lines GROUP BY ALL HAVING min(ts) > (FROM cutoff))),
counted_lines AS (FROM transaction_lines WHERE ts <= (FROM cutoff)),
dated AS (FROM transaction_lines WHERE ts IS NOT NULL),
offers AS ({LEVEL_OFFERS}),
own_hits AS (SELECT customer_id FROM ({LISTS_OF_OFFERS}) JOIN dated USING (customer_id, product_id)),
global_list_hits AS (
    SELECT customer_id
    FROM (FROM offers WHERE level = 'global'
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_count DESC, product_id) <= 5)
    JOIN dated USING (customer_id, product_id))
SELECT *, hits / newcomers AS hit_rate, global_hits / newcomers AS global_hit_rate
FROM (SELECT country, count(*) AS newcomers, count(*) FILTER (customer_id IN (FROM own_hits)) AS hits,
             count(*) FILTER (customer_id IN (FROM global_list_hits)) AS global_hits
      FROM recipients GROUP BY country)
"""

BASELINE_QUALITY = f"""
WITH history AS (FROM ({SPLIT_LINES}) WHERE side = 'history' AND product_id IS NOT NULL),
truth AS (SELECT DISTINCT customer_id, product_id FROM ({NEXT_TARGETS}) WHERE product_id IS NOT NULL),
ranked AS (
    SELECT 'popular' AS baseline, customer_id, rank FROM truth
    LEFT JOIN (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
               FROM history GROUP BY product_id QUALIFY rank <= 5) USING (product_id)
    UNION ALL SELECT 'repeat', customer_id, rank FROM truth
    LEFT JOIN (SELECT customer_id, product_id,
                      row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) AS rank
               FROM history GROUP BY customer_id, product_id QUALIFY rank <= 5) USING (customer_id, product_id)),
scored AS (
    SELECT baseline, customer_id, (count(rank) > 0)::INT AS hit, coalesce(sum(1 / log2(rank + 1)), 0) AS gained,
           list_sum([1 / log2(place + 1) FOR place IN generate_series(1, count(*))]) AS ideal
    FROM ranked GROUP BY baseline, customer_id)
SELECT baseline, count(customer_id) AS customers, avg(hit) AS hit_rate, avg(gained / ideal) AS ndcg
FROM (SELECT unnest(['popular', 'repeat']) AS baseline) LEFT JOIN scored USING (baseline) GROUP BY baseline
"""

BOUGHT_TOGETHER = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT invoice_id, product_id FROM transaction_lines
          WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL)),
pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, a.support, b.support AS partner_support, count(*) AS baskets
    FROM members a JOIN members b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, partner_id)::INT AS rank,
       partner_id, baskets, baskets / support AS confidence,
       confidence / (partner_support / (SELECT count(DISTINCT invoice_id) FROM members)) AS lift
FROM pairs QUALIFY rank <= 5
"""

OWNED_PRODUCTS = """
SELECT DISTINCT customer_id, product_id FROM transaction_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
"""

SIMILAR_PRODUCTS = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM ({OWNED_PRODUCTS})),
pairs AS (
    SELECT a.product_id, b.product_id AS neighbor_id, count(*) AS common_buyers,
           count(*) / (min(a.buyers) + min(b.buyers) - count(*)) AS similarity
    FROM members a JOIN members b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 3)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, neighbor_id)::INT AS rank,
       neighbor_id, common_buyers, similarity
FROM pairs QUALIFY rank <= 10
"""

NEIGHBOR_CANDIDATES = f"""
WITH owned AS ({OWNED_PRODUCTS})
FROM (SELECT customer_id, neighbor_id AS product_id, sum(common_buyers)::BIGINT AS score,
             first(owned.product_id ORDER BY common_buyers DESC, owned.product_id) AS because_product_id
      FROM owned JOIN ({SIMILAR_PRODUCTS}) USING (product_id) GROUP BY customer_id, neighbor_id)
ANTI JOIN owned USING (customer_id, product_id)
"""

EXPLAINED_RECOMMENDATIONS = f"""
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, score, because_product_id
FROM ({NEIGHBOR_CANDIDATES}) QUALIFY rank <= 5
"""

DIVERSE_RECOMMENDATIONS = f"""
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, category, sub_category, score
FROM (FROM ({NEIGHBOR_CANDIDATES}) JOIN products USING (product_id)
      WHERE category IS NOT NULL AND sub_category IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id, category, sub_category ORDER BY score DESC, product_id) = 1)
QUALIFY rank <= 5
"""

BUDGET_RECOMMENDATIONS = f"""
WITH catalog AS (
    SELECT product_id, category, price_tier, count(line_id) AS line_count
    FROM ({PRODUCT_CATALOG}) LEFT JOIN transaction_lines USING (product_id)
    WHERE category IS NOT NULL AND price_tier IS NOT NULL GROUP BY ALL),
niches AS (
    SELECT customer_id, category, price_tier FROM transaction_lines JOIN catalog USING (product_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id, category, price_tier
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category, price_tier) = 1)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY line_count DESC, product_id)::INT AS rank,
       product_id, category, price_tier, line_count
FROM niches JOIN catalog USING (category, price_tier) ANTI JOIN transaction_lines USING (customer_id, product_id)
QUALIFY rank <= 5
"""
