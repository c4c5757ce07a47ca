"""DuckDB SQL over the input tables for the expected results of the preparation jobs."""

SPACE = r"[\t-\r\x{85}\pZ]"
OUTER_SPACE = f"^{SPACE}+|{SPACE}+$"

CUSTOMER_DEMOGRAPHICS = """
SELECT customer_id, gender, age,
       CASE WHEN age BETWEEN 1 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55'
            WHEN age BETWEEN 56 AND 100 THEN '55+' END AS age_group,
       city, country
FROM (SELECT *, trunc(((SELECT max(ts)::DATE FROM transaction_lines) - date_of_birth) / 365.25)::INT AS age
      FROM customers)
"""

PRODUCT_CATALOG = """
SELECT product_id, category, sub_category AS subcategory, description_en AS description, color, sizes,
       production_cost AS price,
       CASE WHEN production_cost <= 0 THEN NULL WHEN production_cost <= 20 THEN 'Budget'
            WHEN production_cost <= 40 THEN 'Mid-Range' WHEN production_cost <= 60 THEN 'Premium'
            WHEN production_cost <= 100 THEN 'Luxury' WHEN production_cost <= 1000 THEN 'Ultra-Luxury' END AS price_tier
FROM products
"""

ENRICHED_PURCHASE_LINES = f"""
SELECT line_id, invoice_id, customer_id, product_id, ts, size, quantity, unit_price, line_total,
       category, subcategory AS sub_category, description AS description_en, color, sizes, price AS production_cost,
       price_tier, gender, age, age_group, city, country
FROM transaction_lines
LEFT JOIN ({PRODUCT_CATALOG}) USING (product_id)
LEFT JOIN ({CUSTOMER_DEMOGRAPHICS}) USING (customer_id)
"""

HISTORY_TARGET_SPLIT = """
SELECT *, CASE WHEN seq_no <= line_count * 4 // 5 THEN 'history' ELSE 'target' END AS side
FROM (SELECT line_id, customer_id,
             row_number() OVER (PARTITION BY customer_id ORDER BY ts NULLS LAST, line_id) AS seq_no,
             count(*) OVER (PARTITION BY customer_id) AS line_count
      FROM transaction_lines WHERE customer_id IS NOT NULL)
WHERE line_count >= 2
"""

SPLIT_LINES = f"""
SELECT l.*, seq_no, side FROM transaction_lines l JOIN ({HISTORY_TARGET_SPLIT}) USING (line_id)
"""

# Requires a profiled_lines CTE with the lines to aggregate into profiles.
PROFILES_OF_LINES = f"""
WITH described AS (SELECT * FROM profiled_lines LEFT JOIN products USING (product_id) WHERE customer_id IS NOT NULL),
attribute_values AS (
    SELECT customer_id, 'category' AS attribute, category AS value, 1 AS listed FROM described
    UNION ALL SELECT customer_id, 'sub_category', sub_category, 3 FROM described
    UNION ALL SELECT customer_id, 'color', color, 3 FROM described
    UNION ALL SELECT customer_id, 'size', size, 2 FROM described),
ranked AS (
    SELECT customer_id, attribute, value, listed,
           row_number() OVER (PARTITION BY customer_id, attribute ORDER BY count(*) DESC, value) AS place
    FROM attribute_values WHERE value IS NOT NULL GROUP BY customer_id, attribute, value, listed),
favorites AS (
    SELECT customer_id,
           string_agg(value, ', ' ORDER BY place) FILTER (attribute = 'category') AS categories,
           string_agg(value, ', ' ORDER BY place) FILTER (attribute = 'sub_category') AS sub_categories,
           string_agg(value, ', ' ORDER BY place) FILTER (attribute = 'color') AS colors,
           string_agg(value, ', ' ORDER BY place) FILTER (attribute = 'size') AS sizes
    FROM ranked WHERE place <= listed GROUP BY customer_id),
totals AS (
    SELECT customer_id, count(DISTINCT invoice_id) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_items,
           coalesce(sum(line_total), 0)::DECIMAL(28,2) AS total_spending, min(ts) AS first_purchase,
           max(ts) AS last_purchase, count(product_id) AS line_items
    FROM described GROUP BY customer_id)
SELECT totals.*, total_spending::DOUBLE / nullif(total_orders, 0) AS avg_order_value,
       coalesce(((epoch_us(last_purchase) - epoch_us(first_purchase)) // 86400000000) / nullif(total_orders, 0), 0)
           AS purchase_frequency_days,
       categories AS favorite_category, coalesce(sub_categories, '') AS top_subcategories,
       coalesce(colors, 'N/A') AS favorite_colors, coalesce(sizes, 'N/A') AS favorite_sizes,
       gender, age, age_group, city, country
FROM totals LEFT JOIN favorites USING (customer_id) LEFT JOIN ({CUSTOMER_DEMOGRAPHICS}) USING (customer_id)
"""

CUSTOMER_PROFILES = (
    f"WITH profiled_lines AS (FROM transaction_lines) FROM ({PROFILES_OF_LINES})"
)

HISTORY_PROFILES = f"WITH profiled_lines AS (FROM ({SPLIT_LINES}) WHERE side = 'history') FROM ({PROFILES_OF_LINES})"

RECENT_HISTORY = f"""
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY seq_no)::INT AS rank, line_id, product_id,
       category, sub_category, description_en, color, size, unit_price
FROM (FROM ({SPLIT_LINES}) WHERE side = 'history'
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq_no DESC) <= 5)
LEFT JOIN products USING (product_id)
"""

NEXT_TARGETS = f"""
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY seq_no)::INT AS rank, line_id, product_id,
       category, sub_category, description_en, color, sizes, unit_price
FROM ({SPLIT_LINES}) LEFT JOIN products USING (product_id)
WHERE side = 'target' QUALIFY rank <= 5
"""

# Requires two CTEs: shown_profiles (customer profiles) and shown_lines (ranked lines with product attributes).
INSTRUCTIONS_OF_LINES = r"""
SELECT customer_id,
       e'Customer Profile:\n- Gender: ' || coalesce(gender, 'N/A')
       || e'\n- Age: ' || coalesce(age::VARCHAR, 'N/A') || ' years (' || coalesce(age_group, 'N/A')
       || e')\n- Location: ' || coalesce(city, 'N/A') || ', ' || coalesce(country, 'N/A')
       || e'\n- Total Orders: ' || total_orders || e'\n- Total Spending: $' || total_spending
       || e'\n- Average Order Value: $'
       || coalesce(((sign(total_spending) * (((abs(total_spending) * 200)::HUGEINT + total_orders)
                                             // nullif(2 * total_orders, 0)))::DECIMAL(28,0) * 0.01)::VARCHAR, 'N/A')
       || e'\n- Favorite Category: ' || coalesce(favorite_category, 'N/A')
       || e'\n- Preferred Subcategories: ' || top_subcategories || e'\n- Favorite Colors: ' || favorite_colors
       || e'\n- Preferred Sizes: ' || favorite_sizes || e'\n\nRecent Purchase History:\n' || purchases || chr(10)
       || 'Based on this customer''s profile and shopping history, suggest 5 personalized product recommendations:'
       AS instruction
FROM shown_profiles
JOIN (SELECT customer_id,
             string_agg('- ' || coalesce(category, 'N/A') || ' > ' || coalesce(sub_category, 'N/A') || ': '
                        || coalesce(description_en, 'N/A') || ' (' || coalesce(color, 'N/A') || ', Size: '
                        || coalesce(size, 'N/A') || ') - $' || coalesce(unit_price::VARCHAR, 'N/A') || chr(10),
                        '' ORDER BY rank) AS purchases
      FROM shown_lines GROUP BY customer_id) USING (customer_id)
"""

# Requires a target_lines CTE of ranked lines with product attributes.
RESPONSES_OF_LINES = rf"""
SELECT customer_id,
       regexp_replace('Recommended Products:' || string_agg(
           e'\n\n' || rank || '. ' || coalesce(category, 'N/A') || ' - ' || coalesce(sub_category, 'N/A')
           || e'\n   Description: ' || coalesce(description_en, 'N/A')
           || e'\n   Color: ' || coalesce(color, 'N/A') || ', Available Sizes: ' || coalesce(sizes, 'N/A')
           || e'\n   Price: $' || coalesce(unit_price::VARCHAR, 'N/A')
           || e'\n   Why: Matches your preference for ' || coalesce(category, 'N/A') || ' items'
           || CASE WHEN color <> 'N/A' THEN ' in ' || color ELSE '' END, '' ORDER BY rank), '{SPACE}+$', '') AS response
FROM target_lines GROUP BY customer_id
"""

INSTRUCTION_TEXT = f"""
WITH shown_profiles AS ({CUSTOMER_PROFILES}), shown_lines AS ({RECENT_HISTORY}) {INSTRUCTIONS_OF_LINES}
"""

RESPONSE_TEXT = f"WITH target_lines AS ({NEXT_TARGETS}) {RESPONSES_OF_LINES}"

TRAINING_EXAMPLES = f"""
SELECT instruction, response, customer_id FROM ({INSTRUCTION_TEXT}) JOIN ({RESPONSE_TEXT}) USING (customer_id)
"""

FIRST_PROFILE_EXAMPLES = f"""
SELECT * FROM ({TRAINING_EXAMPLES})
WHERE customer_id IN (SELECT DISTINCT customer_id FROM transaction_lines WHERE customer_id IS NOT NULL
                      ORDER BY customer_id LIMIT 1000)
"""

LEAK_FREE_EXAMPLES = f"""
WITH shown_profiles AS ({HISTORY_PROFILES}), shown_lines AS ({RECENT_HISTORY})
SELECT instruction, response, customer_id FROM ({INSTRUCTIONS_OF_LINES}) JOIN ({RESPONSE_TEXT}) USING (customer_id)
"""

MULTILINGUAL_EXAMPLES = f"""
WITH shown_profiles AS ({CUSTOMER_PROFILES}), recent AS ({RECENT_HISTORY}), targets AS ({NEXT_TARGETS})
""" + " UNION ALL ".join(
    f"""(
WITH translated AS (SELECT product_id, description_{lang} AS translation FROM products),
shown_lines AS (SELECT * REPLACE (coalesce(translation, description_en) AS description_en)
                FROM recent LEFT JOIN translated USING (product_id)),
target_lines AS (SELECT * REPLACE (coalesce(translation, description_en) AS description_en)
                 FROM targets LEFT JOIN translated USING (product_id))
SELECT customer_id, '{lang}' AS lang, instruction, response
FROM ({INSTRUCTIONS_OF_LINES}) JOIN ({RESPONSES_OF_LINES}) USING (customer_id))"""
    for lang in ("en", "de", "es", "zh")
)

SERVING_PROMPTS = rf"""
WITH shown_profiles AS ({CUSTOMER_PROFILES}),
shown_lines AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts NULLS LAST, line_id) AS rank
    FROM transaction_lines LEFT JOIN products USING (product_id)
    QUALIFY rank > count(*) OVER (PARTITION BY customer_id) - 5)
SELECT customer_id, e'### Instruction:\n' || instruction || e'\n\n### Response:\n' AS prompt
FROM ({INSTRUCTIONS_OF_LINES})
"""

SUMMARY_STATISTICS = f"""
WITH profiles AS ({CUSTOMER_PROFILES}),
with_example AS (SELECT count(DISTINCT customer_id) AS customers FROM ({HISTORY_TARGET_SPLIT}))
SELECT 'customers' AS metric, '' AS label, count(*) AS count_value, NULL::DOUBLE AS real_value,
       NULL::TIMESTAMP AS time_value FROM customers
UNION ALL SELECT 'products', '', count(*), NULL, NULL FROM products
UNION ALL SELECT 'transactions', '', count(*), NULL, NULL FROM transaction_lines
UNION ALL SELECT 'stores', '', count(*), NULL, NULL FROM stores
UNION ALL SELECT 'training_samples', '', customers, NULL, NULL FROM with_example
UNION ALL SELECT 'training_customers', '', customers, NULL, NULL FROM with_example
UNION ALL SELECT 'first_date', '', NULL, NULL, min(ts) FROM transaction_lines
UNION ALL SELECT 'last_date', '', NULL, NULL, max(ts) FROM transaction_lines
UNION ALL SELECT 'avg_orders', '', NULL, avg(total_orders), NULL FROM profiles
UNION ALL SELECT 'avg_spending', '', NULL, avg(total_spending), NULL FROM profiles
UNION ALL SELECT 'avg_order_value', '', NULL, avg(avg_order_value), NULL FROM profiles
UNION ALL SELECT 'gender', gender, count(*), 100 * count(*) / (SELECT count(*) FROM customers), NULL
          FROM customers WHERE gender IS NOT NULL GROUP BY gender
UNION ALL (SELECT 'top_category', category, count(*), NULL, NULL FROM products WHERE category IS NOT NULL
           GROUP BY category ORDER BY count(*) DESC, category LIMIT 5)
"""

RETAIL_DATA_CHECKS = f"""
WITH lines AS (FROM transaction_lines),
sizes(table_name, rows_checked) AS (
    SELECT 'customers', count(*) FROM customers UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'transaction_lines', count(*) FROM lines),
line_checks(check_name, rows_failed) AS (
    SELECT 'no_customer', count(*) FROM lines WHERE customer_id IS NULL
    UNION ALL SELECT 'no_product', count(*) FROM lines WHERE product_id IS NULL
    UNION ALL SELECT 'no_invoice', count(*) FROM lines WHERE invoice_id IS NULL
    UNION ALL SELECT 'no_time', count(*) FROM lines WHERE ts IS NULL
    UNION ALL SELECT 'unknown_customer', count(customer_id) FROM lines ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'unknown_product', count(product_id) FROM lines ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'unknown_store', count(store_id) FROM lines ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'unknown_employee', count(employee_id) FROM lines ANTI JOIN employees USING (employee_id)
    UNION ALL SELECT 'negative_total', count(*) FROM lines WHERE line_total < 0
    UNION ALL SELECT 'repeated_line', (SELECT count(*) FROM lines) - count(*)
              FROM (SELECT DISTINCT * EXCLUDE (line_id, loaded_on) FROM lines)),
checks(table_name, check_name, rows_failed) AS (
    SELECT 'transaction_lines', * FROM line_checks
    UNION ALL SELECT 'customers', 'no_birth_date', count(*) FROM customers WHERE date_of_birth IS NULL
    UNION ALL SELECT 'customers', 'no_age_group', count(*) FROM ({CUSTOMER_DEMOGRAPHICS}) WHERE age_group IS NULL
    UNION ALL SELECT 'products', 'no_category', count(*) FROM products WHERE category IS NULL
    UNION ALL SELECT 'products', 'no_description', count(*) FROM products WHERE description_en IS NULL
    UNION ALL SELECT 'products', 'no_price_tier', count(*) FROM ({PRODUCT_CATALOG}) WHERE price_tier IS NULL)
SELECT check_name, table_name, rows_checked, rows_failed FROM checks JOIN sizes USING (table_name)
"""
