"""DuckDB reference queries that compute the evaluation jobs' expected results from the input tables."""

from basketflow.plans.preparation_sql import CUSTOMER_DEMOGRAPHICS, OUTER_SPACE

EXTRACT_RESPONSE = f"""
SELECT output_id, example_id, model_name, coalesce(len(pieces) - 1, 0)::INT AS markers,
       if(markers > 0, regexp_replace(pieces[2], '{OUTER_SPACE}', '', 'g'), decoded) AS prediction
FROM (SELECT *, string_split(decoded, '### Response:') AS pieces FROM model_outputs)
"""

LATEST_OUTPUTS = "SELECT model_name, example_id, max(output_id) AS output_id FROM model_outputs GROUP BY ALL"

EVALUATION_TABLE = f"""
SELECT model_name, example_id, customer_id, instruction, response AS ground_truth, prediction
FROM ({EXTRACT_RESPONSE}) SEMI JOIN ({LATEST_OUTPUTS}) USING (output_id) JOIN tuning_examples USING (example_id)
"""

# Expects a relation named texts with columns (text_id, body).
BLOCKS_OF_TEXTS = rf"""
WITH text_lines AS (
    SELECT text_id, generate_subscripts(pieces, 1) AS place,
           regexp_replace(unnest(pieces), '{OUTER_SPACE}', '', 'g') AS line
    FROM (SELECT text_id, string_split(body, chr(10)) AS pieces FROM texts)),
runs AS (
    SELECT text_id, place, line AS title, lead(line, 1) OVER w AS described, lead(line, 2) OVER w AS colored,
           lead(line, 3) OVER w AS priced, lead(line, 4) OVER w AS explained
    FROM text_lines WINDOW w AS (PARTITION BY text_id ORDER BY place))
SELECT text_id, row_number() OVER (PARTITION BY text_id ORDER BY place)::INT AS rank,
       regexp_extract(title, '^[0-9]+\. (.*?) - (.*)$', 1) AS category,
       regexp_extract(title, '^[0-9]+\. (.*?) - (.*)$', 2) AS sub_category,
       described[14:] AS description,
       regexp_extract(colored, '^Color: (.*?), Available Sizes: (.*)$', 1) AS color,
       regexp_extract(colored, '^Color: (.*?), Available Sizes: (.*)$', 2) AS sizes,
       TRY_CAST(regexp_extract(replace(priced[9:], ',', ''), '^[0-9]{{1,16}}(\.[0-9]{{1,2}})?$')
                AS DECIMAL(18,2)) AS price,
       explained[6:] AS reason
FROM runs
WHERE regexp_matches(title, '^[0-9]+\. .* - ') AND described LIKE 'Description: %'
  AND colored LIKE 'Color: %, Available Sizes: %' AND priced LIKE 'Price: $%' AND explained LIKE 'Why: %'
"""

RECOMMENDATION_ROWS = f"""
WITH texts AS (SELECT output_id AS text_id, prediction AS body FROM ({EXTRACT_RESPONSE}))
SELECT text_id AS output_id, * EXCLUDE (text_id) FROM ({BLOCKS_OF_TEXTS})
"""

TRUE_ITEMS = f"""
WITH texts AS (SELECT example_id AS text_id, response AS body FROM tuning_examples)
SELECT DISTINCT text_id AS example_id, category, sub_category, description FROM ({BLOCKS_OF_TEXTS})
"""

CATALOG_MATCH = f"""
SELECT output_id, rank, coalesce(min(product_id) FILTER (p.color = r.color), min(product_id)) AS product_id,
       count(p.product_id) AS candidates, coalesce(bool_or(p.color = r.color), false) AS color_matches
FROM ({RECOMMENDATION_ROWS}) r
LEFT JOIN products p ON p.category = r.category AND p.sub_category = r.sub_category AND p.description_en = r.description
GROUP BY output_id, rank
"""

SCORES_AT_K = f"""
WITH truth AS ({TRUE_ITEMS}),
cases AS (
    SELECT * FROM ({LATEST_OUTPUTS})
    JOIN (SELECT example_id, count(*)::INT AS true_items FROM truth GROUP BY ALL) USING (example_id)),
listed AS (
    SELECT output_id, rank,
           rank = min(rank) OVER (PARTITION BY output_id, category, sub_category, description)
           AND (example_id, category, sub_category, description)
               IN (SELECT (example_id, category, sub_category, description) FROM truth) AS is_hit,
           (example_id, category) IN (SELECT (example_id, category) FROM truth) AS in_category
    FROM cases JOIN ({RECOMMENDATION_ROWS}) USING (output_id)),
depths AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM cases)
SELECT model_name, example_id, k, true_items, count(rank)::INT AS recommended,
       min(rank) FILTER (is_hit) AS first_hit_rank,
       coalesce(sum(1 / log2(rank + 1)) FILTER (is_hit), 0)
           / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(k, true_items))]) AS ndcg,
       (count(*) FILTER (in_category))::INT AS category_matches
FROM depths LEFT JOIN listed ON listed.output_id = depths.output_id AND rank <= k
GROUP BY model_name, example_id, k, true_items
"""

PREDICTION_SCORES = f"SELECT * EXCLUDE (k) FROM ({SCORES_AT_K}) WHERE k = 5"

HIT_RATE_AT_K = f"""
SELECT model_name, k, count(*) AS cases, count(first_hit_rank) AS hits, hits / cases AS hit_rate
FROM ({SCORES_AT_K}) GROUP BY model_name, k
"""

NDCG_AT_K = f"SELECT model_name, k, count(*) AS cases, avg(ndcg) AS ndcg FROM ({SCORES_AT_K}) GROUP BY model_name, k"

CATEGORY_ACCURACY = f"""
SELECT model_name, sum(recommended)::BIGINT AS recommendations, sum(category_matches)::BIGINT AS correct,
       correct / nullif(recommendations, 0) AS accuracy
FROM ({PREDICTION_SCORES}) GROUP BY model_name
"""

QUALITY_BY_SEGMENT = f"""
SELECT model_name, country, age_group, count(*) AS cases, count(first_hit_rank) / count(*) AS hit_rate,
       avg(ndcg) AS ndcg, sum(category_matches) / nullif(sum(recommended), 0) AS category_accuracy
FROM ({PREDICTION_SCORES}) JOIN tuning_examples USING (example_id)
LEFT JOIN ({CUSTOMER_DEMOGRAPHICS}) USING (customer_id) GROUP BY model_name, country, age_group
"""

MODEL_COMPARISON = f"""
WITH scores AS (SELECT *, coalesce(first_hit_rank, 99) AS place FROM ({PREDICTION_SCORES}))
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS cases,
       count(*) FILTER (a.place < b.place) AS wins_a, count(*) FILTER (a.place > b.place) AS wins_b,
       count(*) FILTER (a.place = b.place) AS ties, avg(a.ndcg) AS ndcg_a, avg(b.ndcg) AS ndcg_b
FROM scores a JOIN scores b ON a.example_id = b.example_id AND a.model_name < b.model_name GROUP BY ALL
"""

RECOMMENDATION_DIVERSITY = f"""
SELECT model_name, count(DISTINCT output_id) AS lists,
       count(DISTINCT (output_id, category, sub_category)) / lists AS mean_kinds,
       1 - count(DISTINCT (output_id, category, sub_category, description)) / count(*) AS repeat_share,
       count(product_id) / count(*) AS catalog_share, count(DISTINCT product_id) AS products_reached
FROM ({LATEST_OUTPUTS}) JOIN ({RECOMMENDATION_ROWS}) USING (output_id) JOIN ({CATALOG_MATCH}) USING (output_id, rank)
WHERE rank <= 5 GROUP BY model_name
"""
