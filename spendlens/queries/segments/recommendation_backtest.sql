-- How the picks of 2026-04-30 fared afterwards.
WITH history AS (
    SELECT * FROM purchases WHERE day <= DATE '2026-04-30'
), considered AS (
    SELECT *, count(*) FILTER (day >= DATE '2026-01-30') OVER (PARTITION BY customer_id) AS recent_txns
    FROM history
    QUALIFY day >= DATE '2026-01-30' OR recent_txns = 0
), leaders AS (
    SELECT customer_id, category, recent_txns, count(*) AS in_category
    FROM considered
    GROUP BY customer_id, category, recent_txns
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
), popular AS (
    SELECT category FROM history GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
), picks AS (
    SELECT customer_id, coalesce(category, (SELECT category FROM popular)) AS pick, recent_txns, in_category,
           CASE WHEN category IS NULL THEN 'cold_start'
                WHEN recent_txns = 0 THEN 'overall_history'
                ELSE 'recent_activity' END AS basis
    FROM clean_customers FULL JOIN leaders USING (customer_id)
)
SELECT basis, count(DISTINCT p.customer_id) AS customers, count(DISTINCT o.customer_id) AS buyers,
       count(DISTINCT o.customer_id) FILTER (o.category = pick) AS hits,
       count(DISTINCT o.customer_id) FILTER (o.category = (SELECT category FROM popular)) AS baseline_hits,
       count(DISTINCT o.customer_id) FILTER (o.category = pick) / nullif(buyers, 0) AS hit_rate
FROM picks p
LEFT JOIN purchases o ON o.customer_id = p.customer_id AND o.day >= DATE '2026-05-01'
GROUP BY basis
