-- Every buyer's scores and segment at each of the twelve month ends.
WITH month_ends AS (
    SELECT last_day(DATE '2025-08-01' + to_months(step::INT)) AS month_end FROM range(12) steps(step)
), standings AS (
    SELECT month_end, customer_id, (month_end - max(day))::INT AS recency_days, count(*) AS frequency,
           sum(cents) AS cents
    FROM purchases JOIN month_ends ON day <= month_end
    GROUP BY month_end, customer_id
), positions AS (
    SELECT *, greatest(count(*) OVER (PARTITION BY month_end) - 1, 1) AS steps,
           row_number() OVER (PARTITION BY month_end ORDER BY recency_days, customer_id) - 1 AS r,
           row_number() OVER (PARTITION BY month_end ORDER BY frequency, customer_id) - 1 AS f,
           row_number() OVER (PARTITION BY month_end ORDER BY cents, customer_id) - 1 AS m
    FROM standings
)
SELECT month_end, customer_id, recency_days, frequency, cents / 100 AS monetary,
       5 - greatest(1, ceil(4 * r / steps))::INT AS r_score,
       greatest(1, ceil(4 * f / steps))::INT AS f_score,
       greatest(1, ceil(4 * m / steps))::INT AS m_score,
       CASE WHEN r_score = 1 AND greatest(f_score, m_score) >= 3 THEN 'At Risk'
            WHEN least(f_score, m_score) >= 3 THEN 'High Value'
            WHEN greatest(f_score, m_score) <= 2 THEN 'Low Engagement'
            ELSE 'Regular' END AS rfm_segment
FROM positions
