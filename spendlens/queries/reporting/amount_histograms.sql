-- The trimmed and the logarithmic histogram. Trimmed amounts are binned in whole cents.
WITH points AS (
    SELECT 'trimmed' AS histogram, 100 AS unit, cents::DOUBLE AS x
    FROM purchases
    WHERE cents < (SELECT quantile_cont(cents::DOUBLE, 0.99) FROM purchases)
    UNION ALL
    SELECT 'log10', 1, log10(cents / 100) FROM purchases WHERE cents > 0
), ranges AS (
    SELECT histogram, unit, if(min(x) = max(x), unit / 2, 0) AS pad, min(x) - pad AS low, max(x) + pad AS high
    FROM points
    GROUP BY histogram, unit
), counts AS (
    SELECT histogram, least(floor(round(50 * (x - low) / (high - low), 10)), 49) + 1 AS bin_no, count(*) AS row_count
    FROM points JOIN ranges USING (histogram)
    GROUP BY ALL
)
SELECT histogram, bin_no::INT AS bin_no,
       (low + (bin_no - 1) * (high - low) / 50) / unit AS bin_low,
       (low + bin_no * (high - low) / 50) / unit AS bin_high,
       coalesce(row_count, 0) AS row_count
FROM (SELECT *, unnest(range(1, 51)) AS bin_no FROM ranges) LEFT JOIN counts USING (histogram, bin_no)
