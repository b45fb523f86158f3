-- The mean purchase per income band, in whole currency units.
SELECT income_band, round(sum(cents) / (100 * count(*))) AS avg_amt, count(*) AS txns
FROM clean_customers JOIN purchases USING (customer_id)
GROUP BY income_band
