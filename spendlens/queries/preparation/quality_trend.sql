-- The faults of the transaction feed per day of arrival.
SELECT load_date, count(*) AS received,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       count(*) FILTER (city IS NULL) AS missing_cities,
       count(*) FILTER (bad_merchant OR bad_campaign) AS orphans,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER (amount IS NULL) AS missing_amounts,
       count(*) FILTER (bad_date) AS invalid_dates,
       count(reason) AS rejected, rejected / received AS rejected_share
FROM judged_transactions
GROUP BY load_date
