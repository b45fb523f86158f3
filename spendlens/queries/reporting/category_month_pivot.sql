-- Revenue by category and month.
SELECT category,
       sum(if(month = '2025-08', cents, 0)) / 100 AS m_2025_08,
       sum(if(month = '2025-09', cents, 0)) / 100 AS m_2025_09,
       sum(if(month = '2025-10', cents, 0)) / 100 AS m_2025_10,
       sum(if(month = '2025-11', cents, 0)) / 100 AS m_2025_11,
       sum(if(month = '2025-12', cents, 0)) / 100 AS m_2025_12,
       sum(if(month = '2026-01', cents, 0)) / 100 AS m_2026_01,
       sum(if(month = '2026-02', cents, 0)) / 100 AS m_2026_02,
       sum(if(month = '2026-03', cents, 0)) / 100 AS m_2026_03,
       sum(if(month = '2026-04', cents, 0)) / 100 AS m_2026_04,
       sum(if(month = '2026-05', cents, 0)) / 100 AS m_2026_05,
       sum(if(month = '2026-06', cents, 0)) / 100 AS m_2026_06,
       sum(if(month = '2026-07', cents, 0)) / 100 AS m_2026_07,
       sum(cents) / 100 AS total
FROM purchases
GROUP BY category
