-- Revenue by segment and category.
SELECT rfm_segment,
       sum(cents) FILTER (category = 'Dining') / 100 AS dining,
       sum(cents) FILTER (category = 'Travel') / 100 AS travel,
       sum(cents) FILTER (category = 'Fuel') / 100 AS fuel,
       sum(cents) FILTER (category = 'Shopping') / 100 AS shopping,
       sum(cents) FILTER (category = 'Entertainment') / 100 AS entertainment,
       sum(cents) FILTER (category = 'Grocery') / 100 AS grocery,
       sum(cents) FILTER (category = 'Electronics') / 100 AS electronics,
       sum(cents) FILTER (category = 'Healthcare') / 100 AS healthcare,
       sum(cents) FILTER (category = 'Lifestyle') / 100 AS lifestyle,
       sum(cents) FILTER (category = 'Unknown') / 100 AS unknown_category
FROM purchases JOIN rfm_segments USING (customer_id)
GROUP BY rfm_segment
