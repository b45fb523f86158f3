-- Customers per basis of recommendation.
SELECT basis, count(*) AS customers FROM category_recommendations GROUP BY basis
