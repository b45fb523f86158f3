-- The valid merchant categories.
SELECT unnest([
    'Dining', 'Travel', 'Fuel', 'Shopping', 'Entertainment', 'Grocery', 'Electronics', 'Healthcare', 'Lifestyle'
]) AS category
