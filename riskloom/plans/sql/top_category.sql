-- The most frequent non-null category, ties to the smallest value.
SELECT ProductCategory, count(*)::BIGINT AS n FROM transactions WHERE ProductCategory IS NOT NULL
GROUP BY ProductCategory ORDER BY n DESC, ProductCategory ASC LIMIT 1
