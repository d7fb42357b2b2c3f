-- Rows per non-null ProductCategory value, ranked by count then value.
SELECT ProductCategory, count(*)::BIGINT AS n,
       row_number() OVER (ORDER BY count(*) DESC, ProductCategory ASC)::INTEGER AS rank
FROM transactions WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory
