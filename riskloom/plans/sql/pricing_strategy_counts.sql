-- Rows per non-null PricingStrategy value, ranked by count then value.
SELECT PricingStrategy, count(*)::BIGINT AS n,
       row_number() OVER (ORDER BY count(*) DESC, PricingStrategy ASC)::INTEGER AS rank
FROM transactions WHERE PricingStrategy IS NOT NULL GROUP BY PricingStrategy
