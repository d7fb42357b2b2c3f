-- Columns of the transaction table classified as numeric, string or other.
SELECT ordinal_position::INTEGER AS position, column_name AS "column",
       CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN data_type = 'VARCHAR' THEN 'string'
            ELSE 'other' END AS kind
FROM information_schema.columns
WHERE table_name = 'transactions'
