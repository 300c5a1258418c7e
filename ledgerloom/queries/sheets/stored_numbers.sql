-- Every text in the stored sheets that reads as a number, with that number.
WITH texts AS (
    SELECT param_value AS cell FROM param_rows
    UNION SELECT metric_value FROM metric_rows
    UNION SELECT split_part(item_value, '%', 1) FROM diagnostic_rows
    UNION SELECT unnest(cells) FROM centroid_rows
), trimmed AS (
    SELECT cell, regexp_replace(cell, '^[\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+$', '', 'g') AS text
    FROM texts
)
SELECT cell, try_cast(text AS DOUBLE) AS number, try_cast(text AS DECIMAL(28, 12)) AS exact_number
FROM trimmed
WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND (abs(number) < 1e16 OR exact_number IS NOT NULL)
