-- Days from 2025-12-31 minus 100 days to 2025-12-31 with no catalog row.
SELECT CAST(d AS DATE) AS missingDate
FROM (SELECT unnest(generate_series(DATE '2025-12-31' - INTERVAL 100 DAY, DATE '2025-12-31', INTERVAL 1 DAY)) AS d)
WHERE CAST(d AS DATE) NOT IN (SELECT dateFile FROM filings WHERE dateFile IS NOT NULL)
