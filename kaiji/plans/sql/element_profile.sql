-- Facts, filings, null values and distinct contexts per element.
SELECT element, count(*) AS facts, count(DISTINCT docId) AS filings,
       count(*) FILTER (WHERE value IS NULL) AS nullValues, count(DISTINCT context) AS contexts
FROM fact_rows
GROUP BY element
