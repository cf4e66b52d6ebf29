-- Downloadable filings of the busiest listing day (earliest on ties).
WITH busiest AS (
  SELECT dateFile FROM filings GROUP BY dateFile ORDER BY count(*) DESC, dateFile ASC LIMIT 1
)
SELECT f.docID, f.formCode, m.ordinanceCodeShort
FROM filings f
JOIN form_master m ON f.formCode = m.formCode AND f.ordinanceCode = m.ordinanceCode
WHERE f.csvFlag AND f.dateFile = (SELECT dateFile FROM busiest)
