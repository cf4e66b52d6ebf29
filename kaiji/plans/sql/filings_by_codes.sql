-- Downloadable annual-report filings, newest first.
SELECT f.dateFile, f.docID, f.formCode, f.ordinanceCode, m.ordinanceCodeShort, f.seqNumber
FROM filings f
JOIN form_master m ON f.formCode = m.formCode AND f.ordinanceCode = m.ordinanceCode
WHERE f.csvFlag AND (f.formCode, f.ordinanceCode) IN (('030000', '010'), ('030001', '010'))
ORDER BY f.dateFile DESC
