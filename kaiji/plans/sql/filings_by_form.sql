-- Downloadable filings of form 030000 under any ordinance, newest first.
SELECT f.dateFile, f.docID, f.ordinanceCode, m.ordinanceCodeShort, f.seqNumber
FROM filings f
JOIN form_master m ON f.formCode = m.formCode AND f.ordinanceCode = m.ordinanceCode
WHERE f.csvFlag AND f.formCode = '030000'
ORDER BY f.dateFile DESC
