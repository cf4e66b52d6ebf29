-- The newest 100 downloadable listings whose route gives MajorShareholders.
SELECT f.dateFile, f.docID, f.formCode, f.ordinanceCode, m.ordinanceCodeShort, f.seqNumber
FROM filings f
JOIN form_master m ON f.formCode = m.formCode AND f.ordinanceCode = m.ordinanceCode
JOIN {routes} r ON f.formCode = r.formCode AND f.ordinanceCode = r.ordinanceCode
WHERE f.csvFlag AND r.documentType = 'AnnualSecuritiesReport'
ORDER BY f.dateFile DESC, f.docID ASC, f.seqNumber ASC
LIMIT 100
