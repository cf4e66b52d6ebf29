-- Distinct listings tagged with document type and product through the routing rules.
SELECT DISTINCT f.dateFile, f.seqNumber, f.docID, r.documentType, p.product
FROM filings f
JOIN {routes} r ON f.ordinanceCode = r.ordinanceCode AND f.formCode = r.formCode
JOIN {products} p ON p.documentType = r.documentType
