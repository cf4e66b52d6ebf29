-- Distinct filer names and codes of filers that have a code.
SELECT DISTINCT filerName, edinetCode, secCode
FROM filings
WHERE edinetCode IS NOT NULL
