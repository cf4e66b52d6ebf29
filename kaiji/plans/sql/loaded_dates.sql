-- Distinct listing days of the catalog as yyyy-MM-dd text.
SELECT DISTINCT strftime(dateFile, '%Y-%m-%d') AS dateFile
FROM filings
