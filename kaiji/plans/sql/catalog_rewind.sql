-- The catalog without the rows on or after the start of the 101-day look-back window ending 2025-12-31.
SELECT * FROM filings WHERE dateFile < DATE '2025-09-22'
