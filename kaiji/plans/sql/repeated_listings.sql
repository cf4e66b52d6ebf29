-- Filing ids listed more than once.
SELECT docID, count(*) AS rows, count(DISTINCT (dateFile, seqNumber)) AS listings,
       min(dateFile) AS firstDate, max(dateFile) AS lastDate
FROM filings
GROUP BY docID
HAVING count(*) > 1
