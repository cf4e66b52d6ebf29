-- Stored major-shareholder rows whose key is not in the enriched table.
SELECT h.*
FROM major_holders h
WHERE NOT EXISTS (
  SELECT 1 FROM enriched_holders e
  WHERE e.docId = h.docId AND e.seqNumber = h.seqNumber AND e.shareholderId = h.shareholderId
)
