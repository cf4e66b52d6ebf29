-- Every large holder's name on the day of its report and today, by looking at all of its catalog entries.
WITH holdings AS ({large_holdings}),
entries AS (
  SELECT DISTINCT edinetCode, filerName, secCode, dateFile, seqNumber, docID FROM filings WHERE filerName IS NOT NULL
),
then_entry AS (
  SELECT h.docId, h.seqNumber, h.member, arg_max({{'n': e.filerName, 's': e.secCode}}, (e.dateFile, e.seqNumber, e.docID)) AS e
  FROM holdings h JOIN entries e ON e.edinetCode = h.holderCode AND e.dateFile <= h.dateFile
  GROUP BY ALL
),
now_entry AS (
  SELECT edinetCode, arg_max(filerName, (dateFile, seqNumber, docID)) AS nameNow FROM entries GROUP BY edinetCode
)
SELECT h.docId, h.seqNumber, h.member, h.holderCode, h.dateFile, t.e.n AS nameThen, t.e.s AS secCodeThen, n.nameNow
FROM holdings h
LEFT JOIN then_entry t ON t.docId = h.docId AND t.seqNumber = h.seqNumber AND t.member = h.member
LEFT JOIN now_entry n ON n.edinetCode = h.holderCode
WHERE h.holderCode IS NOT NULL AND h.dateFile IS NOT NULL
