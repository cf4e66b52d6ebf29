-- Pairs of companies and the number of names on the boards of both, from all pairs of officers with one name.
WITH officers AS ({officers}),
known AS (SELECT * FROM officers WHERE {strip_code} NOT IN ('', '－', '-') AND FiscalPeriodEnd IS NOT NULL),
latest AS (
  SELECT SecuritiesCode, docId, seqNumber FROM known
  QUALIFY row_number() OVER (PARTITION BY SecuritiesCode
    ORDER BY FiscalPeriodEnd DESC, SubmissionDate DESC NULLS LAST, docId DESC, seqNumber DESC) = 1
),
board AS (
  SELECT DISTINCT SecuritiesCode, {bare_name} AS name, DateOfBirth
  FROM officers SEMI JOIN latest USING (SecuritiesCode, docId, seqNumber)
)
SELECT a.SecuritiesCode AS secCodeA, b.SecuritiesCode AS secCodeB, count(DISTINCT a.name) AS shared
FROM board a JOIN board b ON a.name = b.name AND a.SecuritiesCode < b.SecuritiesCode
WHERE a.name NOT IN ('', '－', '-') AND coalesce(a.DateOfBirth = b.DateOfBirth, true)
GROUP BY ALL
