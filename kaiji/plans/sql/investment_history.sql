-- Strategic holdings of the company with the most rows, newest first.
WITH c AS (
  SELECT SecuritiesCode FROM strategic_holdings WHERE SecuritiesCode IS NOT NULL
  GROUP BY SecuritiesCode ORDER BY count(*) DESC, SecuritiesCode ASC LIMIT 1
)
SELECT * FROM strategic_holdings
WHERE SecuritiesCode = (SELECT SecuritiesCode FROM c)
ORDER BY SubmissionDate DESC NULLS LAST, FiscalPeriodEnd DESC NULLS LAST, HoldingEntity ASC NULLS LAST, rowId ASC NULLS LAST
