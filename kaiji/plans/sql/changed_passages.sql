-- Sentences that stand a different number of times in a company's risk section and in the one of the period before.
WITH cover AS ({cover}),
texts AS (
  SELECT docId, arg_min(value, ordinal) AS text FROM fact_rows
  WHERE element = 'jpcrp_cor:BusinessRisksTextBlock' AND value IS NOT NULL GROUP BY docId
),
reports AS (
  SELECT c.*, t.text FROM cover c JOIN texts t ON t.docId = c.docId
  WHERE {strip_code} NOT IN ('', '－', '-') AND FiscalPeriodEnd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SecuritiesCode, FiscalPeriodEnd
    ORDER BY SubmissionDate DESC NULLS LAST, c.docId DESC, seqNumber DESC) = 1
),
pairs AS (
  SELECT SecuritiesCode, FiscalPeriodEnd, text, lag(FiscalPeriodEnd) OVER w AS previousPeriodEnd, lag(text) OVER w AS earlier
  FROM reports WINDOW w AS (PARTITION BY SecuritiesCode ORDER BY FiscalPeriodEnd)
),
passages AS (
  SELECT SecuritiesCode, FiscalPeriodEnd, previousPeriodEnd, true AS later, unnest(regexp_extract_all(text, '[^。]*。|[^。]+$')) AS raw
  FROM pairs WHERE previousPeriodEnd IS NOT NULL
  UNION ALL
  SELECT SecuritiesCode, FiscalPeriodEnd, previousPeriodEnd, false, unnest(regexp_extract_all(earlier, '[^。]*。|[^。]+$'))
  FROM pairs WHERE previousPeriodEnd IS NOT NULL
)
SELECT SecuritiesCode, FiscalPeriodEnd, {strip_raw} AS passage, previousPeriodEnd,
       count(*) FILTER (WHERE NOT later) AS before, count(*) FILTER (WHERE later) AS after
FROM passages WHERE {strip_raw} <> ''
GROUP BY ALL HAVING before <> after
