-- The newest catalog row of every filing id (submission time, edit time, day, position; nulls last).
SELECT *
FROM filings
QUALIFY row_number() OVER (
  PARTITION BY docID
  ORDER BY submitDateTime DESC NULLS LAST, opeDateTime DESC NULLS LAST, dateFile DESC NULLS LAST, seqNumber DESC NULLS LAST
) = 1
