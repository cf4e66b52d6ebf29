-- Form, ordinance and prefix of each filing id from its newest known-form listing.
SELECT docID, d.formCode, d.ordinanceCode, d.ordinanceCodeShort
FROM (
  SELECT f.docID,
         arg_max({'formCode': f.formCode, 'ordinanceCode': f.ordinanceCode, 'ordinanceCodeShort': m.ordinanceCodeShort},
                 {'dateFile': f.dateFile, 'seqNumber': f.seqNumber}) AS d
  FROM filings f
  JOIN form_master m ON f.formCode = m.formCode AND f.ordinanceCode = m.ordinanceCode
  GROUP BY f.docID
)
