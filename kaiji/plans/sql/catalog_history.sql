-- Versions of every listing: gaps and islands over the fetches of its day.
WITH items AS (
  SELECT fetchId, fetchedAt, listDate AS dateFile, unnest(json_extract(body, '$.results[*]')) AS item,
         generate_subscripts(json_extract(body, '$.results[*]'), 1) AS place
  FROM listing_days WHERE httpStatus = 200
),
flat AS (
  SELECT * FROM (SELECT fetchId, fetchedAt, place,
       {listing_columns}
  FROM items) WHERE docID IS NOT NULL AND seqNumber IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetchId, dateFile, seqNumber, docID ORDER BY place DESC) = 1
),
fetches AS (
  SELECT *, row_number() OVER w AS n, lead(fetchedAt) OVER w AS nextAt
  FROM (SELECT dateFile, fetchedAt, max(fetchId) AS fetchId FROM flat GROUP BY ALL)
  WINDOW w AS (PARTITION BY dateFile ORDER BY fetchedAt)
),
seen AS (
  SELECT flat.* EXCLUDE (place, fetchId), n, nextAt,
         n - row_number() OVER (PARTITION BY {content} ORDER BY n) AS island
  FROM flat JOIN fetches USING (dateFile, fetchedAt, fetchId)
)
SELECT {result}, min(fetchedAt) AS validFrom, arg_max({{'t': nextAt}}, n).t AS validTo
FROM seen GROUP BY {content}, island
