WITH items AS (
  SELECT response_id, fetched_at, kind, unnest(range(0, CAST(json_array_length(body, '$.' || kind) AS BIGINT))) AS i,
         unnest(CAST(json_extract(body, '$.' || kind) AS JSON[])) AS item
  FROM service_listings, (VALUES ('lists'), ('segments')) k(kind)
  WHERE json_type(body, '$.' || kind) = 'ARRAY'
),
latest AS (
  SELECT * FROM items
  QUALIFY row_number() OVER (PARTITION BY kind, item->>'$.id' ORDER BY fetched_at DESC, response_id DESC, i DESC) = 1
)
SELECT CAST(s.item->>'$.id' AS BIGINT) AS segment_id, s.item->>'$.list_id' AS list_id, a.item->>'$.name' AS list_name,
       s.item->>'$.name' AS name, CAST(s.item->>'$.member_count' AS BIGINT) AS member_count, s.fetched_at
FROM latest s LEFT JOIN latest a ON a.kind = 'lists' AND a.item->>'$.id' = s.item->>'$.list_id'
WHERE s.kind = 'segments'
