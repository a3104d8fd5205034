WITH items AS (
  SELECT response_id, fetched_at, unnest(range(0, CAST(json_array_length(body, '$.segments') AS BIGINT))) AS i,
         unnest(CAST(json_extract(body, '$.segments') AS JSON[])) AS item
  FROM service_listings WHERE json_type(body, '$.segments') = 'ARRAY'
),
states AS (
  SELECT CAST(item->>'$.id' AS BIGINT) AS segment_id, fetched_at,
         {list_id: item->>'$.list_id', name: item->>'$.name', member_count: CAST(item->>'$.member_count' AS BIGINT)} AS state
  FROM items WHERE item->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item->>'$.id', fetched_at ORDER BY response_id DESC, i DESC) = 1
),
versions AS (
  SELECT * FROM states
  QUALIFY lag(state) OVER (PARTITION BY segment_id ORDER BY fetched_at) IS DISTINCT FROM state
)
SELECT segment_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY segment_id ORDER BY fetched_at) AS valid_to,
       state.list_id, state.name, state.member_count
FROM versions
