WITH envelopes AS (
    SELECT response_id, TRY_CAST(body AS JSON) ->> 'status' AS status,
           json_extract(TRY_CAST(body AS JSON), '$.data[*]') AS items
    FROM api_responses
),
elements AS (
    SELECT response_id, status, generate_subscripts(items, 1) AS record_no, unnest(items) AS item
    FROM envelopes
)
SELECT response_id, record_no, city, sales, status FROM {{typed_outlet_records}}
