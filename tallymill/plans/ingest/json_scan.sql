WITH elements AS (
    SELECT file_id, unnest(json_extract(TRY_CAST(file_text AS JSON), '$[*]')) AS item
    FROM city_json_files
)
SELECT * FROM {{typed_outlet_records}}
