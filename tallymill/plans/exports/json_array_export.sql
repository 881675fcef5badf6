SELECT * FROM {{json_export}}
