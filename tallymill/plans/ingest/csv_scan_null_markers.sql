WITH files AS {{decoded_branch_exports}},
markers AS (SELECT ['NA', 'N/A', 'missing', '-'])
SELECT * EXCLUDE (record_no) FROM {{typed_shop_records}}
