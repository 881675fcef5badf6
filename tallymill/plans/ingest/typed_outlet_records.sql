-- The relation elements with the members of its JSON column item as typed columns.
SELECT * EXCLUDE (item), item ->> 'city' AS city,
       CASE WHEN json_type(item, 'sales') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND TRY_CAST(item ->> 'sales' AS DOUBLE) % 1 = 0
            THEN TRY_CAST(item ->> 'sales' AS BIGINT) END AS sales,
       item ->> 'region' AS region,
       if(json_type(item, 'active') = 'BOOLEAN', (item ->> 'active') = 'true', NULL) AS active
FROM elements
