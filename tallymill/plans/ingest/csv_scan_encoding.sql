SELECT file_id, if(text IS NULL, 'encoding_error', 'ok') AS status,
       len([line FOR line IN regexp_split_to_array(text, '\r?\n')[skip_rows + 2:] IF line <> ''])
           AS record_count,
       len(regexp_extract_all(text, '[^\x00-\x7F]')) AS non_ascii_chars
FROM {{decoded_branch_exports}}
