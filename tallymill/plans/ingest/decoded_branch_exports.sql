SELECT file_id, skip_rows,
       CASE lower(declared_encoding)
           WHEN 'utf-8' THEN TRY(decode(file_bytes))
           WHEN 'latin-1' THEN coalesce(array_to_string(
               [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')],
               ''), '')
       END AS text
FROM legacy_csv_files
