SELECT file_id, site_id, file_path, contains(folded_text, '<!-- css -->') IS TRUE AS has_start,
       contains(folded_text, '<!-- end css -->') IS TRUE AS has_end
FROM (
    SELECT *, translate(file_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_path,
           translate(file_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_text
    FROM site_files
)
WHERE ends_with(folded_path, '.html') AND NOT contains(folded_path, '_layouts') AND NOT (has_start AND has_end)
