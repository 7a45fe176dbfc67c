SELECT file_id, site_id, file_path, string_split(file_path, '/')[-1] AS file_name, file_text
FROM (
    SELECT *, translate(file_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_path
    FROM site_files
)
WHERE ends_with(folded_path, '.html') AND NOT contains(folded_path, '_layouts')
