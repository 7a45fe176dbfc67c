WITH sheets AS (
    SELECT site_id, string_split_regex(file_text, '\r\n|\n|\r') AS pieces,
           CASE WHEN len(pieces) > 1 AND pieces[-1] = '' THEN pieces[:-2] ELSE pieces END AS lines,
           E'<!-- CSS -->\n    <style>\n        ' || array_to_string(lines, E'\r\n        ')
               || E'\n    </style>\n    <!-- End CSS -->' AS fragment
    FROM site_files WHERE file_path = 'style.css' AND file_text IS NOT NULL
), pages AS (
    SELECT *, translate(file_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_path,
           '(?s)<!-- [Cc][Ss][Ss] -->.*?<!-- [Ee][Nn][Dd] [Cc][Ss][Ss] -->' AS block
    FROM site_files
    WHERE ends_with(folded_path, '.html') AND NOT contains(folded_path, '_layouts')
)
SELECT file_id, coalesce(regexp_replace(file_text, block, replace(fragment, '\', '\\'), 'g'), file_text) AS new_text,
       CASE WHEN fragment IS NULL OR file_text IS NULL THEN 0
            ELSE len(regexp_extract_all(file_text, block)) END::INT AS blocks,
       new_text IS DISTINCT FROM file_text AS changed
FROM pages LEFT JOIN sheets USING (site_id)
