SELECT p.file_id, coalesce(nullif(c.front_matter.lang, ''), 'en-US') AS lang,
       coalesce(nullif(c.front_matter.title, ''), p.site_name) AS site_title,
       concat('<small>', strftime(p.front_matter.post_date, '%-d %B %Y'), E'</small>\n<h1>', p.front_matter.title,
              E'</h1>\n\n', p.file_text, E'\n\n',
              CASE WHEN p.front_matter.tags IS NOT NULL THEN concat(
                  E'\n  <small>tags: <em>',
                  array_to_string(list_transform(p.front_matter.tags, lambda t: coalesce(t, '')), '</em> - <em>'),
                  E'</em></small>\n') END,
              E'\n') AS article_html
FROM site_files p LEFT JOIN site_files c ON c.site_id = p.site_id AND c.file_path = '_config.yml'
WHERE p.front_matter.layout = 'post'
