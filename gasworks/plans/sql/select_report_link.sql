WITH p AS (SELECT page_id, url,
    regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<script\b.*?</script\s*>', '', 'g') AS h FROM landing_pages),
a AS (SELECT page_id, url, unnest(regexp_extract_all(h, '(?is)<a\b[^>]*>.*?</a>')) AS a, generate_subscripts(regexp_extract_all(h, '(?is)<a\b[^>]*>.*?</a>'), 1) AS pos FROM p),
b AS (SELECT *, CASE WHEN regexp_matches(a, '(?is)^<a\b[^>]*?\bhref\s*=\s*"([^"]*)"') THEN regexp_extract(a, '(?is)^<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1)
          WHEN regexp_matches(a, '(?is)^<a\b[^>]*?\bhref\s*=\s*''([^'']*)''') THEN regexp_extract(a, '(?is)^<a\b[^>]*?\bhref\s*=\s*''([^'']*)''', 1) END AS raw_href,
        array_to_string(list_filter(list_transform(regexp_split_to_array(regexp_extract(a, '(?is)^<a\b[^>]*>(.*)</a>$', 1), '<[^>]*>'),
          lambda t: trim(replace(replace(replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'))), lambda t: t <> ''), '') AS text FROM a),
c AS (SELECT page_id, url, pos, replace(replace(replace(replace(replace(replace(replace(raw_href, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&') AS href, text FROM b WHERE raw_href IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY length(href), pos) AS rn FROM c
      WHERE contains(href, 'static-files') AND contains(text, 'New Report') AND NOT contains(text, '2013')
        AND NOT contains(text, '2011') AND NOT contains(text, '2000'))
SELECT lp.page_id, CASE WHEN k.href IS NULL THEN NULL WHEN starts_with(k.href, 'http') THEN k.href
    ELSE regexp_extract(lp.url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || k.href END AS link,
  CASE WHEN k.href IS NULL THEN 'no_match' ELSE 'ok' END AS status
FROM landing_pages lp LEFT JOIN k ON k.page_id = lp.page_id AND k.rn = 1
