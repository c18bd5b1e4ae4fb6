-- well_formed_urls: every trimmed URL of player_rows that is a well-formed HTTP(S) URL.
-- A URL is cut into scheme, host, port and what follows, and each part is checked by itself.
SELECT url
FROM (
  SELECT url, scheme, after,
    split_part(address, ':', 1) AS host,
    substr(address, length(split_part(address, ':', 1)) + 1) AS port
  FROM (
    SELECT url,
      lower(split_part(url, '://', 1)) AS scheme,
      regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?\n]*') AS address,
      -- One line break at the very end is allowed.
      regexp_replace(substr(url, strpos(url, '://') + 3 + length(address)), '\n$', '') AS after
    FROM (SELECT DISTINCT trim(unnest([profile_url, picture_url, team_profile_url, team_picture_url]), ' ') AS url FROM player_rows)
    WHERE contains(url, '://')
  )
)
WHERE scheme IN ('http', 'https')
  AND (port = '' OR regexp_matches(port, '^:[0-9]+$'))
  AND (after IN ('', '/') OR (length(after) > 1 AND NOT regexp_matches(after, '[ \t\n\x0B\f\r]')))
  AND (
    lower(host) = 'localhost'
    OR (len(string_split(host, '.')) = 4 AND len(list_filter(string_split(host, '.'), lambda part: NOT regexp_matches(part, '^[0-9]{1,3}$'))) = 0)
    -- Labels of a name: the last one is the top-level domain, and an empty one after it comes from a final dot.
    OR (
      regexp_matches(list_last(string_split(regexp_replace(host, '\.$', ''), '.')), '^[A-Za-z]{2,6}$')
      AND len(string_split(regexp_replace(host, '\.$', ''), '.')) > 1
      AND len(list_filter(string_split(regexp_replace(host, '\.$', ''), '.'),
        lambda part: NOT regexp_matches(part, '^[A-Za-z0-9-]{1,63}$') OR starts_with(part, '-') OR ends_with(part, '-'))) = 0
    )
  )
