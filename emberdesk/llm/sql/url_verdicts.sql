WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), written AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), canonical AS (
    SELECT page_id,
           trim(lower(url_decode(regexp_replace(host, '(?s)^.*@|:[0-9]*$', '', 'g'))), '.') AS host,
           list_reduce(segments, lambda so_far, segment:
               CASE WHEN segment = '..' THEN regexp_replace(so_far, '/[^/]*$', '')
                    WHEN segment IN ('', '.') THEN so_far
                    ELSE so_far || '/' || segment END
           ) || if(segments[-1] IN ('', '.', '..'), '/', '') AS path
    FROM (SELECT page_id, host, string_split(url_decode(path), '/') AS segments FROM written)
), sites AS (
    SELECT page_id, is_canonical, rule_host || rule_path AS site, verdict AS site_verdict
    FROM (SELECT *, false AS is_canonical FROM written UNION ALL SELECT *, true FROM canonical)
    JOIN rules
        ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY is_canonical, length(site) DESC) = 1
), kinds AS (
    SELECT page_id,
           CASE WHEN regexp_matches(host, '(^|[.-])(adult|escort|porn|xxx)[.-]') THEN 'adult'
                WHEN regexp_matches(host, '(^|[.-])(bets|betting|casino|poker)[.-]') THEN 'gambling'
                WHEN regexp_matches(host, '(^|[.-])(ads|pills|spam|viagra)[.-]') THEN 'spam'
                WHEN regexp_matches(path, '\.(apk|dmg|exe|gif|iso|jpg|mp3|mp4|png|zip)$') THEN 'binary'
           END AS unwanted
    FROM canonical
)
SELECT page_id, host, path, if(is_canonical, NULL, site) AS rule,
       coalesce(site_verdict, if(unwanted IS NULL, 'allow', 'block')) AS verdict,
       coalesce(site, unwanted) AS reason
FROM written
JOIN kinds USING (page_id)
LEFT JOIN sites USING (page_id)
