-- Distinct landed pages whose zipCodes parameter is a zip code on the
-- regular crawl list of the postal dimension.
WITH pages AS (
    SELECT page_id, any_value(crawl_id) AS crawl_id, any_value(url) AS url
    FROM listing_pages GROUP BY page_id
)
SELECT p.page_id, p.crawl_id, regexp_extract(p.url, '[?&]zipCodes=([^&#]*)', 1) AS zip_code
FROM pages p
JOIN postal_areas a
  ON a.active AND regexp_matches(p.url, '[?&]zipCodes=')
 AND regexp_extract(p.url, '[?&]zipCodes=([^&#]*)', 1) = CAST(a.zip_code AS VARCHAR)
