-- Page keys of every distinct landed page: crawl, zip code, property type
-- and page number from the URL, and whether the page carries a state script.
WITH pages AS (
    SELECT * FROM listing_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1
), params AS (
    SELECT page_id, crawl_id, fetched_at, html,
           CASE WHEN regexp_matches(url, '[?&]zipCodes=') THEN regexp_extract(url, '[?&]zipCodes=([^&#]*)', 1) END AS zip_code,
           CASE WHEN regexp_matches(url, '[?&]propertyType=') THEN regexp_extract(url, '[?&]propertyType=([^&#]*)', 1) END AS type_text,
           CASE WHEN regexp_matches(url, '[?&]page=') THEN regexp_extract(url, '[?&]page=([^&#]*)', 1) END AS page_text
    FROM pages
)
SELECT page_id, crawl_id, fetched_at, zip_code,
       CASE WHEN regexp_full_match(type_text, '[+-]?[0-9]+') THEN TRY_CAST(type_text AS INTEGER) END AS property_type,
       CASE WHEN regexp_full_match(page_text, '[+-]?[0-9]+') THEN TRY_CAST(page_text AS INTEGER) END AS page_no,
       coalesce(regexp_matches(html, '(?is)<script\b[^>]*?\sid\s*=\s*(?:"app-state"|''app-state''|app-state[\s/>])'), false) AS has_state
FROM params
