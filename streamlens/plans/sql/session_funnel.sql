-- uses: whole_sessions
WITH progress AS (
    SELECT first_site AS site, list_transform(urls, lambda url: split_part(url, '?', 1)) AS paths,
           paths[list_position(paths, '/cart'):] AS from_cart,
           from_cart[list_position(from_cart, '/checkout'):] AS from_checkout
    FROM whole_sessions
)
SELECT site, count(*) AS sessions, count(from_cart) AS cart, count(from_checkout) AS checkout,
       count(*) FILTER (list_contains(from_checkout, '/checkout/done')) AS done
FROM progress
GROUP BY site
