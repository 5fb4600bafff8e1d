-- The four daily reports, in Spark SQL over views of the star tables.

-- Daily active users.
SELECT date, COUNT(DISTINCT user_id) AS dau
FROM fact_event
GROUP BY date
ORDER BY date;

-- The three most frequent event types of each day.
WITH counted AS (
  SELECT date, event_type, COUNT(*) AS cnt FROM fact_event GROUP BY ALL
),

ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY cnt DESC, event_type NULLS LAST) AS place FROM counted
)

SELECT date, event_type, cnt FROM ranked WHERE place <= 3 ORDER BY date, place;

-- Users of each day who are active again exactly seven days later.
WITH active AS (
  SELECT date, user_id, COUNT(*) OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN 7 FOLLOWING AND 7 FOLLOWING) AS again
  FROM (SELECT DISTINCT date, user_id FROM fact_event)
),
counted AS (
  SELECT date AS day0, COUNT_IF(again > 0 AND user_id IS NOT NULL) AS retained, COUNT(user_id) AS cohort FROM active GROUP BY date
)
SELECT day0, retained, cohort, ((20000 * retained + cohort) DIV NULLIF(2 * cohort, 0)) * 0.01 AS retention_pct
FROM counted
ORDER BY day0;

-- Sessions that hold a view, an add-to-cart and a purchase, in any order; the rates may exceed 100 %.
WITH steps AS (
  SELECT COLLECT_SET(event_type) AS types FROM fact_event GROUP BY session_id
),
counted AS (
  SELECT SUM(INT(ARRAY_CONTAINS(types, 'view'))) AS views,
         SUM(INT(ARRAY_CONTAINS(types, 'add_to_cart'))) AS carts,
         SUM(INT(ARRAY_CONTAINS(types, 'purchase'))) AS purchases
  FROM steps
)
SELECT views, carts, purchases,
       ((20000 * carts + views) DIV NULLIF(2 * views, 0)) * 0.01 AS view_to_cart_pct,
       ((20000 * purchases + carts) DIV NULLIF(2 * carts, 0)) * 0.01 AS cart_to_purchase_pct
FROM counted;
