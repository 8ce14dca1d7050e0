WITH t AS (SELECT snapshot_date, video_id, sum(views) AS views, max(brand_id) AS brand FROM yt_traffic_sources GROUP BY ALL),
r AS (SELECT snapshot_date, video_id, max(views) AS views, max(brand_id) AS brand FROM yt_video_retention GROUP BY ALL),
brands AS (
  SELECT video_id, max(brand) AS brand_id
  FROM (SELECT video_id, brand FROM t UNION ALL SELECT video_id, brand FROM r) GROUP BY video_id),
missing AS (
  SELECT video_id, snapshot_date, 'traffic' AS feed, views FROM r ANTI JOIN t USING (video_id, snapshot_date) WHERE views > 0
  UNION ALL
  SELECT video_id, snapshot_date, 'retention', views FROM t ANTI JOIN r USING (video_id, snapshot_date) WHERE views > 0),
days AS (
  SELECT brand_id, feed, snapshot_date, count(*) AS clip_days, sum(views) AS views
  FROM missing JOIN brands USING (video_id) GROUP BY ALL),
marked AS (
  SELECT *, snapshot_date - 1 IS DISTINCT FROM lag(snapshot_date) OVER w AS starts FROM days
  WINDOW w AS (PARTITION BY brand_id, feed ORDER BY snapshot_date)),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY brand_id, feed ORDER BY snapshot_date) AS run FROM marked),
cut AS (
  SELECT *, (snapshot_date - min(snapshot_date) OVER (PARTITION BY brand_id, feed, run)) // 30 AS part FROM numbered)
SELECT brand_id, feed, min(snapshot_date) AS window_start, max(snapshot_date) AS window_end,
       sum(clip_days)::BIGINT AS missing_clip_days, sum(views)::BIGINT AS known_views
FROM cut GROUP BY brand_id, feed, run, part
