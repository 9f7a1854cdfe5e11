"""DuckDB reference queries that the tests use to verify the profiling jobs."""

VIDEO_CATEGORY_NAMES = """
SELECT video_id, channel_id, category_id,
       CASE category_id
           WHEN '1' THEN 'Film & Animation' WHEN '2' THEN 'Autos & Vehicles' WHEN '10' THEN 'Music'
           WHEN '15' THEN 'Pets & Animals' WHEN '17' THEN 'Sports' WHEN '19' THEN 'Travel & Events'
           WHEN '20' THEN 'Gaming' WHEN '22' THEN 'People & Blogs' WHEN '23' THEN 'Comedy'
           WHEN '24' THEN 'Entertainment' WHEN '25' THEN 'News & Politics' WHEN '26' THEN 'Howto & Style'
           WHEN '27' THEN 'Education' WHEN '28' THEN 'Science & Technology' WHEN '29' THEN 'Nonprofits & Activism'
           ELSE 'Unknown' END AS category_name
FROM videos
"""

STORED_TABLE_AUDIT = """
SELECT 'video_without_id' AS check_name, count(*) - count(video_id) AS failing, count(*) AS checked FROM videos
UNION ALL SELECT 'video_without_channel', count(*) - count(channel_id), count(*) FROM videos
UNION ALL SELECT 'orphan_video', count(channel_id) FILTER (channel_id NOT IN (SELECT channel_id FROM channels)),
                 count(*) FROM videos
UNION ALL SELECT 'video_without_date', count(*) - count(published_at), count(*) FROM videos
UNION ALL SELECT 'video_missing_count', count(*) - count(view_count + like_count + comment_count), count(*) FROM videos
UNION ALL SELECT 'repeated_video', count(video_id) - count(DISTINCT video_id), count(*) FROM videos
UNION ALL SELECT 'channel_without_videos', count(*) - count(has_videos), count(*)
          FROM channels LEFT JOIN (SELECT DISTINCT channel_id, true AS has_videos FROM videos) USING (channel_id)
UNION ALL SELECT 'channel_missing_subscribers', count(*) - count(subscriber_count), count(*) FROM channels
"""

COLLECTION_SUMMARY = """
WITH video_counts AS (
    SELECT 'all' AS scope, '' AS niche, count(*) AS video_rows FROM videos
    UNION ALL SELECT 'niche', niche, count(*) FROM videos JOIN channels USING (channel_id) GROUP BY niche),
groups AS (
    SELECT 'all' AS scope, '' AS niche, count(*) AS channel_rows, list(subscriber_count) AS sizes FROM channels
    UNION ALL SELECT 'niche', niche, count(*), list(subscriber_count) FROM channels WHERE niche NOTNULL GROUP BY niche)
SELECT scope, niche, channel_rows AS channels, coalesce(video_rows, 0) AS videos,
       coalesce(video_rows, 0) / greatest(channel_rows, 1) AS videos_per_channel,
       list_min(sizes) AS min_subscribers, list_max(sizes) AS max_subscribers, list_median(sizes) AS median_subscribers
FROM groups LEFT JOIN video_counts USING (scope, niche)
"""

SUBSCRIBER_PROFILE = """
SELECT count(size) AS channels, avg(size) AS mean, stddev_samp(size) AS std, min(size) AS minimum,
       quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50, quantile_cont(size, 0.75) AS q75,
       max(size) AS maximum
FROM (SELECT subscriber_count::DOUBLE AS size FROM channels)
"""

SUBSCRIBER_HISTOGRAM = """
WITH sizes AS (SELECT log10(subscriber_count + 1) AS size FROM channels WHERE subscriber_count IS NOT NULL),
bins AS (
    SELECT min(size) - if(min(size) = max(size), 0.5, 0) AS lo, max(size) + if(min(size) = max(size), 0.5, 0) AS hi,
           unnest(range(30))::INTEGER AS bin
    FROM sizes HAVING count(*) > 0)
SELECT bin, lo + bin * (hi - lo) / 30 AS lower_edge, lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
       (SELECT count(*) FROM sizes WHERE least(floor((size - lo) / (hi - lo) * 30), 29) = bin) AS channels
FROM bins
"""

FEATURE_SUMMARY = """
SELECT count(*) AS creators, avg(avg_engagement_rate) AS mean_engagement_rate,
       avg(subscriber_view_ratio) AS mean_subscriber_view_ratio, avg(posts_per_week) AS mean_posts_per_week
FROM creator_catalog
"""

VALUE_DISTRIBUTIONS = """
SELECT column_name, value, count(*) AS creators, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (SELECT unnest(['size_band', 'er_band', 'match_quality', 'roi_band']) AS column_name,
             unnest([size_band, er_band, match_quality::VARCHAR, roi_band::VARCHAR]) AS value
      FROM creator_catalog)
WHERE value IS NOT NULL
GROUP BY column_name, value
"""
