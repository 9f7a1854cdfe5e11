"""DuckDB SQL reference queries for the API response jobs. Tests compare job output against their results."""

DOCUMENTS = """
SELECT *, CASE WHEN json_type(document, '$.items') = 'ARRAY' THEN json_extract(document, '$.items[*]') END AS items
FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS document FROM api_responses)
"""

IS_VALID_CHANNEL = r"""
    regexp_full_match(coalesce(item ->> '$.statistics.subscriberCount', '0'), '\d+')
    AND regexp_full_match(coalesce(item ->> '$.statistics.viewCount', '0'), '\d+')
    AND regexp_full_match(coalesce(item ->> '$.statistics.videoCount', '0'), '\d+')
"""

IS_VALID_VIDEO = r"""
    (item ->> '$.id') IS NOT NULL
    AND regexp_full_match(coalesce(item ->> '$.statistics.viewCount', '0'), '\d+')
    AND regexp_full_match(coalesce(item ->> '$.statistics.likeCount', '0'), '\d+')
    AND regexp_full_match(coalesce(item ->> '$.statistics.commentCount', '0'), '\d+')
"""

RESPONSE_AUDIT = f"""
SELECT endpoint,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_exists(document, '$.error') THEN 'error'
            WHEN coalesce(len(items), 0) = 0 THEN 'empty'
            WHEN endpoint = 'channels' AND false IN [{IS_VALID_CHANNEL} FOR item IN items[1:1]] THEN 'invalid'
            WHEN endpoint = 'videos' AND false IN [{IS_VALID_VIDEO} FOR item IN items] THEN 'invalid'
            ELSE 'ok' END AS outcome,
       count(*) AS deliveries,
       count(DISTINCT response_id) AS responses,
       count(DISTINCT request_key) AS request_keys
FROM ({DOCUMENTS})
GROUP BY ALL
"""

CHANNEL_OBSERVATIONS = f"""
SELECT request_key AS channel_id,
       item ->> '$.snippet.title' AS title,
       coalesce(item ->> '$.snippet.description', '') AS description,
       coalesce(item ->> '$.snippet.customUrl', '') AS custom_url,
       coalesce(item ->> '$.snippet.country', 'Unknown') AS country,
       try_cast(item ->> '$.snippet.publishedAt' AS TIMESTAMPTZ) AS created_at,
       try_cast(coalesce(item ->> '$.statistics.subscriberCount', '0') AS BIGINT) AS subscriber_count,
       try_cast(coalesce(item ->> '$.statistics.viewCount', '0') AS BIGINT) AS total_views,
       try_cast(coalesce(item ->> '$.statistics.videoCount', '0') AS BIGINT) AS video_count,
       item, fetched_at, response_id
FROM (SELECT *, items[1] AS item FROM ({DOCUMENTS}) WHERE endpoint = 'channels' AND len(items) > 0)
WHERE {IS_VALID_CHANNEL}
"""

CHANNELS_WITH_PLAYLISTS = f"""
SELECT * EXCLUDE (item, fetched_at, response_id)
         REPLACE (coalesce(title, '') AS title, left(description, 500) AS description),
       coalesce((item ->> '$.statistics.hiddenSubscriberCount') = 'true', false) AS hidden_subscriber_count,
       coalesce(item ->> '$.brandingSettings.channel.keywords', '') AS keywords,
       fetched_at AS collected_at,
       item ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist_id
FROM ({CHANNEL_OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

FLATTEN_CHANNELS = f"SELECT * EXCLUDE (playlist_id) FROM ({CHANNELS_WITH_PLAYLISTS})"

FLATTEN_CHANNELS_ONLINE = f"""
SELECT channel_id, title, subscriber_count, total_views, video_count, country, description, created_at, custom_url,
       coalesce(nullif(item ->> '$.snippet.thumbnails.default.url', ''),
                nullif(item ->> '$.snippet.thumbnails.medium.url', ''),
                item ->> '$.snippet.thumbnails.high.url', '') AS thumbnail
FROM ({CHANNEL_OBSERVATIONS})
WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

VIDEO_OBSERVATIONS = f"""
SELECT DISTINCT response_id, item_no::INTEGER AS item_no, item ->> '$.id' AS video_id, request_key AS channel_id,
       coalesce(item ->> '$.snippet.title', '') AS title,
       left(coalesce(item ->> '$.snippet.description', ''), 300) AS description,
       try_cast(item ->> '$.snippet.publishedAt' AS TIMESTAMPTZ) AS published_at,
       coalesce(item ->> '$.snippet.categoryId', '') AS category_id,
       json_extract_string(item, '$.snippet.tags[*]')[1:10] AS tags,
       coalesce(item ->> '$.contentDetails.duration', '') AS duration,
       coalesce(item ->> '$.contentDetails.definition', '') AS definition,
       try_cast(coalesce(item ->> '$.statistics.viewCount', '0') AS BIGINT) AS view_count,
       try_cast(coalesce(item ->> '$.statistics.likeCount', '0') AS BIGINT) AS like_count,
       try_cast(coalesce(item ->> '$.statistics.commentCount', '0') AS BIGINT) AS comment_count,
       fetched_at AS collected_at
FROM (SELECT response_id, request_key, fetched_at, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
      FROM ({DOCUMENTS})
      WHERE endpoint = 'videos' AND false NOT IN [{IS_VALID_VIDEO} FOR item IN items])
"""

FLATTEN_VIDEOS = f"""
SELECT * EXCLUDE (response_id, item_no)
FROM ({VIDEO_OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY channel_id, video_id ORDER BY collected_at DESC, response_id DESC, item_no) = 1
"""

FLATTEN_VIDEOS_ONLINE = f"""
SELECT video_id, channel_id, title, published_at, view_count, like_count, comment_count
FROM ({FLATTEN_VIDEOS})
WHERE title <> '' AND published_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY published_at DESC, video_id) <= 30
"""

PLAYLIST_CHAINS = f"""
WITH RECURSIVE playlist_pages AS MATERIALIZED (
    SELECT request_key AS playlist_id, page_token, document ->> '$.nextPageToken' AS next_token, items
    FROM ({DOCUMENTS})
    WHERE endpoint = 'playlist_items' AND items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_key, page_token ORDER BY fetched_at DESC, response_id DESC) = 1),
chain AS (
    SELECT playlist_id, [page_token] AS visited, next_token, items FROM playlist_pages WHERE page_token = ''
    UNION ALL
    SELECT playlist_id, visited || [page_token], page.next_token, page.items
    FROM chain JOIN playlist_pages AS page USING (playlist_id)
    WHERE page_token = chain.next_token AND page_token NOT IN visited)
FROM chain
"""

PLAYLIST_ENTRIES = f"""
SELECT playlist_id, (row_number() OVER (PARTITION BY playlist_id ORDER BY page_no, place))::INTEGER AS position,
       page_no, item ->> '$.contentDetails.videoId' AS video_id
FROM (SELECT playlist_id, len(visited)::INTEGER AS page_no,
             generate_subscripts(items, 1) AS place, unnest(items) AS item
      FROM ({PLAYLIST_CHAINS}))
"""

RESOLVE_UPLOADS = f"""
SELECT channel_id, video_id, playlist_id, min(position) AS position, published_at, view_count, like_count, comment_count
FROM ({CHANNELS_WITH_PLAYLISTS})
JOIN ({PLAYLIST_ENTRIES}) USING (playlist_id)
JOIN ({FLATTEN_VIDEOS}) USING (channel_id, video_id)
WHERE position <= 30
GROUP BY ALL
"""

QUOTA_USAGE = f"""
SELECT strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d') AS day, count(*) AS calls,
       count(*) FILTER (has_failed) AS failed_calls,
       sum(CASE WHEN has_failed THEN 0 WHEN endpoint = 'search' THEN 100 ELSE 1 END)::BIGINT AS units,
       10000 - units AS remaining_units, units > 9000 AS near_limit
FROM (SELECT DISTINCT response_id, endpoint, fetched_at,
             json_type(document) IS DISTINCT FROM 'OBJECT' OR json_exists(document, '$.error') AS has_failed
      FROM ({DOCUMENTS}))
GROUP BY day
"""
