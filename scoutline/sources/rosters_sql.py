"""DuckDB SQL reference queries for the roster jobs. Tests compare job output against their results."""

RECORDS = r"""
SELECT file_path, line_no,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM roster_lines
WHERE file_path LIKE '%.csv' AND regexp_matches(line, '\S')
"""

ROSTER_SKIPPED_FILES = f"""
SELECT file_path,
       CASE WHEN min(line_no) > 1 THEN 'no header in line 1'
            WHEN max(len(fields)) > max(len(fields)) FILTER (line_no = 1) THEN 'a line has more fields than the header'
       END AS reason,
       count(*) FILTER (line_no > 1) AS data_lines
FROM ({RECORDS})
GROUP BY file_path
HAVING reason IS NOT NULL
"""

ROSTER_SCAN = rf"""
WITH records AS ({RECORDS}),
cells AS (
    SELECT file_path, line_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS text
    FROM records ANTI JOIN ({ROSTER_SKIPPED_FILES}) USING (file_path)),
named AS (
    SELECT file_path, cell.line_no, lower(trim(header.text)) AS name, nullif(cell.text, '') AS text,
           CASE WHEN regexp_full_match(trim(cell.text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trim(cell.text) AS DOUBLE) END AS number
    FROM cells AS cell JOIN cells AS header USING (file_path, place)
    WHERE cell.line_no > 1 AND header.line_no = 1)
SELECT file_path, line_no,
       any_value(text) FILTER (name IN ('channel_id', 'channelid')) AS channel_id,
       any_value(text) FILTER (name = 'title') AS title,
       any_value(text) FILTER (name = 'country') AS country,
       try_cast(any_value(text) FILTER (name = 'publishedat') AS TIMESTAMPTZ) AS published_at,
       any_value(number) FILTER (name = 'subscribercount') AS subscriber_count,
       any_value(number) FILTER (name = 'viewcount') AS view_count,
       any_value(number) FILTER (name = 'videocount') AS video_count
FROM named
GROUP BY file_path, line_no
"""

ROSTER_CATALOG = rf"""
SELECT * EXCLUDE (file_path, line_no),
       regexp_extract(file_path, '([^/]*)\.csv$', 1) AS source_file,
       CASE WHEN source_file IN ('Finance', 'Investment', 'Money', 'crypto') THEN 'finance'
            WHEN source_file IN ('health', 'oral_health', 'physio') THEN 'health'
            WHEN source_file IN ('motivation', 'self-improvement', 'vlogs') THEN 'lifestyle'
            ELSE lower(source_file) END AS niche
FROM ({ROSTER_SCAN})
WHERE channel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY file_path, line_no) = 1
"""

ROSTER_IDS_BY_NICHE = (
    f"SELECT channel_id, source_file FROM ({ROSTER_CATALOG}) WHERE niche = 'finance'"
)

ROSTER_MICRO_CREATORS = f"""
SELECT channel_id, title, niche, subscriber_count, count(*) OVER (PARTITION BY niche) AS niche_channels
FROM ({ROSTER_CATALOG})
WHERE subscriber_count BETWEEN 5000 AND 100000
"""

ROSTER_SUMMARY = f"""
SELECT CASE WHEN niche IS NOT NULL THEN 'niche' WHEN source_file IS NOT NULL THEN 'source_file' ELSE 'all' END AS scope,
       coalesce(niche, source_file, '') AS name,
       count(*) AS channels,
       4 * count(*) AS estimated_cost,
       trunc(min(subscriber_count))::BIGINT AS min_subscribers,
       trunc(max(subscriber_count))::BIGINT AS max_subscribers,
       trunc(avg(subscriber_count))::BIGINT AS mean_subscribers,
       trunc(median(subscriber_count))::BIGINT AS median_subscribers
FROM ({ROSTER_CATALOG})
GROUP BY GROUPING SETS ((), (niche), (source_file))
HAVING count(*) > 0
"""
