"""DuckDB reference queries for the preparation jobs. The tests compare job output against them."""

from scoutline.schemas import FEATURES, TEXT_FEATURES

ENCODE_CATEGORIES = """
SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code
FROM (SELECT DISTINCT feature, coalesce(value, 'nan') AS category
      FROM (SELECT unnest(['country', 'niche', 'size_band', 'er_band']) AS feature,
                   unnest([country, niche, size_band, er_band]) AS value
            FROM creator_catalog))
"""

RANKED_FEATURES = ", ".join(
    (
        f"(dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1)::DOUBLE AS {name}"
        if name in TEXT_FEATURES
        else f"coalesce({name}, 0)::DOUBLE AS {name}"
    )
    for name in FEATURES
)

TRAINING_MATRIX = f"SELECT channel_id, {RANKED_FEATURES}, match_quality, roi_band FROM creator_catalog"

CLASS_WEIGHTS = """
SELECT 'match_quality' AS target, match_quality AS label, count(*) AS creators,
       creators / sum(creators) OVER () AS share,
       if(label = 0, 1, (SELECT count(*) FROM creator_catalog WHERE match_quality = 0) / creators) AS weight
FROM creator_catalog WHERE match_quality IS NOT NULL GROUP BY match_quality
UNION ALL
SELECT 'roi_band', roi_band, count(*) AS creators, creators / sum(creators) OVER (),
       sum(creators) OVER () / (count(*) OVER () * creators)
FROM creator_catalog WHERE roi_band IS NOT NULL GROUP BY roi_band
"""
