"""DuckDB reference query that the tests use to verify the basket comparison job."""

from scoutline.operators.scoring_sql import SCORE_CREATORS
from scoutline.plans.serving_sql import CLEAN_CATALOG

MICRO_BASKETS_VS_MEGA = f"""
WITH creators AS MATERIALIZED (
    SELECT channel_id, servable.niche, servable.size_band, servable.subscriber_count AS subscribers,
           servable.avg_views AS views, coalesce(avg_likes, 0) + coalesce(avg_comments, 0) AS reactions, match_score
    FROM ({CLEAN_CATALOG}) AS servable JOIN creator_catalog USING (channel_id)
    JOIN ({SCORE_CREATORS}) USING (channel_id)),
micros AS (
    SELECT *, sum(subscribers) OVER (PARTITION BY niche ORDER BY match_score DESC, channel_id) AS audience
    FROM creators WHERE size_band = 'micro')
SELECT mega.channel_id, mega.niche, mega.subscribers AS mega_subscribers, mega.views AS mega_views,
       mega.reactions AS mega_reactions, count(micro.channel_id) AS basket_creators,
       coalesce(sum(micro.subscribers), 0)::BIGINT AS basket_subscribers, coalesce(sum(micro.views), 0) AS basket_views,
       coalesce(sum(micro.reactions), 0) AS basket_reactions,
       basket_reactions / nullif(mega.reactions, 0) AS reaction_ratio
FROM creators AS mega LEFT JOIN micros AS micro ON micro.niche = mega.niche AND audience <= mega.subscribers
WHERE mega.size_band = 'mega'
GROUP BY mega.channel_id, mega.niche, mega.subscribers, mega.views, mega.reactions
"""
