-- uses: audience_pairs
SELECT video_id, (row_number() OVER (PARTITION BY video_id ORDER BY similarity DESC, other_video_id))::INT AS rank,
       other_video_id, shared_viewers, similarity
FROM audience_pairs
WHERE shared_viewers >= 2
QUALIFY rank <= 10
