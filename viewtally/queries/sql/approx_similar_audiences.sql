-- uses: audience_pairs
SELECT video_id AS video_a, other_video_id AS video_b, shared_viewers, similarity
FROM audience_pairs
WHERE video_id < other_video_id AND fewer_viewers >= 10 AND similarity >= 0.3
