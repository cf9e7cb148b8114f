-- Every ordered pair of videos with a common viewer.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS viewers
    FROM (SELECT DISTINCT video_id, user_id FROM raw_events WHERE event_type = 'view' AND user_id <> '')
)
SELECT a.video_id, b.video_id AS other_video_id, count(*) AS shared_viewers,
       count(*) / (a.viewers + b.viewers - count(*)) AS similarity, least(a.viewers, b.viewers) AS fewer_viewers
FROM members a JOIN members b ON a.user_id = b.user_id AND a.video_id <> b.video_id
GROUP BY a.video_id, b.video_id, a.viewers, b.viewers
