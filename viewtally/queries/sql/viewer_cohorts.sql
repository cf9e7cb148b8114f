-- uses: flat_events
WITH users AS (
    SELECT user_id, min(event_date) AS cohort_date, count(*) OVER (PARTITION BY min(event_date)) AS cohort_users
    FROM flat_events
    WHERE user_id <> ''
    GROUP BY user_id
)
SELECT cohort_date, (event_date - cohort_date)::INT AS day_offset, count(DISTINCT user_id) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM flat_events JOIN users USING (user_id)
GROUP BY 1, 2, 4
