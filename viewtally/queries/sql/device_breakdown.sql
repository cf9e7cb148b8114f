SELECT video_id,
       coalesce([{'name': e.key, 'events': e.value::BIGINT} FOR e IN map_entries(histogram(device_type))], [])
           AS device_breakdown
FROM raw_events
GROUP BY 1
