-- uses: events_by_hour as measured, standard_metrics
SELECT * RENAME (period AS hour_start) FROM standard_metrics
