-- uses: hourly_metrics
SELECT *, TIMESTAMP '2024-03-15 00:00:00' AS written_at FROM hourly_metrics
