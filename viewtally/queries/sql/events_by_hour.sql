-- uses: flat_events
SELECT *, hour_start AS period FROM flat_events
