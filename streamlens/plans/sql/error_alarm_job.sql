-- uses: monitor_ticks
SELECT * FROM monitor_ticks
