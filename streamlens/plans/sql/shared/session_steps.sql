-- uses: session_lines
SELECT earlier.url AS from_url, later.url AS to_url, later.arrived, later.arrived - earlier.arrived AS wait_us
FROM session_lines earlier
JOIN session_lines later ON later.ip = earlier.ip AND later.session = earlier.session AND later.place = earlier.place + 1
