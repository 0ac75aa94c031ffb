-- uses: tracked_sessions
SELECT * FROM tracked_sessions
