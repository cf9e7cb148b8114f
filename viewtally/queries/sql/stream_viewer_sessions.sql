-- uses: viewer_sessions
SELECT user_id, session_start, session_end, events FROM viewer_sessions
