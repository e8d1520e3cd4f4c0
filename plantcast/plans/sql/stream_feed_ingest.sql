-- uses: valid_messages
SELECT DISTINCT * EXCLUDE (received_at)
FROM valid_messages
