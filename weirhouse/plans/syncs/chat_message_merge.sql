SELECT * EXCLUDE (sent) FROM merged_messages
