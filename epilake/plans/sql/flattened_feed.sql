-- uses: feed_records
SELECT * EXCLUDE (fetched_at, record_no) FROM feed_records
