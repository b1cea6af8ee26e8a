-- uses: stream_metadata_upsert
SELECT * EXCLUDE (put_at) FROM stream_metadata_upsert
