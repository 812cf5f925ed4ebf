-- uses: post_ingest_job
SELECT * FROM post_ingest_job
