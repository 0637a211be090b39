SELECT * FROM bronze_job_postings
