SELECT * FROM gold_job_postings
