SELECT 'bronze' AS layer, job_id, listed_time, expiry FROM bronze_job_postings WHERE listed_time > expiry
UNION ALL
SELECT 'silver' AS layer, job_id, listed_time, expiry FROM silver_job_postings WHERE listed_time > expiry
