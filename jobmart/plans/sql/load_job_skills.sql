SELECT * FROM bronze_job_skills
