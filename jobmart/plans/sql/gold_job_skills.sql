SELECT * FROM gold_job_skills
