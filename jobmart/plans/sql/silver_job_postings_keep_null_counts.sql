SELECT trim(job_id) AS job_id,
    CASE WHEN regexp_full_match(trim(company_id), '[+-]?[0-9]+(\.[0-9]+)?')
      THEN CAST(TRY_CAST(trim(company_id) AS DECIMAL(38,0)) AS VARCHAR) END AS company_id,
    replace(upper(trim(title)), 'ẞ', 'SS') AS title, trim(description) AS description,
    max_salary, med_salary, min_salary,
    replace(upper(trim(pay_period)), 'ẞ', 'SS') AS pay_period,
    trim(formatted_work_type) AS formatted_work_type, trim(location) AS location,
    coalesce(applies, 0) AS applies, original_listed_time,
    coalesce(remote_allowed, false) AS remote_allowed, coalesce(views, 0) AS views,
    trim(job_posting_url) AS job_posting_url, trim(application_url) AS application_url,
    trim(application_type) AS application_type, expiry, closed_time,
    trim(formatted_experience_level) AS formatted_experience_level, trim(skills_desc) AS skills_desc,
    listed_time, trim(posting_domain) AS posting_domain, coalesce(sponsored, false) AS sponsored,
    trim(work_type) AS work_type, replace(upper(trim(currency)), 'ẞ', 'SS') AS currency,
    trim(compensation_type) AS compensation_type
  FROM v_job_postings
  WHERE NOT coalesce(min_salary < 0, false) AND NOT coalesce(med_salary < 0, false)
    AND NOT coalesce(max_salary < 0, false)
    AND NOT coalesce(coalesce(views, 0) < 0, false) AND NOT coalesce(coalesce(applies, 0) < 0, false)
    AND NOT coalesce(min_salary > max_salary, false)
    AND NOT coalesce(listed_time > expiry, false)
