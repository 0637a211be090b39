, versions AS (
  SELECT * FROM bronze_job_postings
  WHERE coalesce(trim(job_id), '') != '' AND coalesce(trim(title), '') != '' AND coalesce(trim(location), '') != '' AND listed_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(job_id), listed_time ORDER BY company_id, title, description, max_salary, med_salary, min_salary,
    pay_period, formatted_work_type, location, applies, original_listed_time, remote_allowed, views, job_posting_url, application_url,
    application_type, expiry, closed_time, formatted_experience_level, skills_desc, posting_domain, sponsored, work_type, currency, compensation_type, job_id) = 1
), clean AS (
  SELECT trim(job_id) AS job_id, listed_time, {
    'company_id': CASE WHEN regexp_full_match(trim(company_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(company_id) AS DECIMAL(38,0))::VARCHAR END,
    'title': upper(trim(title)), 'location': trim(location), 'formatted_work_type': trim(formatted_work_type), 'remote_allowed': coalesce(remote_allowed, false),
    'max_salary': max_salary, 'med_salary': med_salary, 'min_salary': min_salary, 'pay_period': upper(trim(pay_period)), 'currency': upper(trim(currency))} AS state
  FROM versions
), changes AS (
  SELECT *, (lag(listed_time) OVER w IS NULL OR lag(state) OVER w IS DISTINCT FROM state)::INT AS changed
  FROM clean WINDOW w AS (PARTITION BY job_id ORDER BY listed_time)
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY job_id ORDER BY listed_time ROWS UNBOUNDED PRECEDING) AS n FROM changes
), states AS (
  SELECT job_id, n, min(listed_time) AS valid_from, count(*) AS nb_versions, first(state) AS state FROM numbered GROUP BY job_id, n
)
SELECT job_id, valid_from, lead(valid_from) OVER (PARTITION BY job_id ORDER BY n) AS valid_to, nb_versions, unnest(state) FROM states
