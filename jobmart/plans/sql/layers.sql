-- Reference definitions of the bronze, silver and gold layers in DuckDB SQL,
-- as common table expressions over the eight raw text tables. Each query's
-- reference SQL is "WITH" + these definitions + its own SELECT.
-- Conventions: trim() removes spaces only; text compares by code point;
-- plain decimal text is [+-]?[0-9]+(\.[0-9]+)?; upper() is followed by the
-- full mapping of the sharp s, which DuckDB does not apply.

-- Bronze: CSV sources are trimmed and null tokens become NULL; JSON text is kept.
c_job_postings AS (
  SELECT CASE WHEN trim(COLUMNS(*)) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(COLUMNS(*)) END
  FROM job_postings
),
t_job_postings AS (
  SELECT *,
    CASE WHEN regexp_full_match(max_salary, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(max_salary AS DOUBLE) END AS t_max_salary,
    CASE WHEN regexp_full_match(med_salary, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(med_salary AS DOUBLE) END AS t_med_salary,
    CASE WHEN regexp_full_match(min_salary, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(min_salary AS DOUBLE) END AS t_min_salary,
    CASE WHEN regexp_full_match(applies, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(applies AS DECIMAL(38,0)) AS BIGINT) END AS t_applies,
    CASE WHEN regexp_full_match(original_listed_time, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(original_listed_time AS DECIMAL(38,0)) AS BIGINT) END AS t_original_listed_time,
    CASE WHEN lower(remote_allowed) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
         WHEN lower(remote_allowed) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
         WHEN regexp_full_match(remote_allowed, '[+-]?0+(\.0+)?') THEN false
         WHEN regexp_full_match(remote_allowed, '[+-]?[0-9]+(\.[0-9]+)?') THEN true END AS t_remote_allowed,
    CASE WHEN regexp_full_match(views, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(views AS DECIMAL(38,0)) AS BIGINT) END AS t_views,
    CASE WHEN regexp_full_match(expiry, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(expiry AS DECIMAL(38,0)) AS BIGINT) END AS t_expiry,
    CASE WHEN regexp_full_match(closed_time, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(closed_time AS DECIMAL(38,0)) AS BIGINT) END AS t_closed_time,
    CASE WHEN regexp_full_match(listed_time, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(listed_time AS DECIMAL(38,0)) AS BIGINT) END AS t_listed_time,
    CASE WHEN lower(sponsored) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
         WHEN lower(sponsored) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
         WHEN regexp_full_match(sponsored, '[+-]?0+(\.0+)?') THEN false
         WHEN regexp_full_match(sponsored, '[+-]?[0-9]+(\.[0-9]+)?') THEN true END AS t_sponsored
  FROM c_job_postings
),
bronze_job_postings AS (
  SELECT job_id, company_name AS company_id, title, description,
    t_max_salary AS max_salary, t_med_salary AS med_salary, t_min_salary AS min_salary,
    pay_period, formatted_work_type, location, t_applies AS applies,
    t_original_listed_time AS original_listed_time, t_remote_allowed AS remote_allowed,
    t_views AS views, job_posting_url, application_url, application_type,
    t_expiry AS expiry, t_closed_time AS closed_time, formatted_experience_level, skills_desc,
    t_listed_time AS listed_time, posting_domain, t_sponsored AS sponsored, work_type, currency,
    compensation_type
  FROM t_job_postings
  WHERE NOT ((max_salary IS NOT NULL AND t_max_salary IS NULL)
    OR (med_salary IS NOT NULL AND t_med_salary IS NULL)
    OR (min_salary IS NOT NULL AND t_min_salary IS NULL)
    OR (applies IS NOT NULL AND t_applies IS NULL)
    OR (original_listed_time IS NOT NULL AND t_original_listed_time IS NULL)
    OR (remote_allowed IS NOT NULL AND t_remote_allowed IS NULL)
    OR (views IS NOT NULL AND t_views IS NULL)
    OR (expiry IS NOT NULL AND t_expiry IS NULL)
    OR (closed_time IS NOT NULL AND t_closed_time IS NULL)
    OR (listed_time IS NOT NULL AND t_listed_time IS NULL)
    OR (sponsored IS NOT NULL AND t_sponsored IS NULL))
),
c_benefits AS (
  SELECT CASE WHEN trim(COLUMNS(*)) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(COLUMNS(*)) END
  FROM benefits
),
t_benefits AS (
  SELECT *,
    CASE WHEN lower(inferred) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
         WHEN lower(inferred) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
         WHEN regexp_full_match(inferred, '[+-]?0+(\.0+)?') THEN false
         WHEN regexp_full_match(inferred, '[+-]?[0-9]+(\.[0-9]+)?') THEN true END AS t_inferred
  FROM c_benefits
),
bronze_benefits AS (
  SELECT job_id, t_inferred AS inferred, type FROM t_benefits
  WHERE NOT (inferred IS NOT NULL AND t_inferred IS NULL)
),
bronze_job_skills AS (
  SELECT CASE WHEN trim(COLUMNS(*)) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(COLUMNS(*)) END
  FROM job_skills
),
bronze_job_industries AS (SELECT job_id, industry_id FROM job_industries),
t_companies AS (
  SELECT *,
    CASE WHEN regexp_full_match(company_size, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(company_size AS DECIMAL(38,0)) AS BIGINT) END AS t_company_size
  FROM companies
),
bronze_companies AS (
  SELECT company_id, name, description, t_company_size AS company_size, state, country, city,
    zip_code, address, url
  FROM t_companies
  WHERE NOT (company_size IS NOT NULL AND t_company_size IS NULL)
),
c_employee_counts AS (
  SELECT CASE WHEN trim(COLUMNS(*)) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(COLUMNS(*)) END
  FROM employee_counts
),
t_employee_counts AS (
  SELECT *,
    CASE WHEN regexp_full_match(employee_count, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(employee_count AS DECIMAL(38,0)) AS BIGINT) END AS t_employee_count,
    CASE WHEN regexp_full_match(follower_count, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(follower_count AS DECIMAL(38,0)) AS BIGINT) END AS t_follower_count,
    CASE WHEN regexp_full_match(time_recorded, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST(time_recorded AS DECIMAL(38,0)) AS BIGINT) END AS t_time_recorded
  FROM c_employee_counts
),
bronze_employee_counts AS (
  SELECT company_id, t_employee_count AS employee_count, t_follower_count AS follower_count,
    t_time_recorded AS time_recorded
  FROM t_employee_counts
  WHERE NOT ((employee_count IS NOT NULL AND t_employee_count IS NULL)
    OR (follower_count IS NOT NULL AND t_follower_count IS NULL)
    OR (time_recorded IS NOT NULL AND t_time_recorded IS NULL))
),
bronze_company_industries AS (SELECT company_id, industry FROM company_industries),
bronze_company_specialities AS (SELECT company_id, speciality FROM company_specialities),

-- Silver postings: required fields, latest version per trimmed id, validate, normalise.
v_job_postings AS (
  SELECT * FROM bronze_job_postings
  WHERE coalesce(trim(job_id) <> '', false) AND coalesce(trim(title) <> '', false)
    AND coalesce(trim(location) <> '', false)
  QUALIFY row_number() OVER (
    PARTITION BY trim(job_id)
    ORDER BY listed_time DESC NULLS LAST, company_id ASC NULLS LAST, title ASC NULLS LAST,
      description ASC NULLS LAST, max_salary ASC NULLS LAST, med_salary ASC NULLS LAST,
      min_salary ASC NULLS LAST, pay_period ASC NULLS LAST, formatted_work_type ASC NULLS LAST,
      location ASC NULLS LAST, applies ASC NULLS LAST, original_listed_time ASC NULLS LAST,
      remote_allowed ASC NULLS LAST, views ASC NULLS LAST, job_posting_url ASC NULLS LAST,
      application_url ASC NULLS LAST, application_type ASC NULLS LAST, expiry ASC NULLS LAST,
      closed_time ASC NULLS LAST, formatted_experience_level ASC NULLS LAST,
      skills_desc ASC NULLS LAST, posting_domain ASC NULLS LAST, sponsored ASC NULLS LAST,
      work_type ASC NULLS LAST, currency ASC NULLS LAST, compensation_type ASC NULLS LAST,
      job_id ASC NULLS LAST) = 1
),
silver_job_postings AS (
  SELECT trim(job_id) AS job_id,
    CASE WHEN regexp_full_match(trim(company_id), '[+-]?[0-9]+(\.[0-9]+)?')
      THEN CAST(TRY_CAST(trim(company_id) AS DECIMAL(38,0)) AS VARCHAR) END AS company_id,
    replace(upper(trim(title)), 'ẞ', 'SS') AS title, trim(description) AS description,
    max_salary, med_salary, min_salary,
    replace(upper(trim(pay_period)), 'ẞ', 'SS') AS pay_period,
    trim(formatted_work_type) AS formatted_work_type, trim(location) AS location, applies,
    original_listed_time, coalesce(remote_allowed, false) AS remote_allowed, views,
    trim(job_posting_url) AS job_posting_url, trim(application_url) AS application_url,
    trim(application_type) AS application_type, expiry, closed_time,
    trim(formatted_experience_level) AS formatted_experience_level, trim(skills_desc) AS skills_desc,
    listed_time, trim(posting_domain) AS posting_domain, coalesce(sponsored, false) AS sponsored,
    trim(work_type) AS work_type, replace(upper(trim(currency)), 'ẞ', 'SS') AS currency,
    trim(compensation_type) AS compensation_type
  FROM v_job_postings
  WHERE NOT coalesce(min_salary < 0, false) AND NOT coalesce(med_salary < 0, false)
    AND NOT coalesce(max_salary < 0, false)
    AND coalesce(views >= 0 AND applies >= 0, false)
    AND NOT coalesce(min_salary > max_salary, false)
    AND NOT coalesce(listed_time > expiry, false)
),
silver_benefits AS (
  SELECT DISTINCT trim(job_id) AS job_id, coalesce(inferred, false) AS inferred, trim(type) AS type
  FROM bronze_benefits
  WHERE coalesce(trim(job_id) <> '', false) AND coalesce(trim(type) <> '', false)
),
silver_job_skills AS (
  SELECT DISTINCT trim(job_id) AS job_id, replace(upper(trim(skill_abr)), 'ẞ', 'SS') AS skill_abr
  FROM bronze_job_skills
  WHERE coalesce(trim(job_id) <> '', false) AND coalesce(trim(skill_abr) <> '', false)
),
silver_job_industries AS (
  SELECT DISTINCT trim(job_id) AS job_id, trim(industry_id) AS industry_id
  FROM bronze_job_industries
  WHERE coalesce(trim(job_id) <> '', false) AND coalesce(trim(industry_id) <> '', false)
),
v_companies AS (
  SELECT * FROM bronze_companies
  WHERE coalesce(trim(company_id) <> '', false) AND coalesce(trim(name) <> '', false)
  QUALIFY row_number() OVER (
    PARTITION BY trim(company_id)
    ORDER BY name ASC NULLS LAST, description ASC NULLS LAST, company_size ASC NULLS LAST,
      state ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST, zip_code ASC NULLS LAST,
      address ASC NULLS LAST, url ASC NULLS LAST, company_id ASC NULLS LAST) = 1
),
silver_companies AS (
  SELECT trim(company_id) AS company_id, trim(name) AS name, trim(description) AS description,
    coalesce(company_size, -1) AS company_size,
    replace(upper(trim(state)), 'ẞ', 'SS') AS state,
    replace(upper(trim(country)), 'ẞ', 'SS') AS country,
    trim(city) AS city, trim(zip_code) AS zip_code, trim(address) AS address, trim(url) AS url
  FROM v_companies
  WHERE company_size IS NULL OR company_size BETWEEN 0 AND 7
),
silver_employee_counts AS (
  SELECT trim(company_id) AS company_id, employee_count, follower_count, time_recorded
  FROM bronze_employee_counts
  WHERE coalesce(trim(company_id) <> '', false) AND coalesce(employee_count >= 0, false)
    AND coalesce(follower_count >= 0, false)
  QUALIFY row_number() OVER (
    PARTITION BY trim(company_id)
    ORDER BY time_recorded DESC NULLS LAST, company_id ASC NULLS LAST,
      employee_count ASC NULLS LAST, follower_count ASC NULLS LAST) = 1
),
silver_company_industries AS (
  SELECT DISTINCT trim(company_id) AS company_id, trim(industry) AS industry
  FROM bronze_company_industries
  WHERE coalesce(trim(company_id) <> '', false) AND coalesce(trim(industry) <> '', false)
),
silver_company_specialities AS (
  SELECT DISTINCT trim(company_id) AS company_id, trim(speciality) AS speciality
  FROM bronze_company_specialities
  WHERE coalesce(trim(company_id) <> '', false) AND coalesce(trim(speciality) <> '', false)
),

-- Gold.
gold_companies AS (
  SELECT company_id, name, description, company_size,
    CASE company_size WHEN 0 THEN '1 (Très petite)' WHEN 1 THEN '2-10' WHEN 2 THEN '11-50'
      WHEN 3 THEN '51-200' WHEN 4 THEN '201-500' WHEN 5 THEN '501-1000' WHEN 6 THEN '1001-5000'
      WHEN 7 THEN '5000+' ELSE 'Non spécifié' END AS company_size_label,
    state, country, city, zip_code, address, url
  FROM silver_companies
  WHERE coalesce(trim(name) <> '', false)
),
gold_job_postings AS (
  SELECT p.job_id, p.company_id, c.name AS company_name, c.company_size,
    CASE c.company_size WHEN 0 THEN '1 (Très petite)' WHEN 1 THEN '2-10' WHEN 2 THEN '11-50'
      WHEN 3 THEN '51-200' WHEN 4 THEN '201-500' WHEN 5 THEN '501-1000' WHEN 6 THEN '1001-5000'
      WHEN 7 THEN '5000+' ELSE 'Non spécifié' END AS company_size_label,
    p.title, p.max_salary, p.med_salary, p.min_salary, p.pay_period, p.formatted_work_type,
    p.location, p.applies, p.views, p.job_posting_url, p.application_url, p.application_type,
    p.formatted_experience_level, p.skills_desc, p.listed_time, p.work_type, p.currency,
    p.compensation_type, p.remote_allowed, p.sponsored
  FROM silver_job_postings p LEFT JOIN silver_companies c ON p.company_id = c.company_id
),
gold_benefits AS (
  SELECT b.job_id, g.title, g.company_name, b.inferred, b.type AS benefit_type
  FROM silver_benefits b JOIN gold_job_postings g ON b.job_id = g.job_id
),
gold_job_skills AS (
  SELECT s.job_id, p.title, p.company_id, p.location, p.formatted_work_type, s.skill_abr
  FROM silver_job_skills s JOIN silver_job_postings p ON s.job_id = p.job_id
),
gold_job_industries AS (
  SELECT i.job_id, p.title, p.company_id, p.location, p.formatted_work_type, i.industry_id
  FROM silver_job_industries i JOIN silver_job_postings p ON i.job_id = p.job_id
),
gold_employee_counts AS (
  SELECT e.company_id, c.name AS company_name, c.country, c.company_size, c.company_size_label,
    e.employee_count, e.follower_count, e.time_recorded
  FROM silver_employee_counts e JOIN gold_companies c ON e.company_id = c.company_id
),
gold_company_industries AS (
  SELECT i.company_id, c.name AS company_name, c.country, c.company_size, c.company_size_label,
    i.industry
  FROM silver_company_industries i JOIN gold_companies c ON i.company_id = c.company_id
),
gold_company_specialities AS (
  SELECT s.company_id, c.name AS company_name, c.country, c.company_size, c.company_size_label,
    s.speciality
  FROM silver_company_specialities s JOIN gold_companies c ON s.company_id = c.company_id
),
gold_companies_full AS (
  SELECT c.company_id, c.name AS company_name, c.description, c.company_size,
    c.company_size_label, c.state, c.country, c.city, c.url, e.employee_count, e.follower_count,
    i.industry, s.speciality
  FROM gold_companies c
  LEFT JOIN gold_employee_counts e ON c.company_id = e.company_id
  LEFT JOIN gold_company_industries i ON c.company_id = i.company_id
  LEFT JOIN gold_company_specialities s ON c.company_id = s.company_id
),
gold_job_postings_full AS (
  SELECT p.job_id, p.company_id, p.company_name, p.company_size, p.company_size_label, p.title,
    p.location, p.formatted_work_type, p.max_salary, p.med_salary, p.min_salary, p.pay_period,
    p.applies, p.views, p.remote_allowed, p.sponsored, i.industry_id, s.skill_abr,
    b.benefit_type, b.inferred AS benefit_inferred
  FROM gold_job_postings p
  LEFT JOIN gold_job_industries i ON p.job_id = i.job_id
  LEFT JOIN gold_job_skills s ON p.job_id = s.job_id
  LEFT JOIN gold_benefits b ON p.job_id = b.job_id
),

-- Postings-script layers: the postings as 27 texts, converted leniently.
bronze_job_postings_text AS (SELECT * FROM c_job_postings),
n_job_postings AS (
  SELECT job_id, company_name, title, description,
    t_max_salary AS max_salary, t_med_salary AS med_salary, t_min_salary AS min_salary,
    pay_period, formatted_work_type, location, t_applies AS applies,
    t_original_listed_time AS original_listed_time, t_remote_allowed AS remote_allowed,
    t_views AS views, job_posting_url, application_url, application_type,
    t_expiry AS expiry, t_closed_time AS closed_time, formatted_experience_level, skills_desc,
    t_listed_time AS listed_time, posting_domain, t_sponsored AS sponsored, work_type, currency,
    compensation_type
  FROM t_job_postings
  WHERE coalesce(trim(job_id) <> '', false) AND coalesce(trim(title) <> '', false)
    AND coalesce(trim(location) <> '', false)
  QUALIFY row_number() OVER (
    PARTITION BY trim(job_id)
    ORDER BY t_listed_time DESC NULLS LAST, company_name ASC NULLS LAST, title ASC NULLS LAST,
      description ASC NULLS LAST, t_max_salary ASC NULLS LAST, t_med_salary ASC NULLS LAST,
      t_min_salary ASC NULLS LAST, pay_period ASC NULLS LAST, formatted_work_type ASC NULLS LAST,
      location ASC NULLS LAST, t_applies ASC NULLS LAST, t_original_listed_time ASC NULLS LAST,
      t_remote_allowed ASC NULLS LAST, t_views ASC NULLS LAST, job_posting_url ASC NULLS LAST,
      application_url ASC NULLS LAST, application_type ASC NULLS LAST, t_expiry ASC NULLS LAST,
      t_closed_time ASC NULLS LAST, formatted_experience_level ASC NULLS LAST,
      skills_desc ASC NULLS LAST, posting_domain ASC NULLS LAST, t_sponsored ASC NULLS LAST,
      work_type ASC NULLS LAST, currency ASC NULLS LAST, compensation_type ASC NULLS LAST,
      job_id ASC NULLS LAST) = 1
),
silver_job_postings_named AS (
  SELECT trim(job_id) AS job_id,
    coalesce(nullif(trim(company_name), ''), 'Non spécifiée') AS company_name,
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
  FROM n_job_postings
  WHERE NOT coalesce(min_salary < 0, false) AND NOT coalesce(med_salary < 0, false)
    AND NOT coalesce(max_salary < 0, false) AND NOT coalesce(min_salary > max_salary, false)
),
gold_job_postings_named AS (
  SELECT job_id, company_name, title, max_salary, med_salary, min_salary, pay_period,
    formatted_work_type, location, applies, views, job_posting_url, application_url,
    application_type, formatted_experience_level, skills_desc, listed_time, work_type, currency,
    compensation_type, remote_allowed, sponsored
  FROM silver_job_postings_named
),
gold_job_skills_named AS (
  SELECT s.job_id, p.title, p.company_name, p.location, p.formatted_work_type, s.skill_abr
  FROM silver_job_skills s JOIN silver_job_postings_named p ON s.job_id = p.job_id
),
gold_job_industries_named AS (
  SELECT i.job_id, p.title, p.company_name, p.location, p.formatted_work_type, i.industry_id
  FROM silver_job_industries i JOIN silver_job_postings_named p ON i.job_id = p.job_id
),
gold_benefits_named AS (
  SELECT b.job_id, p.title, p.company_name, b.inferred, b.type AS benefit_type
  FROM silver_benefits b JOIN silver_job_postings_named p ON b.job_id = p.job_id
),
gold_job_postings_full_named AS (
  SELECT p.job_id, p.company_name, p.title, p.location, p.formatted_work_type, p.max_salary,
    p.med_salary, p.min_salary, p.pay_period, p.applies, p.views, p.remote_allowed, p.sponsored,
    i.industry_id, s.skill_abr, b.benefit_type, b.inferred AS benefit_inferred
  FROM gold_job_postings_named p
  LEFT JOIN gold_job_industries_named i ON p.job_id = i.job_id
  LEFT JOIN gold_job_skills_named s ON p.job_id = s.job_id
  LEFT JOIN gold_benefits_named b ON p.job_id = b.job_id
)
