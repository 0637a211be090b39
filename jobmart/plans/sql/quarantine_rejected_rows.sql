SELECT * FROM (
  SELECT 'job_postings' AS table_name, job_id AS record_id,
    CASE WHEN ((CASE WHEN trim(max_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(max_salary) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(max_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(max_salary) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST((CASE WHEN trim(max_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(max_salary) END) AS DOUBLE) END) IS NULL) THEN 'max_salary' WHEN ((CASE WHEN trim(med_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(med_salary) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(med_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(med_salary) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST((CASE WHEN trim(med_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(med_salary) END) AS DOUBLE) END) IS NULL) THEN 'med_salary' WHEN ((CASE WHEN trim(min_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(min_salary) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(min_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(min_salary) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST((CASE WHEN trim(min_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(min_salary) END) AS DOUBLE) END) IS NULL) THEN 'min_salary' WHEN ((CASE WHEN trim(applies) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(applies) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(applies) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(applies) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(applies) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(applies) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'applies' WHEN ((CASE WHEN trim(original_listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(original_listed_time) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(original_listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(original_listed_time) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(original_listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(original_listed_time) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'original_listed_time' WHEN ((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END) IS NOT NULL AND (CASE WHEN lower((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END)) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END)) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false WHEN regexp_full_match((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END), '[+-]?0+(\.0+)?') THEN false WHEN regexp_full_match((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN true END) IS NULL) THEN 'remote_allowed' WHEN ((CASE WHEN trim(views) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(views) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(views) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(views) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(views) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(views) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'views' WHEN ((CASE WHEN trim(expiry) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(expiry) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(expiry) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(expiry) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(expiry) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(expiry) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'expiry' WHEN ((CASE WHEN trim(closed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(closed_time) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(closed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(closed_time) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(closed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(closed_time) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'closed_time' WHEN ((CASE WHEN trim(listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(listed_time) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(listed_time) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(listed_time) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'listed_time' WHEN ((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END) IS NOT NULL AND (CASE WHEN lower((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END)) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END)) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false WHEN regexp_full_match((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END), '[+-]?0+(\.0+)?') THEN false WHEN regexp_full_match((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN true END) IS NULL) THEN 'sponsored' END AS bad_column,
    CASE WHEN ((CASE WHEN trim(max_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(max_salary) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(max_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(max_salary) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST((CASE WHEN trim(max_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(max_salary) END) AS DOUBLE) END) IS NULL) THEN max_salary WHEN ((CASE WHEN trim(med_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(med_salary) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(med_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(med_salary) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST((CASE WHEN trim(med_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(med_salary) END) AS DOUBLE) END) IS NULL) THEN med_salary WHEN ((CASE WHEN trim(min_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(min_salary) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(min_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(min_salary) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST((CASE WHEN trim(min_salary) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(min_salary) END) AS DOUBLE) END) IS NULL) THEN min_salary WHEN ((CASE WHEN trim(applies) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(applies) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(applies) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(applies) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(applies) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(applies) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN applies WHEN ((CASE WHEN trim(original_listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(original_listed_time) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(original_listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(original_listed_time) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(original_listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(original_listed_time) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN original_listed_time WHEN ((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END) IS NOT NULL AND (CASE WHEN lower((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END)) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END)) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false WHEN regexp_full_match((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END), '[+-]?0+(\.0+)?') THEN false WHEN regexp_full_match((CASE WHEN trim(remote_allowed) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(remote_allowed) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN true END) IS NULL) THEN remote_allowed WHEN ((CASE WHEN trim(views) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(views) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(views) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(views) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(views) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(views) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN views WHEN ((CASE WHEN trim(expiry) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(expiry) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(expiry) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(expiry) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(expiry) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(expiry) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN expiry WHEN ((CASE WHEN trim(closed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(closed_time) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(closed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(closed_time) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(closed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(closed_time) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN closed_time WHEN ((CASE WHEN trim(listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(listed_time) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(listed_time) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(listed_time) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(listed_time) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN listed_time WHEN ((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END) IS NOT NULL AND (CASE WHEN lower((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END)) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END)) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false WHEN regexp_full_match((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END), '[+-]?0+(\.0+)?') THEN false WHEN regexp_full_match((CASE WHEN trim(sponsored) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(sponsored) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN true END) IS NULL) THEN sponsored END AS bad_value
  FROM job_postings) WHERE bad_column IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'benefits' AS table_name, job_id AS record_id,
    CASE WHEN ((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END) IS NOT NULL AND (CASE WHEN lower((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END)) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END)) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false WHEN regexp_full_match((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END), '[+-]?0+(\.0+)?') THEN false WHEN regexp_full_match((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN true END) IS NULL) THEN 'inferred' END AS bad_column,
    CASE WHEN ((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END) IS NOT NULL AND (CASE WHEN lower((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END)) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END)) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false WHEN regexp_full_match((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END), '[+-]?0+(\.0+)?') THEN false WHEN regexp_full_match((CASE WHEN trim(inferred) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(inferred) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN true END) IS NULL) THEN inferred END AS bad_value
  FROM benefits) WHERE bad_column IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'companies' AS table_name, company_id AS record_id,
    CASE WHEN ((company_size) IS NOT NULL AND (CASE WHEN regexp_full_match((company_size), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((company_size) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'company_size' END AS bad_column,
    CASE WHEN ((company_size) IS NOT NULL AND (CASE WHEN regexp_full_match((company_size), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((company_size) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN company_size END AS bad_value
  FROM companies) WHERE bad_column IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'employee_counts' AS table_name, company_id AS record_id,
    CASE WHEN ((CASE WHEN trim(employee_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(employee_count) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(employee_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(employee_count) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(employee_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(employee_count) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'employee_count' WHEN ((CASE WHEN trim(follower_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(follower_count) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(follower_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(follower_count) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(follower_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(follower_count) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'follower_count' WHEN ((CASE WHEN trim(time_recorded) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(time_recorded) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(time_recorded) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(time_recorded) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(time_recorded) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(time_recorded) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN 'time_recorded' END AS bad_column,
    CASE WHEN ((CASE WHEN trim(employee_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(employee_count) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(employee_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(employee_count) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(employee_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(employee_count) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN employee_count WHEN ((CASE WHEN trim(follower_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(follower_count) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(follower_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(follower_count) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(follower_count) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(follower_count) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN follower_count WHEN ((CASE WHEN trim(time_recorded) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(time_recorded) END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN trim(time_recorded) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(time_recorded) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRY_CAST((CASE WHEN trim(time_recorded) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(time_recorded) END) AS DECIMAL(38,0)) AS BIGINT) END) IS NULL) THEN time_recorded END AS bad_value
  FROM employee_counts) WHERE bad_column IS NOT NULL
