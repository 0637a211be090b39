, c_rates AS (
  SELECT CASE WHEN trim(COLUMNS(*)) IN ('NULL', 'null', 'N/A', '') THEN NULL ELSE trim(COLUMNS(*)) END
  FROM exchange_rates
), rates AS (
  SELECT upper(currency) AS currency, 1000 * TRY_CAST(TRY_CAST(time_recorded AS DECIMAL(38,0)) AS BIGINT)::HUGEINT AS since,
    min(TRY_CAST(usd_rate AS DOUBLE)) AS usd_rate
  FROM c_rates
  WHERE regexp_full_match(usd_rate, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(time_recorded, '[+-]?[0-9]+(\.[0-9]+)?')
    AND currency IS NOT NULL AND TRY_CAST(usd_rate AS DOUBLE) > 0
  GROUP BY ALL
), rated AS (
  SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1.0::DOUBLE ELSE r.usd_rate END AS rate
  FROM gold_job_postings p ASOF LEFT JOIN rates r ON p.currency = r.currency AND p.listed_time::HUGEINT >= r.since
  WHERE coalesce(p.min_salary, p.med_salary, p.max_salary) IS NOT NULL
)
, names AS (
  SELECT 'industry' AS kind, code, min(name) AS name
  FROM (SELECT trim(industry_id) AS code, CASE WHEN trim(industry_name) NOT IN ('NULL', 'null', 'N/A', '') THEN trim(industry_name) END AS name FROM industries)
  GROUP BY code
  UNION ALL
  SELECT 'skill', code, min(name)
  FROM (SELECT upper(trim(skill_abr)) AS code, CASE WHEN trim(skill_name) NOT IN ('NULL', 'null', 'N/A', '') THEN trim(skill_name) END AS name FROM skills)
  GROUP BY code
), jobs AS (
  SELECT i.industry_id, count(*) AS nb_offres, count(*) FILTER (p.remote_allowed) AS nb_remote
  FROM gold_job_industries i JOIN gold_job_postings p ON i.job_id = p.job_id GROUP BY i.industry_id
), pay AS (
  SELECT i.industry_id, quantile_disc(r.max_salary * r.rate, 0.5) AS median_max_usd
  FROM gold_job_industries i JOIN rated r ON i.job_id = r.job_id
  WHERE r.pay_period = 'YEARLY' AND r.max_salary * r.rate IS NOT NULL GROUP BY i.industry_id
), wanted AS (
  SELECT i.industry_id, s.skill_abr, row_number() OVER (PARTITION BY i.industry_id ORDER BY count(*) DESC, s.skill_abr) AS rn
  FROM gold_job_industries i JOIN gold_job_skills s ON i.job_id = s.job_id GROUP BY i.industry_id, s.skill_abr
)
SELECT jobs.industry_id, i.name AS industry_name, nb_offres, nb_remote, median_max_usd, w.skill_abr AS top_skill, s.name AS top_skill_name
FROM jobs LEFT JOIN pay USING (industry_id)
  LEFT JOIN wanted w ON jobs.industry_id = w.industry_id AND w.rn = 1
  LEFT JOIN names i ON i.kind = 'industry' AND i.code = jobs.industry_id
  LEFT JOIN names s ON s.kind = 'skill' AND s.code = w.skill_abr
