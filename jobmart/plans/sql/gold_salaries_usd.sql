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
SELECT job_id, title, pay_period, currency, rate AS usd_rate, min_salary * rate AS min_usd, med_salary * rate AS med_usd, max_salary * rate AS max_usd
FROM rated
