, periods AS (
  SELECT company_id, title, location, listed_time AS s, coalesce(expiry, listed_time) AS e
  FROM silver_job_postings WHERE company_id IS NOT NULL AND listed_time IS NOT NULL
), begun AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY company_id, title, location ORDER BY s, e
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_new
  FROM periods
), numbered AS (
  SELECT *, sum(is_new::INT) OVER (PARTITION BY company_id, title, location ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n
  FROM begun
)
SELECT company_id, title, location, min(s) AS first_listed, max(e) AS last_open, count(*) AS nb_offres
FROM numbered GROUP BY company_id, title, location, n
