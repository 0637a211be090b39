, words AS (
  SELECT DISTINCT job_id, unnest(list_transform(regexp_extract_all(description, '\p{L}[\p{L}\p{M}]*'), lambda x: lower(x))) AS word FROM silver_job_postings
), sizes AS (
  SELECT industry_id, count(*) AS size FROM gold_job_industries GROUP BY industry_id
), overall AS (
  SELECT word, count(*) AS total, (SELECT count(*) FROM silver_job_postings) AS everything FROM words GROUP BY word
), counts AS (
  SELECT industry_id, word, count(*) AS nb_offres FROM words JOIN gold_job_industries USING (job_id) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY industry_id ORDER BY nb_offres * everything - total * size DESC, word) AS rang
  FROM counts JOIN sizes USING (industry_id) JOIN overall USING (word) WHERE nb_offres * everything > total * size
)
SELECT industry_id, word, nb_offres, ((20000 * nb_offres + size) // (2 * size)) / 100.0::DOUBLE AS pourcentage,
  ((20000 * total + everything) // (2 * everything)) / 100.0::DOUBLE AS pourcentage_total, rang
FROM ranked WHERE rang <= 10
