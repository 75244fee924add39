-- Successful fetches over the whole requested-date range of the landed fetches.
SELECT doc_id, rate_date, fetched_at, content
FROM rate_docs
WHERE http_status BETWEEN 200 AND 299
  AND rate_date BETWEEN (SELECT min(rate_date) FROM rate_docs) AND (SELECT max(rate_date) FROM rate_docs)
