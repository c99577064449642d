-- Missing, repeated and backdated numbers of both invoice series.
WITH s AS (SELECT CASE WHEN sale_type THEN 'official' ELSE 'unofficial' END AS series,
    CASE WHEN sale_type THEN official_id ELSE unofficial_id END AS n, date FROM sale WHERE sale_type IS NOT NULL),
u AS (SELECT series, n, count(*) AS sales, max(date) AS latest FROM s WHERE n IS NOT NULL GROUP BY series, n),
w AS (SELECT *, lag(n) OVER (PARTITION BY series ORDER BY n) AS last_n,
    max(latest) OVER (PARTITION BY series ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM u)
SELECT series, 'gap' AS problem, last_n + 1 AS from_number, n - 1 AS to_number, CAST(0 AS BIGINT) AS sales FROM w WHERE n > last_n + 1
UNION ALL SELECT series, 'repeat', n, n, sales FROM w WHERE sales > 1
UNION ALL SELECT w.series, 'backdated', w.n, w.n, count(*) FROM w JOIN s USING (series, n) WHERE s.date < newest GROUP BY w.series, w.n
