WITH spans AS (
    SELECT pack, chunk_no // 4096 AS region, chunk_no % 4096 * 4096 AS first,
           first + octet_length(content) AS behind
    FROM pack_chunks WHERE octet_length(content) > 0
), marked AS (
    SELECT *, first IS DISTINCT FROM lag(behind) OVER in_order AS starts_run
    FROM spans WINDOW in_order AS (PARTITION BY pack, region ORDER BY first)
), numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY pack, region ORDER BY first) AS run
    FROM marked
)
SELECT pack, region, min(first) AS run_start, max(behind) AS run_end
FROM numbered GROUP BY pack, region, run
