WITH copies AS (
    SELECT sys_imported_at AS batch_at, sys_hash, count(*) AS n,
        count(*) OVER (PARTITION BY sys_imported_at) AS hashes
    FROM silver_sales GROUP BY sys_imported_at, sys_hash
)
SELECT a.batch_at AS earlier_at, b.batch_at AS later_at, count(*) AS shared_hashes,
    b.hashes AS later_hashes, count(*) / b.hashes AS resent_share,
    bool_and(a.n = b.n) AND count(*) = a.hashes AND count(*) = b.hashes AS identical
FROM copies a JOIN copies b ON a.sys_hash = b.sys_hash AND a.batch_at < b.batch_at
GROUP BY a.batch_at, b.batch_at, a.hashes, b.hashes
