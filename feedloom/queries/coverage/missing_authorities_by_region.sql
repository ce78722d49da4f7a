-- uses: coverage_audit
SELECT if(grouping(region) = 1, 'total', 'region') AS scope, region, count(*) AS n_missing,
       count(DISTINCT siren) AS n_sirens
FROM coverage_audit
GROUP BY ROLLUP (region)
HAVING region IS NOT NULL OR grouping(region) = 1
