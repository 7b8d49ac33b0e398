-- uses: distinct_entries
SELECT * EXCLUDE (entry_date), net_identified::DOUBLE / nullif(net, 0)::DOUBLE AS identified_share,
       (sum(net_identified) OVER recent)::DOUBLE / nullif(sum(net) OVER recent, 0)::DOUBLE
           AS share_28d
FROM (
    SELECT chain_code, store_code, day, entry_date, coalesce(sum(net), 0)::DECIMAL(18, 2) AS net,
           coalesce(sum(net_identified), 0)::DECIMAL(18, 2) AS net_identified
    FROM distinct_entries
    WHERE entry_type = '1' AND store_code IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY chain_code, store_code ORDER BY entry_date
                  RANGE INTERVAL 27 DAYS PRECEDING)
