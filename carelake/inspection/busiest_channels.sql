-- The three channels with the most published complaints.
-- uses: channel_shares
SELECT
    canal_ingreso,
    row_number() OVER (ORDER BY total DESC, canal_ingreso)::INTEGER AS channel_rank,
    total,
    share_pct
FROM channel_shares
QUALIFY channel_rank <= 3
