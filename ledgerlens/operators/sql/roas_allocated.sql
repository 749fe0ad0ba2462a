-- Reported against finance ROAS with total invoiced revenue spread by share of spend.
WITH sp AS (SELECT channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY channel), rp AS (SELECT channel, SUM(COALESCE(reported_revenue, 0)) AS m FROM reported_revenue GROUP BY channel), ft AS (SELECT COALESCE(SUM(COALESCE(actual_revenue, 0)), 0) AS fin FROM finance_invoices), per AS (
    SELECT sp.channel, sp.s, COALESCE(rp.m, 0) AS m FROM sp LEFT JOIN rp ON sp.channel = rp.channel
), c AS (
    SELECT per.*, ft.fin, CAST(ROUND((per.s) * 100) AS HUGEINT) AS sc_, CAST(ROUND((per.m) * 100) AS HUGEINT) AS mc_, CAST(ROUND((ft.fin) * 100) AS HUGEINT) AS fc_,
           (SELECT CAST(ROUND((SUM(s)) * 100) AS HUGEINT) FROM sp) AS tc_
    FROM per, ft
)
SELECT channel, CAST(s AS DECIMAL(38, 2)) AS spend, CAST(m AS DECIMAL(38, 2)) AS marketing_revenue,
       CASE WHEN (tc_) <> 0 THEN CAST(sc_ AS DOUBLE) / CAST(tc_ AS DOUBLE) END AS spend_share,
       CAST(CAST(CASE WHEN (tc_) <> 0 THEN CAST(sign(fc_ * sc_) * sign(tc_) * ((abs((fc_ * sc_) * 1) * 2 + abs(tc_)) // (2 * abs(tc_))) AS DOUBLE) / 1 END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS finance_revenue_allocated,
       CASE WHEN (sc_) <> 0 THEN CAST(sign(mc_) * sign(sc_) * ((abs((mc_) * 100) * 2 + abs(sc_)) // (2 * abs(sc_))) AS DOUBLE) / 100 END AS marketing_roas,
       CASE WHEN sc_ <> 0 THEN CASE WHEN (tc_) <> 0 THEN CAST(sign(fc_) * sign(tc_) * ((abs((fc_) * 100) * 2 + abs(tc_)) // (2 * abs(tc_))) AS DOUBLE) / 100 END END AS finance_roas,
       CASE WHEN (sc_ * tc_) <> 0 THEN CAST(sign(mc_ * tc_ - fc_ * sc_) * sign(sc_ * tc_) * ((abs((mc_ * tc_ - fc_ * sc_) * 100) * 2 + abs(sc_ * tc_)) // (2 * abs(sc_ * tc_))) AS DOUBLE) / 100 END AS roas_gap,
       CASE WHEN sc_ <> 0 AND tc_ <> 0 THEN CASE WHEN (fc_ * sc_) <> 0 THEN CAST(sign((mc_ * tc_ - fc_ * sc_) * 100) * sign(fc_ * sc_) * ((abs(((mc_ * tc_ - fc_ * sc_) * 100) * 10) * 2 + abs(fc_ * sc_)) // (2 * abs(fc_ * sc_))) AS DOUBLE) / 10 END END AS roas_gap_pct,
       CAST(m - s AS DECIMAL(38, 2)) AS marketing_profit,
       CAST(CAST(CASE WHEN (tc_) <> 0 THEN CAST(sign(fc_ * sc_ - sc_ * tc_) * sign(tc_) * ((abs((fc_ * sc_ - sc_ * tc_) * 1) * 2 + abs(tc_)) // (2 * abs(tc_))) AS DOUBLE) / 1 END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) AS finance_profit,
       CASE WHEN (s > 0 AND m >= 2.5 * s) OR (s < 0 AND m <= 2.5 * s) THEN 'Excellent' WHEN (s > 0 AND m >= 1.5 * s) OR (s < 0 AND m <= 1.5 * s) THEN 'Good' WHEN (s > 0 AND m >= 1 * s) OR (s < 0 AND m <= 1 * s) THEN 'Break-even' ELSE 'Underperforming' END AS performance_tier
FROM c
