-- The latest day's fundamentals snapshot rows.
SELECT papel, cotacao, p_l, p_vp, psr, divyield, p_ativo, p_capgiro, p_ebit, p_ativ_circliq, ev_ebit,
       ev_ebitda, mrg_ebit, mrg_liq, liq_corr, roic, roe, liq2meses, patrim_liq, divbrut_patrim,
       cresc_rec5a, CAST(timezone('UTC', _extracted_date) AS DATE) AS _extracted_date
FROM fund_snapshots
WHERE CAST(timezone('UTC', _extracted_date) AS DATE) =
      (SELECT MAX(CAST(timezone('UTC', _extracted_date) AS DATE)) FROM fund_snapshots)
