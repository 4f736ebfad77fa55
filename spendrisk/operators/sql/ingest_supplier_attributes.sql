-- Supplier dimension: trimmed key, first line wins, parsed payment days and numeric flags.
WITH keyed_sup AS (SELECT *, regexp_replace(supplier_id, '^\s+|\s+$', '', 'g') AS sid FROM supplier_attributes),
first_sup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY source_row) AS rn FROM keyed_sup WHERE sid <> '')
      WHERE rn = 1)
SELECT sid AS supplier_id, contract_type, strategic_flag, new_supplier_flag, supplier_profile, region, payment_terms,
       CASE WHEN isnan(otif_pct) THEN NULL ELSE otif_pct END AS otif_pct, avg_lead_time_days, quality_incidents_ytd,
       TRY_CAST(nullif(regexp_extract(payment_terms, '(\d+)', 1), '') AS INTEGER) AS payment_terms_days,
       CAST(CASE WHEN strategic_flag = 'Yes' THEN 1 WHEN strategic_flag = 'No' THEN 0 END AS INTEGER) AS strategic_flag_num,
       CAST(CASE WHEN new_supplier_flag = 'Yes' THEN 1 WHEN new_supplier_flag = 'No' THEN 0 END AS INTEGER) AS new_supplier_flag_num
FROM first_sup
